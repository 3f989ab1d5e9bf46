"""Tests for stored tables, loads and scratch storage under failures and replays."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, desc, raise_error, when

from jobtrail.operators.tables import split_by_range
from jobtrail.sources import stored
from jobtrail.sources.catalog import from_rows
from jobtrail.sources.scratch import materialize, scratch_scope, get_shared_folder
from jobtrail.sources.stored import KeyedTable, StoredTable
from jobtrail.stores.loads import LoadTable
from tests.compare import get_physical_plan, to_sorted_tuples, written_plans

KEY_VALUE_SCHEMA = "key bigint, value string"


def test_replace_preserves_existing_readers_and_files(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    table.replace(spark.range(2))
    previous_df = table.read()
    previous_folders = table.folders()
    table.replace(spark.range(5, 6))
    assert to_sorted_tuples(StoredTable(spark, tmp_path).read()) == [(5,)]
    assert to_sorted_tuples(previous_df) == [(0,), (1,)]
    assert table.obsolete_folders() == previous_folders


def test_uncommitted_write_is_ignored(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    table.append(spark.range(1))
    table.append(spark.range(1, 2))
    (Path(table.folders()[-1]) / "_SUCCESS").unlink()
    assert to_sorted_tuples(table.read()) == [(0,)]
    table.append(spark.range(2, 3), batch_id=1)
    assert to_sorted_tuples(table.read()) == [(0,), (2,)]


def test_failed_replace_preserves_existing_data(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    table.replace(spark.range(1))
    fail_on_last_row = when(col("id") < 8, col("id")).otherwise(
        raise_error("made to fail")
    )
    with pytest.raises(PySparkException, match="made to fail"):
        table.replace(spark.range(9).select(fail_on_last_row))
    assert to_sorted_tuples(table.read()) == [(0,)]


def test_append_is_idempotent_for_replayed_batch(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    for batch_id in (0, 1, 1):
        assert to_sorted_tuples(
            table.append(spark.range(batch_id, batch_id + 1), batch_id)
        ) == [(batch_id,)]
    assert to_sorted_tuples(table.read()) == [(0,), (1,)]


@pytest.mark.parametrize("batch_id", [0, 3], ids=["checkpoint lost", "writes lost"])
def test_out_of_order_batch_is_rejected(spark, tmp_path, batch_id):
    table = StoredTable(spark, tmp_path)
    for committed_batch_id in (0, 1):
        table.append(spark.range(1), committed_batch_id)
    with pytest.raises(ValueError, match="expects batch 2"):
        table.append(spark.range(1), batch_id)


def test_in_progress_writes_are_not_obsolete(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    table.append(spark.range(1))
    table.append(spark.range(1))
    abandoned_folder = "00000001-00000001-a"
    compaction_folder = "00000000-00000001-b"
    append_folder = "00000002-00000002-c"
    for name in (abandoned_folder, compaction_folder, append_folder):
        (tmp_path / name).mkdir()
    assert table.obsolete_folders() == [str(tmp_path / abandoned_folder)]


def test_unwritten_table_reads_empty_with_schema_and_raises_without(spark, tmp_path):
    assert StoredTable(spark, tmp_path, KEY_VALUE_SCHEMA).read().dtypes == [
        ("key", "bigint"),
        ("value", "string"),
    ]
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, tmp_path).read()


def test_compaction_preserves_upserts_and_deletes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "COMPACTION_FAN_IN", 2)
    table = KeyedTable(spark, tmp_path, KEY_VALUE_SCHEMA, ["key"])
    expected = {}
    for key, value in [
        (1, "a"),
        (2, "b"),
        (1, "c"),
        (3, "d"),
        (2, None),
        (4, "e"),
        (1, None),
    ]:
        table.upsert(
            from_rows(spark, [(key, value)], KEY_VALUE_SCHEMA),
            delete_where=col("value").isNull(),
        )
        expected[key] = value
        assert to_sorted_tuples(table.read()) == sorted(
            (key, value) for key, value in expected.items() if value
        )
    assert [Path(folder).name[:17] for folder in table.folders()] == [
        "00000000-00000003",
        "00000004-00000005",
        "00000006-00000006",
    ]


def test_precedence_overrides_upsert_order(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, KEY_VALUE_SCHEMA, ["key"], [desc("value")])
    for value in "bca":
        table.upsert(from_rows(spark, [(1, value)], KEY_VALUE_SCHEMA))
    assert to_sorted_tuples(table.read()) == [(1, "c")]
    assert "GreaterThan(key,0)" in get_physical_plan(table.read().filter("key > 0"))


def test_exchange_deletes_only_old_keys_missing_from_replacement(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, KEY_VALUE_SCHEMA, ["key"])
    table.upsert(from_rows(spark, [(1, "a"), (2, "b"), (3, "c")], KEY_VALUE_SCHEMA))
    table.exchange(
        table.read().filter("key < 3"),
        from_rows(spark, [(2, "x"), (4, "y")], KEY_VALUE_SCHEMA),
    )
    assert to_sorted_tuples(table.read()) == [(2, "x"), (3, "c"), (4, "y")]


def test_load_append_matches_columns_by_position_and_is_idempotent(spark, tmp_path):
    schema = "load_id bigint, id bigint"
    LoadTable(spark, tmp_path, schema).append(
        from_rows(spark, [(1, 10), (1, 10)], "id int, load_id int")
    )
    reopened_table = LoadTable(spark, tmp_path, schema)
    reopened_table.append(from_rows(spark, [(1, 10), (1, 10), (2, 20)], ["a", "b"]))
    assert to_sorted_tuples(reopened_table.read()) == [(1, 10), (1, 10), (2, 20)]


@pytest.mark.parametrize(
    ("rows", "columns"),
    [
        ([(1,)], "a int"),
        ([(1, "7")], "a int, b string"),
        ([(1, 2**40)], "a int, b bigint"),
        ([(None, 1)], "a int, b int"),
        ([(1.2, 1.9), (1.7, -0.5)], "a double, b double"),
        ([(1, True)], "a int, b boolean"),
    ],
    ids=[
        "too few columns",
        "text for a number",
        "overflow",
        "no load id",
        "fractions",
        "truth for a number",
    ],
)
def test_load_incompatible_with_schema_is_rejected(
    spark, tmp_path, set_conf, rows, columns
):
    set_conf({"spark.sql.ansi.enabled": "false"})
    table = LoadTable(spark, tmp_path, "load_id bigint, id int")
    with pytest.raises((ValueError, PySparkException)):
        table.append(from_rows(spark, rows, columns))
    assert table.read().isEmpty()


def test_load_append_scans_only_incoming_load_id_range(spark, tmp_path):
    table = LoadTable(spark, tmp_path, "load_id bigint")
    table.append(spark.range(3))
    with written_plans() as plans:
        table.append(spark.range(70, 72))
    assert "GreaterThanOrEqual(load_id,70), LessThanOrEqual(load_id,71)" in "".join(
        plans
    )


def test_split_by_range_includes_each_row_once_and_keeps_equal_values_together(spark):
    df = from_rows(
        spark, [(value,) for value in [None, 1, 2, 2, 2, 2, 3, 4, 5]], "value bigint"
    )
    splits = [
        [value for (value,) in to_sorted_tuples(split_df)]
        for split_df in split_by_range(df, "value", 3)
    ]
    assert splits == [[None, 1, 2, 2, 2, 2], [3], [4, 5]]


def test_scratch_data_uses_shared_folder_and_is_deleted_on_scope_exit(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        (scoped_folder,) = {
            Path(urlparse(file).path).parent
            for file in materialize(spark.range(3)).inputFiles()
        }
        assert (
            scoped_folder.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and scoped_folder.exists()
        )
    assert not scoped_folder.exists()
    assert outer_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
