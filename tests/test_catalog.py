"""Test table, view and SQL script operations by checking their effect on the catalog."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import AnalysisException, PySparkException

from jobtrail.operators.tables import count_rows, preview
from jobtrail.plans import get_reference_sql
from jobtrail.plans.tables import jobs
from jobtrail.sources import catalog
from jobtrail.sources.outputs import Outputs
from tests.compare import run_sql, to_sorted_tuples


def test_register_count_and_drop_view(spark):
    df = catalog.from_rows(spark, [(1, "ash"), (2, "elm"), (3, "oak")], ["id", "value"])
    assert df.dtypes == [("id", "bigint"), ("value", "string")]
    catalog.register_view(spark.range(99), "trees")
    catalog.register_view(df, "trees")
    assert to_sorted_tuples(count_rows(catalog.scan(spark, "trees"))) == [(3,)]
    assert [catalog.drop_view(spark, "trees"), catalog.drop_view(spark, "trees")] == [
        True,
        False,
    ]


def test_rejects_rows_with_wrong_column_count(spark):
    with pytest.raises(ValueError, match="one value for each"):
        catalog.from_rows(spark, [(1, "ash"), (2,)], ["id", "value"])


def test_create_insert_show_drop(spark):
    name = "default.greetings"
    catalog.create_table(spark, name, "id int, txt string")
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        catalog.create_table(spark, name, "id int")
    catalog.insert_into(spark, name, [(1, "Hello from a rather long text")])
    catalog.insert_into(spark, name, [(2, None)])
    with pytest.raises(PySparkException, match="OVERFLOW"):
        catalog.insert_into(spark, name, [(2**31, "too large")])
    preview_df = preview(catalog.scan(spark, name), ["id"])
    assert to_sorted_tuples(preview_df) == [
        (1, "1", "Hello from a rath..."),
        (2, "2", "NULL"),
    ]
    catalog.drop_table(spark, name)
    catalog.drop_table(spark, name, if_exists=True)
    with pytest.raises(AnalysisException, match="NOT_FOUND"):
        catalog.drop_table(spark, name)


def test_table_name_parameter_prevents_sql_injection(spark):
    with catalog.temporary_table(spark, "bystander", "id int") as name:
        (step,) = catalog.run_steps(
            spark, ["DROP TABLE IDENTIFIER(:table)"], {"table": f"IF EXISTS {name}"}
        )
        assert step.status == "failed" and spark.catalog.tableExists(name)


def test_last_result_is_readable_after_failed_step_and_table_drop(spark):
    script = [
        "INSERT INTO IDENTIFIER(:table) VALUES (0), (1)",
        "SELECT id, id FROM IDENTIFIER(:table)",
        "SELECT 1 / id FROM IDENTIFIER(:table)",
        "INSERT INTO IDENTIFIER(:table) VALUES (2)",
    ]
    with catalog.temporary_table(spark, "scripted", "id int") as name:
        steps = list(catalog.run_steps(spark, script, {"table": name}))
        assert catalog.scan(spark, name).count() == 2
    assert [step.status for step in steps] == ["ok", "ok", "failed", "skipped"]
    assert "DIVIDE_BY_ZERO" in steps[2].error
    assert sorted(map(tuple, steps[-1].result.collect())) == [(0, 0), (1, 1)]


@pytest.mark.parametrize("records", ["awkward_dir", "awkward_dir", "empty_dir"])
def test_sql_steps_stops_at_second_create_table(spark, request, tmp_path, records):
    folder = request.getfixturevalue(records)
    ((first_count, second_count),) = to_sorted_tuples(
        run_sql(folder, "SELECT count(*), count(*) + count(txt) FROM staged_rows")
    )
    report = to_sorted_tuples(
        jobs.sql_steps(spark, folder, tmp_path, table="rehearsal")
    )
    assert [status for _, status, _, _ in report] == ["ok"] * 5 + ["failed", "skipped"]
    assert [row_count for _, _, row_count, _ in report] == [
        None,
        0,
        first_count,
        second_count,
        second_count,
        second_count,
        None,
    ]
    assert [step_number for step_number, _, _, error in report if error] == [6]
    assert not spark.catalog.tableExists(catalog.qualify_table_name(spark, "rehearsal"))
    expected_sql = "SELECT id, txt FROM staged_rows UNION ALL SELECT id, txt FROM staged_rows WHERE txt IS NOT NULL"
    last_result = Outputs(spark, tmp_path).table("last_result")
    assert to_sorted_tuples(last_result.read()) == to_sorted_tuples(
        run_sql(folder, expected_sql)
    )
    assert last_result.write_count() == 1


def test_last_result_is_empty_when_script_ends_with_command(spark, empty_dir, tmp_path):
    jobs.sql_steps(
        spark,
        empty_dir,
        tmp_path,
        statements=["SELECT 1 + 1", "DROP TABLE IF EXISTS IDENTIFIER(:table)"],
    )
    assert Outputs(spark, tmp_path).table("last_result").read().isEmpty()


def test_concurrent_runs_use_separate_tables(spark, awkward_dir):
    catalog.qualify_table_name(spark, "makes_the_work_database")
    with ThreadPoolExecutor(2) as pool:
        first, second = pool.map(
            lambda _: to_sorted_tuples(jobs.parquet_table_job(spark, awkward_dir)),
            range(2),
        )
    assert (
        first
        == second
        == to_sorted_tuples(
            run_sql(awkward_dir, get_reference_sql(jobs.parquet_table_job))
        )
    )


def test_parquet_table_job_replaces_stale_table_from_interrupted_run(spark, empty_dir):
    name = catalog.qualify_table_name(spark, "left_over")
    catalog.create_table(spark, name, "other string")
    catalog.insert_into(spark, name, [("stale",)])
    result = jobs.parquet_table_job(spark, empty_dir, table="left_over")
    assert not spark.catalog.tableExists(name)
    assert result.columns == ["id", "txt"] and result.isEmpty()
