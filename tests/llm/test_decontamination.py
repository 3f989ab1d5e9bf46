"""Test benchmark decontamination against a SQL join on all word n-grams and hand-computed spans."""

import random

from pyspark.sql.functions import lit

from jobtrail.llm import decontamination, jobs, statements
from jobtrail.llm.decontamination import drop_contaminated, find_benchmark_passages
from tests.compare import (
    assert_tables_equal,
    get_physical_plan,
    run_sql,
    to_sorted_tuples,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, write_corpus


def make_overlapping_corpus() -> dict[str, list[tuple]]:
    """Build a corpus with a tiny vocabulary so that n-grams overlap, nest and match multiple benchmark items."""
    rng = random.Random(5)

    def make_text(n_words: int) -> str:
        return "".join(
            rng.choice(["a", "A", "a", "É"]) + rng.choice([" ", "_", ",\n"])
            for _ in range(n_words)
        )

    items = [(n, make_text(rng.randint(5, 14))) for n in range(12)]
    return {
        "benchmark": [
            *items,
            items[0],
            (20, items[1][1]),
            (21, None),
            (22, "?!"),
            (None, "x"),
            (23, "12"),
        ],
        "documents": list(
            enumerate(
                [*(make_text(rng.randint(0, 80)) for _ in range(60)), *EDGE_CASE_TEXTS]
            )
        ),
    }


def test_contamination_report_matches_reference_sql(spark, data_dir, tmp_path):
    for input_dir in (
        str(data_dir / "sf0.001"),
        write_corpus(tmp_path, **make_overlapping_corpus()),
    ):
        expected = run_sql(input_dir, statements.CONTAMINATION_REPORT)
        assert any(expected["contaminated"].to_pylist())
        assert_tables_equal(jobs.contamination_report(spark, input_dir), expected)


def test_question_and_answer_offsets_refer_to_original_text(spark):
    text = "\U0001f600 Intro: WHO wrote,  the böok? nobody knows; xwho wrote the böok"
    items = spark.createDataFrame(
        [("q1", "Who wrote the böok", "Knows")],
        "item_id string, ask string, answer string",
    )
    result_df = find_benchmark_passages(
        make_df(spark, "documents", [(1, text)]), items, ["ask", "answer"]
    )
    row = result_df.first()
    assert [text[passage.start : passage.end] for passage in row.passages] == [
        "WHO wrote,  the böok",
        "knows",
    ]
    assert (row.n_words, row.n_hit, row.item_ids) == (12, 5, ["q1"])
    assert "Exchange" not in get_physical_plan(result_df)


def test_splitting_items_across_automata_gives_same_result(spark):
    items, documents = (
        make_df(spark, name, rows) for name, rows in make_overlapping_corpus().items()
    )
    multi_pass_df = find_benchmark_passages(
        documents, items, automaton_bytes=150
    ).orderBy("doc_id")
    assert (
        multi_pass_df.collect()
        == find_benchmark_passages(documents, items).orderBy("doc_id").collect()
    )


def test_additional_scans_materialize_deduplicated_rows_without_text(
    spark, monkeypatch
):
    materialized_dfs = []
    monkeypatch.setattr(
        decontamination, "materialize", lambda df: materialized_dfs.append(df) or df
    )
    items = make_df(spark, "benchmark", enumerate("abcdefgh"))
    documents = make_df(
        spark, "documents", [(1, "a b c d e f g h")] * 50 + [(2, "clean"), (3, None)]
    )
    result_df = find_benchmark_passages(documents, items, automaton_bytes=12)
    assert to_sorted_tuples(result_df.groupBy("doc_id", "n_hit").count()) == [
        (1, 8, 50),
        (2, 0, 1),
        (3, 0, 1),
    ]
    assert [("text" in df.columns, df.count()) for df in materialized_dfs] == [
        (False, 1)
    ] * 2


def test_drop_contaminated_preserves_clean_rows_and_input_columns(spark):
    rows = [(1, "clean"), (1, "clean"), (None, None), (2, "a leak")]
    documents = make_df(spark, "documents", rows).select(
        "doc_id", "text", lit(9).alias("n_hit")
    )
    clean_df = drop_contaminated(documents, make_df(spark, "benchmark", [(1, "Leak")]))
    assert to_sorted_tuples(clean_df) == [
        (None, None, 9),
        (1, "clean", 9),
        (1, "clean", 9),
    ]
    assert drop_contaminated(documents, make_df(spark, "benchmark", [])).count() == 4
