"""Test the pipeline on a corpus with injected defects, and every job on empty tables."""

import random

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from jobtrail.llm import jobs
from jobtrail.llm.tables import read_table
from jobtrail.plans import get_module_jobs
from jobtrail.sources.scratch import materialize
from tests.compare import to_sorted_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, words, write_corpus


def test_each_stage_removes_only_its_injected_defects(spark, tmp_path):
    rng = random.Random(1)
    vocabulary = words(rng, 60)
    texts = {n: " ".join(rng.choices(vocabulary, k=50)) for n in range(200)}
    toxic_ids = set(range(0, 200, 4))
    benchmark_text = " ".join(words(rng, 12))
    texts |= {n: f"{texts[n]} zzyzx" for n in toxic_ids}
    texts |= {
        201: texts[1].upper(),
        202: f"{texts[1]} more",
        3: f"{texts[3]} {benchmark_text}",
        5: f"{texts[5]} a@example.com",
    }
    texts |= dict(enumerate(EDGE_CASE_TEXTS, start=300)) | {None: "no id"}
    folder = write_corpus(
        tmp_path,
        documents=[
            (n, text, None, None, text and len(text) or 0)
            for n, text in [*texts.items(), (7, texts[7])]
        ],
        labels=[(n, int(n in toxic_ids)) for n in range(150)],
        benchmark=[(1, benchmark_text)],
    )
    conflicting_columns = {
        name: lit("own")
        for name in ("score", "kept", "n_hit", "document", "personal_data", "length")
    }
    docs = read_table(spark, folder, "documents").withColumns(conflicting_columns)
    *filters, (_, pack) = corpus_pipeline.STAGES
    remaining_ids = set(texts)
    expected_dtypes = docs.dtypes
    for (_, stage), removed_ids in zip(
        filters, [toxic_ids, {201, 202}, {3}, set()], strict=True
    ):
        docs, remaining_ids = (
            materialize(stage(spark, docs, folder)),
            remaining_ids - removed_ids,
        )
        assert (
            docs.dtypes == expected_dtypes
            and {row.doc_id for row in docs.select("doc_id").collect()} == remaining_ids
        )

    texts[5] = texts[5].replace("a@example.com", "[EMAIL]")
    output_rows = to_sorted_tuples(docs.select("doc_id", "text", "n_chars"))
    assert len(output_rows) == len(remaining_ids) and all(
        (text, n_chars) == (texts[n], len(text or ""))
        for n, text, n_chars in output_rows
    )
    assert {
        piece.doc_id for piece in pack(spark, docs, folder).collect()
    } == remaining_ids


@pytest.mark.parametrize("job", [*get_module_jobs(jobs).values(), corpus_pipeline.run])
def test_job_returns_no_rows_for_empty_tables(spark, tmp_path, job):
    assert job(spark, write_corpus(tmp_path)).collect() == []
