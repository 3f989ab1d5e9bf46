"""Test PII detection against reference rules and hand-labeled sentences. All addresses and numbers are fictitious."""

import hashlib
import random
import re

import pytest
from pyspark.sql.functions import lit

from jobtrail.llm import jobs
from jobtrail.llm.boosting import fit_trees
from jobtrail.llm.personal_data import (
    find_personal_data,
    fit_span_model,
    redact_personal_data,
)
from jobtrail.llm.span_examples import generate_synthetic_examples
from jobtrail.llm.tables import read_table
from jobtrail.llm.thresholds import find_best_threshold
from tests.compare import get_physical_plan, to_sorted_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, write_corpus


def extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def is_card(value: str) -> bool:
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(extract_digits(value)[::-1])
    )
    return 16 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}

REDACTION_CASES = {
    "Write to jo.doe [at] example [dot] org today": "Write to [EMAIL] today",
    "reach jane at example dot com.": "reach [EMAIL].",
    "\U0001f600 josé@example.es \U0001f600 a@example.com": "\U0001f600 [EMAIL] \U0001f600 [EMAIL]",
    "Our office: (202) 555-0143, ask for Sam": "Our office: [PHONE], ask for Sam",
    "Please call me on 2025550143 tonight": "Please call me on [PHONE] tonight",
    "blocked 192[.]0[.]2[.]17 and 2001:db8::8a2e:370:7334 today": "blocked [IP] and [IP] today",
    "pay with 3782 822463 10005 or 4111 1111 1111 1111": "pay with [CARD] or [CARD]",
    "IBAN DE00 1234 5678 9012 3456 78, SSN 900-12-3456": "IBAN [IBAN], SSN [NATIONAL_ID]",
    "a host at 192.0.2.17 answered": "a host at [IP] answered",
    "see +1 (202) 555-0143 4111111111111111 and more": "see [PHONE] [CARD] and more",
    "x +1 192.168.100.200 y": "x [PHONE] y",
}
NON_PII_TEXTS = [
    "Released on 2024-03-15 at 12:30:45 under the License, Version 2.0.",
    "Your order 2025550143 has 1234567 parts and cost 12 345 678 in 1990-1995.",
    "See the notes at example.com, as pi is 3.14159265.",
    "invoice 1234567812345678 was paid",
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(generate_synthetic_examples(spark))


def test_report_spans_match_reference_rules(spark, sample_dir, tmp_path):
    rng = random.Random(3)
    fragments = [
        *"@.+-_( )\né\U0001f600",
        "a",
        "b.c",
        "a@b.c",
        "0",
        "12",
        "255.",
        "256.",
        "1.2.3",
        "4111 1111 ",
        "1111",
    ]
    texts = [
        "".join(rng.choices(fragments, k=60)) for _ in range(400)
    ] + EDGE_CASE_TEXTS[:-1]
    texts += [
        row.text
        for row in read_table(spark, sample_dir, "documents")
        .where("text rlike '[0-9]'")
        .collect()
    ]
    report = jobs.personal_data_report(
        spark, write_corpus(tmp_path, documents=enumerate(texts))
    )
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(report))
    for text, (_, *counts, digest, reported_spans) in zip(
        texts, to_sorted_tuples(report), strict=True
    ):
        spans_by_kind = [
            [
                f"{kind}:{match.start()}:{match.end()}"
                for match in re.finditer(pattern, text or "")
                if is_valid(match[0])
            ]
            for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        ]
        expected = sum(spans_by_kind, [])
        assert counts == list(map(len, spans_by_kind))
        assert digest == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert [
            span for span in reported_spans.split(",") if span in expected
        ] == expected


def test_redacts_obfuscated_pii_and_preserves_non_pii_and_edge_case_texts(spark, model):
    expected = {
        **REDACTION_CASES,
        **{text: text for text in NON_PII_TEXTS + EDGE_CASE_TEXTS},
    }
    documents = make_df(
        spark, "documents", [(None, text, text) for text in expected] * 2
    ).withColumn("c", lit(1))
    redacted = redact_personal_data(documents, model).select("lang", "text").collect()
    assert dict(redacted) == expected and len(redacted) == 2 * len(expected)


def test_error_rate_is_low_on_held_out_examples(spark, model):
    held_out_df = (
        generate_synthetic_examples(spark, 7000)
        .exceptAll(generate_synthetic_examples(spark))
        .withColumn("personal_data", lit(0))
    )
    rows = find_personal_data(held_out_df, model).collect()
    n_errors = sum(
        [span[1:3] for span in row.personal_data] != [span[1:] for span in row.spans]
        for row in rows
    )
    assert n_errors / len(rows) < 0.03


def test_long_runs_and_many_spans_avoid_stack_overflow_and_quadratic_time(spark, model):
    long_runs = ["1" * 200_000, "a" * 200_000 + "@", "+1" + " " * 200_000]
    documents = make_df(
        spark,
        "documents",
        enumerate([*long_runs, "a@b" + ".c" * 50_000, "é a@b.cc " * 10_000]),
    )
    redacted = [
        text
        for _, text in to_sorted_tuples(
            redact_personal_data(documents, model).select("doc_id", "text")
        )
    ]
    assert redacted == [*long_runs, "[EMAIL]", "é [EMAIL] " * 10_000]


def test_falls_back_to_rules_without_training_examples(spark):
    documents = make_df(spark, "documents", [(1, "a@example.com or (202) 555-0143")])
    redacted = redact_personal_data(
        documents, fit_span_model(generate_synthetic_examples(spark, 0))
    )
    assert redacted.first().text == "[EMAIL] or (202) 555-0143"


def test_trees_learn_feature_interaction_and_compile_to_equivalent_sql(spark):
    examples = [
        ([a, b], 50 * (a > 1 and b != 2), 50) for a in range(4) for b in range(4)
    ]
    trees = fit_trees(examples)
    scored_df = spark.createDataFrame(
        examples, "x array<int>, n_positive int, n int"
    ).selectExpr("*", trees.sql("x"))
    for features, n_positive, n_total, probability in scored_df.collect():
        assert probability == pytest.approx(trees.probability(features))
        assert probability == pytest.approx(n_positive / n_total, abs=0.05)


def test_threshold_stays_at_default_without_enough_examples():
    assert find_best_threshold([]) == find_best_threshold([(0.2, 1, 1)]) == 0.5
    assert find_best_threshold([(0.2, 50, 50), (0.1, 0, 50)]) == 0.2
    assert find_best_threshold([(0.7, 0, 50), (0.9, 50, 50)]) == 0.71
