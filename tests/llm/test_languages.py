"""Test language identification against held-out labels and exact n-gram sets."""

import random
import unicodedata
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import count, count_if, expr, lit

from jobtrail.llm import jobs, languages
from jobtrail.llm.hashing import hash_ngrams
from jobtrail.llm.languages import identify_languages, fit_language_filters
from jobtrail.llm.tables import read_table
from tests.compare import to_sorted_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, words, write_corpus

# Eleven synthetic languages, each with its own alphabet, so the bitmask needs more than one byte.
ALPHABETS = {
    f"l{n:02}": "".join(map(chr, range(0x4E00 + 6 * n, 0x4E06 + 6 * n)))
    for n in range(11)
}

# Synthetic text batches covering repeated windows, unique windows and alphabets too large to integer-encode.
PROSE = [" ".join(words(random.Random(n), 400, "abcé")) for n in range(20)]
TEXT_BATCHES = {
    "repetitive": PROSE,
    "odd and repeated": [(text or "")[:500] for text in EDGE_CASE_TEXTS] * 2
    + PROSE[:3],
    "without letters": ["", "12 34", "\0"],
    "one letter": ["a" * 40],
    "many letters": ["".join(map(chr, range(0x4E00, 0x4F40))), *PROSE],
    "varied": [
        " ".join(words(random.Random(n), 100, "abcdefghijklmnopqrstuvwxyz"))
        for n in range(5)
    ],
    "too many letters": ["".join(map(chr, range(0x4E00, 0x6800))), *PROSE],
}


def reference_ngram_hashes(text: str) -> np.ndarray:
    """Hash every character n-gram of the normalized text, extracting each one naively by slicing."""
    letters_only = "".join(
        char if unicodedata.category(char)[0] in "LM" else " " for char in text.lower()
    )
    padded = " ".join(["", *letters_only.split(), ""])
    hashes = []
    for order in languages.NGRAM_ORDERS:
        ngrams = [
            padded[start : start + order] for start in range(len(padded) - order + 1)
        ]
        code_points = np.array(
            [list(map(ord, ngram)) for ngram in ngrams if ngram != " "], np.uint64
        ).reshape(-1, order)
        hashes.append(hash_ngrams(code_points.T, order)[0])
    return np.concatenate(hashes)


@pytest.fixture(scope="module")
def planes():
    return np.random.default_rng(3).integers(0, 256, (2, 1 << 10), np.uint8)


@pytest.fixture(scope="module")
def training(spark):
    rng = random.Random(1)
    return make_df(
        spark,
        "documents",
        [
            (0, " ".join(words(rng, 2000, alphabet)), lang)
            for lang, alphabet in ALPHABETS.items()
        ],
    )


def test_accuracy_on_held_out_documents(spark, sample_dir):
    predictions_df = jobs.document_languages(spark, sample_dir).join(
        read_table(spark, sample_dir, "documents"), "doc_id"
    )
    n_correct, n_total = (
        predictions_df.filter("held_out")
        .agg(count_if(expr("lang = lang_pred")), count("*"))
        .first()
    )
    assert n_total > 200 and n_correct / n_total > 0.98


def test_scores_correct_for_false_positives_in_saturated_filters(spark, training):
    filters = fit_language_filters(training, slots_per_gram=1)
    rng = random.Random(2)
    assert np.all(filters.false_positive_rates() > 0.3)
    labeled_rows = [
        (n, " ".join(words(rng, 300, alphabet)), lang)
        for n, (lang, alphabet) in enumerate(ALPHABETS.items())
    ]
    documents = make_df(
        spark,
        "documents",
        [*labeled_rows, (99, " ".join(words(rng, 3000, "abcdefghijklmnopqrstuvwxyz")))],
    )
    *known_lang_rows, unknown_lang_row = (
        identify_languages(documents, filters).orderBy("doc_id").collect()
    )
    assert [row.lang_pred for row in known_lang_rows] == list(ALPHABETS)
    assert (
        min(row.score for row in known_lang_rows) > 0.8 and unknown_lang_row.score < 0.2
    )


def test_handles_edge_case_texts_duplicate_rows_and_column_name_collisions(
    spark, training
):
    documents = make_df(
        spark, "documents", [*enumerate(EDGE_CASE_TEXTS)] * 2
    ).withColumns({"score": lit("x"), "_": lit(1)})
    predictions = identify_languages(
        documents, fit_language_filters(training)
    ).collect()
    assert len(predictions) == 2 * len(set(predictions)) == 2 * len(EDGE_CASE_TEXTS)
    for row in predictions:
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, row.text or "")))
        assert 0 <= row.score <= 1 and row["_"] == 1


def test_training_skips_held_out_and_null_labels_and_ties_resolve_to_first_language(
    spark, tmp_path
):
    rows = [
        (0, "Same words", "b"),
        (1, "same words", "a"),
        (2, "same words", None),
        (5, "same words", "0"),
    ]
    predictions_df = jobs.document_languages(
        spark, write_corpus(tmp_path, documents=rows)
    )
    assert to_sorted_tuples(predictions_df) == [
        (n, n == 5, "a", 1.0, 0.0) for n in (0, 1, 2, 5)
    ]


def test_predicts_undetermined_without_training_labels(spark, tmp_path):
    predictions_df = jobs.document_languages(
        spark, write_corpus(tmp_path, documents=[(0, "words")])
    )
    assert to_sorted_tuples(predictions_df) == [(0, False, "und", 0.0, 0.0)]


@pytest.mark.parametrize("texts", TEXT_BATCHES.values(), ids=TEXT_BATCHES)
def test_hit_rates_match_naive_lookup(texts, planes):
    for text, hit_rates in zip(
        texts, languages._compute_hit_rates(texts, planes), strict=True
    ):
        hashes = reference_ngram_hashes(text)
        masks = np.bitwise_and.reduce(
            [planes[:, slots] for slots in languages._slots(hashes, planes.shape[1])]
        )
        hits = np.unpackbits(masks, axis=0, bitorder="little").sum(axis=1)
        assert hit_rates.tolist() == (hits / max(len(hashes), 1)).tolist()


@pytest.mark.parametrize("texts", TEXT_BATCHES.values(), ids=TEXT_BATCHES)
def test_ngram_counts_match_naive_counts(texts):
    actual = [
        pair
        for hashes, counts in languages._count_ngrams(texts)
        for pair in zip(hashes.tolist(), counts.tolist())
    ]
    assert sorted(actual) == sorted(
        Counter(
            np.concatenate([reference_ngram_hashes(text) for text in texts]).tolist()
        ).items()
    )


@pytest.mark.parametrize(("held", "summed_whole"), [(1 << 20, True), (1000, False)])
def test_partition_counts_aggregate_per_language_regardless_of_flush_frequency(
    monkeypatch, held, summed_whole
):
    monkeypatch.setattr(languages, "_HELD_COUNTS", held)
    # Repeat the first row enough times to fill several text batches.
    row_counts = {
        ("a", PROSE[0]): 1000,
        ("b", PROSE[0]): 1,
        ("a", PROSE[1]): 2,
        ("", "x"): 1,
        ("a", ""): 1,
        ("c", "12"): 1,
    }
    batch = pa.record_batch(
        [list(column) for column in zip(*Counter(row_counts).elements())],
        ["lang", "text"],
    )
    output_batches = list(languages._count_partition_ngrams(iter([batch])))
    actual = Counter()
    expected = Counter()
    for row in pa.Table.from_batches(output_batches).to_pylist():
        actual[row["lang"], row["gram"]] += row["n"]
    for (lang, text), n in row_counts.items():
        for ngram_hash in reference_ngram_hashes(text).view(np.int64).tolist():
            expected[lang, ngram_hash] += n
    assert actual == expected
    assert (sum(map(len, output_batches)) == len(actual)) == summed_whole
    assert all(len(counts["lang"].unique()) <= 1 for counts in output_batches)


def test_duplicate_ngrams_are_looked_up_once(monkeypatch, planes):
    original_slots = languages._slots
    queried_hashes = []
    monkeypatch.setattr(
        languages,
        "_slots",
        lambda hashes, n_slots: queried_hashes.extend(hashes)
        or original_slots(hashes, n_slots),
    )
    languages._compute_hit_rates(PROSE, planes)
    assert len(queried_hashes) == len(set(queried_hashes)) > 0


def test_batching_does_not_change_predictions_for_null_empty_and_duplicate_rows(
    spark, training
):
    texts = [
        None,
        "",
        ALPHABETS["l00"] * 50,
        "12 34",
        ALPHABETS["l10"] * 50,
        ALPHABETS["l00"] * 50,
    ]
    documents = make_df(spark, "documents", [(7, text) for text in texts])
    filters = fit_language_filters(training)
    batch_predictions = identify_languages(documents.coalesce(1), filters).collect()
    single_row_predictions = [
        identify_languages(make_df(spark, "documents", [(7, text)]), filters).first()
        for text in texts
    ]
    assert batch_predictions == single_row_predictions
    assert [row.lang_pred for row in batch_predictions] == [
        "und",
        "und",
        "l00",
        "und",
        "l10",
        "l00",
    ]
