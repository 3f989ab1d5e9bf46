"""Test the toxicity model against held-out labels, injected toxic words and numerical gradients."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from jobtrail.llm import jobs, toxicity
from jobtrail.llm.convolution import compute_gradients, train_network
from jobtrail.llm.tables import read_table
from jobtrail.llm.toxicity import drop_toxic, classify_toxicity, fit_toxicity_model
from tests.compare import to_sorted_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, words, write_corpus

SYNTHETIC_INSULT = "zzyzx"


def make_labeled_texts(count: int) -> list[tuple[str, int]]:
    """Return (text, label) pairs in which every other text contains the synthetic insult."""
    rng = random.Random(count)
    vocabulary = words(rng, 50)
    word_lists = [
        rng.sample(vocabulary, 20 - n % 2) + [SYNTHETIC_INSULT] * (n % 2)
        for n in range(count)
    ]
    return [
        (" ".join(rng.sample(word_list, 20)), int(SYNTHETIC_INSULT in word_list))
        for word_list in word_lists
    ]


@pytest.fixture(scope="module")
def tables(spark):
    """Return the documents and labels DataFrames. The insult is labeled non-toxic in language "yy"."""
    examples = [(text, "xx", label) for text, label in make_labeled_texts(400)] + [
        (SYNTHETIC_INSULT, "yy", 0)
    ] * 20
    documents = make_df(
        spark,
        "documents",
        [(n, text, lang) for n, (text, lang, _) in enumerate(examples)],
    )
    labels = [(n, label) for n, (_, _, label) in enumerate(examples)]
    return documents, make_df(
        spark, "labels", [*labels, *labels[:9], (0, None), (None, 1), (9999, 1)]
    )


@pytest.fixture(scope="module")
def model(tables):
    return fit_toxicity_model(*tables)


def test_recall_and_precision_on_held_out_documents(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    predictions = (
        jobs.toxicity_scores(spark, folder)
        .filter("held_out")
        .join(read_table(spark, folder, "labels"), "doc_id")
    )
    confusion_matrix = {
        (toxic, predicted): n
        for toxic, predicted, n in predictions.groupBy("toxic", "predicted")
        .count()
        .collect()
    }
    assert (
        confusion_matrix[1, 1]
        / (confusion_matrix[1, 1] + confusion_matrix.get((1, 0), 0))
        > 0.85
    )
    assert (
        confusion_matrix[1, 1]
        / (confusion_matrix[1, 1] + confusion_matrix.get((0, 1), 0))
        > 0.95
    )


def test_detects_toxic_word_at_end_of_long_text_without_affecting_adjacent_rows(
    spark, model
):
    texts = [
        *EDGE_CASE_TEXTS,
        "plain " * 200_000 + SYNTHETIC_INSULT.upper() + "!",
        "",
        SYNTHETIC_INSULT,
        "plain",
    ]
    documents = (
        make_df(spark, "documents", [*enumerate(texts)] * 2)
        .withColumn("score", lit("own"))
        .coalesce(1)
    )
    filtered_df = drop_toxic(documents, model)
    assert filtered_df.columns == documents.columns
    non_toxic_rows = [
        (n, "own")
        for n, text in enumerate(texts)
        if SYNTHETIC_INSULT not in str(text).lower()
    ]
    assert to_sorted_tuples(filtered_df.select("doc_id", "score")) == sorted(
        non_toxic_rows * 2
    )


def test_language_affects_threshold_but_not_score(spark, model):
    documents = make_df(
        spark,
        "documents",
        [
            (n, SYNTHETIC_INSULT, lang)
            for n, lang in enumerate(["xx", "yy", None, "new"])
        ],
    )
    predictions = (
        classify_toxicity(documents.withColumn("threshold", lit(0)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert len({row.score for row in predictions}) == 1
    assert [row.threshold > 0.5 for row in predictions] == [False, True, False, False]
    assert all(row.rejected == (row.score >= row.threshold) for row in predictions)


def test_training_sample_respects_text_and_byte_limits(tables, monkeypatch):
    samples = []
    monkeypatch.setattr(
        toxicity,
        "train_network",
        lambda *sample: samples.append(sample) or train_network(*sample),
    )
    fit_toxicity_model(*tables, texts_per_label=7)
    fit_toxicity_model(*tables, bytes_per_label=500)
    assert sorted(samples[0][1]) == [0] * 7 + [1] * 7
    assert 500 < len("".join(samples[1][0])) <= 1000


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    folder = write_corpus(
        tmp_path, documents=[(6, SYNTHETIC_INSULT), (7, None)], labels=[(6, 1)]
    )
    first, second = jobs.toxicity_scores(spark, folder).orderBy("doc_id").collect()
    assert first.held_out and first.score == second.score < 0.5


def test_wide_filters_learn_word_order():
    rng = random.Random(8)
    examples = [
        (
            " ".join([*words(rng, 3, "ab"), "go away" if n % 2 else "away go", "x"]),
            n % 2,
        )
        for n in range(500)
    ]
    texts, labels = zip(*examples)
    network = train_network(texts[:400], labels[:400], n_epochs=30, learning_rate=0.1)
    assert np.mean((network.probabilities(texts[400:]) >= 0.5) == labels[400:]) > 0.95


def test_gradients_match_finite_differences():
    texts, labels = zip(*make_labeled_texts(6))
    network = train_network(texts, labels)
    targets = 1 - np.array(labels)
    rng = np.random.default_rng(1)
    rows, offsets = network.embedding_rows(texts)
    embedding_indices, gradients = compute_gradients(
        network, np.split(rows, offsets[1:-1], axis=1), targets
    )
    parameters = [
        network.embeddings,
        *network.filters,
        network.filter_biases,
        network.output,
        network.output_bias,
    ]

    def perturb_and_compute_loss(parameter: np.ndarray, step: np.ndarray) -> float:
        parameter[
            embedding_indices if parameter is network.embeddings else slice(None)
        ] += step
        return -np.log(np.abs(1 - targets - network.probabilities(texts))).sum()

    for parameter, gradient in zip(parameters, gradients, strict=True):
        step = 2e-5 * rng.random(gradient.shape) * np.sign(gradient)
        loss_delta = perturb_and_compute_loss(
            parameter, step
        ) - perturb_and_compute_loss(parameter, -step)
        assert loss_delta == pytest.approx((gradient * step).sum(), rel=0.1)
