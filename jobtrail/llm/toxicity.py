"""Score documents for toxicity with a convolutional network and filter them using per-language thresholds."""

from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from jobtrail.llm.convolution import TextCNN, train_network
from jobtrail.llm.texts import (
    with_computed_columns,
    release_memory,
    get_temp_column_name,
    whole_text,
)
from jobtrail.llm.thresholds import THRESHOLD_STEPS, find_best_threshold
from jobtrail.operators.joins import lookup_join, size_aware_lookup_join
from jobtrail.sources.scratch import materialize

DEFAULT_THRESHOLD = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """A trained network and a lookup table with the ``threshold`` for each ``lang`` in the labelled data."""

    network: TextCNN
    thresholds: DataFrame


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    texts_per_label: int = 5000,
    bytes_per_label: int = 10 << 20,
) -> ToxicityModel:
    """Train on the documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``. Conflicts resolve to 1.

    The network is trained on a hash-based sample of distinct, untruncated texts, capped per label at
    ``texts_per_label`` texts and ``bytes_per_label`` total bytes. Thresholds are then calibrated to minimise errors
    over all labelled documents in each language. If there are no labels, no document is classified as toxic.
    """
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).filter(
        col("toxic").isin(0, 1)
    )
    valid_labels = materialize(
        valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    texts = documents.select(
        "doc_id", col("lang").cast("string"), whole_text().alias("text")
    )
    labelled = size_aware_lookup_join(texts, valid_labels, "doc_id", "inner")
    network = train_network(
        *_sample_training_data(labelled, texts_per_label, bytes_per_label)
    )
    # The driver process would otherwise retain the training memory for the rest of the application.
    release_memory()
    histograms = (
        _score_documents(labelled, network)
        .groupBy(
            "lang",
            (floor(col("score") * THRESHOLD_STEPS) / THRESHOLD_STEPS).alias("score"),
        )
        .agg(F.sum("toxic").alias("n_toxic"), count("*").alias("n"))
    )
    thresholds = histograms.groupBy("lang").applyInArrow(
        _calibrate_threshold, "lang string, threshold double"
    )
    return ToxicityModel(network, materialize(thresholds))


def classify_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add the toxicity ``score``, the per-language ``threshold`` and a ``rejected`` flag (score >= threshold).

    The score is between 0 and 1 and depends only on the full text; null text is scored as an empty string.
    A null or unknown ``lang`` uses the default threshold of 0.5. Duplicate rows get identical results. Existing
    columns with one of the three output names are overwritten, and all others pass through.
    """
    temp_col = get_temp_column_name(documents)
    return (
        lookup_join(
            _score_documents(documents, model.network),
            model.thresholds.withColumnRenamed("threshold", temp_col),
            "lang",
        )
        .withColumn("threshold", coalesce(temp_col, lit(DEFAULT_THRESHOLD)))
        .withColumn("rejected", col("score") >= col("threshold"))
        .drop(temp_col)
    )


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out documents classified as toxic, preserving the input columns."""
    packed = documents.select("text", "lang", struct("*").alias("document"))
    return (
        classify_toxicity(packed, model).filter(~col("rejected")).select("document.*")
    )


def _score_documents(documents: DataFrame, network: TextCNN) -> DataFrame:
    weights = documents.sparkSession.sparkContext.broadcast(vars(network))

    def score_batch(texts: list[str]) -> zip:
        # Round the scores because the least significant digits vary with how texts are batched.
        return zip(TextCNN(**weights.value).probabilities(texts).round(6))

    return with_computed_columns(documents, "text", "score double", score_batch)


def _calibrate_threshold(histogram: pa.Table) -> pa.Table:
    bins = list(zip(*histogram.select(["score", "n_toxic", "n"]).to_pydict().values()))
    return pa.table(
        {"lang": histogram["lang"][:1], "threshold": [find_best_threshold(bins)]}
    )


def _sample_training_data(
    labelled: DataFrame, max_texts: int, max_bytes: int
) -> tuple[list[str], list[int]]:
    """Sample texts and their labels. Sizes are checked first so the data collected to the driver stays within limits."""
    hashed = labelled.select(
        "text",
        "toxic",
        xxhash64("text").alias("draw"),
        octet_length("text").alias("n_bytes"),
    )
    hashed = hashed.filter(col("n_bytes") <= max_bytes)
    sizes = materialize(hashed.drop("text").distinct())
    is_sampled = lit(False)
    for has_label in (col("toxic") == 0, col("toxic") == 1):
        candidates = sizes.filter(has_label).orderBy("draw").take(max_texts)
        within_budget = [
            row
            for row, total in zip(
                candidates, accumulate(row.n_bytes for row in candidates)
            )
            if total <= max_bytes
        ]
        if within_budget:
            is_sampled |= has_label & (col("draw") <= within_budget[-1].draw)
    rows = sorted(
        hashed.filter(is_sampled).select("text", "toxic").distinct().collect()
    )
    return [row.text for row in rows], [row.toxic for row in rows]
