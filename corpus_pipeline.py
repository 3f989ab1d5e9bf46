"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the input table directory. Every stage except
the last preserves its input columns. See the operator docstrings for edge-case handling.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from jobtrail.cli import main
from jobtrail.llm.decontamination import drop_contaminated
from jobtrail.llm.jobs import PACKING_TOKENIZER, TOXICITY_TEST_FOLD
from jobtrail.llm.near_duplicates import drop_near_duplicates
from jobtrail.llm.packing import assemble_sequences, pack_documents
from jobtrail.llm.personal_data import fit_span_model, redact_personal_data
from jobtrail.llm.span_examples import generate_synthetic_examples
from jobtrail.llm.tables import is_in_fold, read_table, resolve_tokenizer_path
from jobtrail.llm.texts import get_temp_column_name
from jobtrail.llm.toxicity import drop_toxic, fit_toxicity_model
from jobtrail.sources.outputs import Outputs
from jobtrail.sources.records import spread
from jobtrail.sources.scratch import scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on ``labels``. Null and empty texts are kept."""
    train_labels = read_table(spark, sf_dir, "labels").filter(
        ~is_in_fold(*TOXICITY_TEST_FOLD)
    )
    return drop_toxic(docs, fit_toxicity_model(docs, train_labels))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one copy of the first document in each near-duplicate cluster. Texts with no words are all kept."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a ``benchmark`` item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. All rows are kept; those without PII are unchanged."""
    original_col = get_temp_column_name(docs)
    redacted = redact_personal_data(
        docs.withColumn(original_col, col("text")),
        fit_span_model(generate_synthetic_examples(spark)),
    )
    n_chars = when(col("text") != col(original_col), length("text")).otherwise(
        col("n_chars")
    )
    return redacted.withColumn("n_chars", n_chars).drop(original_col)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids, their checksum and its position in a sequence."""
    return pack_documents(docs, resolve_tokenizer_path(PACKING_TOKENIZER))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("personal_data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, each reading the materialized output of the previous stage.

    Outputs are Parquet tables named after the stages, in ``output_dir`` or, by default, the shared directory.
    """
    docs = read_table(spark, sf_dir, "documents")
    store = Outputs(spark, output_dir)
    for name, stage in STAGES:
        with scratch_scope():
            docs = store.write(name, stage(spark, spread(docs), sf_dir))
    return docs


def training_sequences(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and pack the documents, producing one row per padded sequence of token ids.

    Writes ``training_sequences``, plus an intermediate table named after each stage.
    """
    sequences = assemble_sequences(run(spark, input_dir, output_dir))
    return Outputs(spark, output_dir).write("training_sequences", sequences)


if __name__ == "__main__":
    main(jobs={"training_sequences": training_sequences})
