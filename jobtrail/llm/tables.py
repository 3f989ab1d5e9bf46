"""Helpers for reading corpus tables, locating tokenizer files and assigning rows to folds."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from jobtrail.sources.files import join_path


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read ``<corpus_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(join_path(corpus_dir, f"{name}.parquet"))


def resolve_tokenizer_path(name: str) -> str:
    """Return a tokenizer's file path, resolving relative names against the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ.get("TOKENIZER_DIR", ""), name)


def is_in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. False for a null id."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
