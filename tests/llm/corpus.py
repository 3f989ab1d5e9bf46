"""Helpers for building small synthetic test corpora."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, html string, url string",
    "embeddings": "vec_id bigint, embedding array<float>",
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "\0",
    "12 34",
    "\U0001f600 \N{KELVIN SIGN}İß   ",
    "long" * 50_000,
]


def words(rng: random.Random, count: int, letters: str = "abcdefghij") -> list[str]:
    return ["".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(count)]


def to_arrow_table(name: str, rows) -> pa.Table:
    """Build an Arrow table from tuples using a schema in `TABLE_SCHEMAS`. Omitted trailing columns are null."""
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(spark: SparkSession, name: str, rows) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(name, rows), TABLE_SCHEMAS[name])


def write_corpus(output_dir: Path, **tables) -> str:
    """Write each table in `TABLE_SCHEMAS` as Parquet. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
