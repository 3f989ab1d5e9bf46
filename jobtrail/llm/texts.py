"""Helpers for applying Python functions to a text column in size-limited chunks."""

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

T = TypeVar("T")

# Small enough that the arrays derived from one chunk fit in the CPU cache.
CHUNK_CHARS = 1 << 18
BATCH_BYTES = 9 << 20
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to `BATCH_BYTES` unless the session already sets a limit. Results are unaffected.

    Several copies of each batch are held off-heap, and Spark's default is sized for short rows.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)


def whole_text(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return make_valid_utf8(coalesce(col(column), lit("")))


def chunk_by_size(
    items: Iterable[T], size_fn: Callable[[T], int] = len, budget: int = CHUNK_CHARS
) -> Iterator[list[T]]:
    """Yield chunks of consecutive items, ending each once its size reaches ``budget``. No item is split or dropped."""
    chunk, chunk_size = [], 0
    for item in items:
        chunk.append(item)
        chunk_size += size_fn(item) + 1
        if chunk_size >= budget:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def release_memory() -> None:
    """Release unused memory to the OS. Also switch Arrow to the allocator NumPy uses, so one call covers both."""
    pa.default_memory_pool().release_unused()
    pa.set_memory_pool(pa.system_memory_pool())
    pa.default_memory_pool().release_unused()


def _iter_with_memory_release(batches: Iterable[T]) -> Iterator[T]:
    """Yield batches, releasing memory after each. Python workers are reused across tasks and would retain it."""
    release_memory()
    for batch in batches:
        yield batch
        release_memory()


def iter_arrow_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as tuples, converting to Python values lazily."""
    for batch in _iter_with_memory_release(batches):
        for row in zip(*batch.columns):
            yield tuple(value.as_py() for value in row)


def with_computed_columns(
    df: DataFrame,
    column: str,
    schema_ddl: str,
    compute_fn: Callable[[list[str]], Iterable[tuple]],
    chunk_chars: int = CHUNK_CHARS,
) -> DataFrame:
    """Add or replace the columns declared in ``schema_ddl``, without a shuffle.

    ``compute_fn`` takes a chunk of complete texts and returns one tuple per text. Only the text is sent to Python.
    """
    limit_arrow_batch_size(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    @arrow_udf(schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in _iter_with_memory_release(batches):
            chunks = chunk_by_size((text.as_py() for text in batch), budget=chunk_chars)
            yield pa.concat_arrays(
                [pa.array(list(compute_fn(chunk)), arrow_type) for chunk in chunks]
            )

    # Mark the UDF nondeterministic, or a filter on its result would be pushed down and evaluate it a second time.
    return with_struct_fields(
        df, compute_udf.asNondeterministic()(whole_text(column)), schema.names
    )


def with_struct_fields(
    df: DataFrame, struct_col: Column, field_names: Iterable[str]
) -> DataFrame:
    """Add struct fields as top-level columns, evaluating the struct only once."""
    temp_col = get_temp_column_name(df)
    return (
        df.withColumn(temp_col, struct_col)
        .withColumns({name: col(temp_col)[name] for name in field_names})
        .drop(temp_col)
    )


def get_temp_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    return "_" * (1 + max(map(len, df.columns), default=0))
