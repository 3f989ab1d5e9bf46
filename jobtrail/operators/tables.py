"""General-purpose DataFrame operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    percentile_approx,
    row_number,
    struct,
)

from jobtrail.functions.text import format_cell


def count_rows(df: DataFrame, output_column: str = "c") -> DataFrame:
    """Return the row count as a single-row DataFrame."""
    return df.agg(count("*").alias(output_column))


def preview(
    df: DataFrame, order_by: Sequence[str], n_rows: int = 20, width: int = 20
) -> DataFrame:
    """Return the first rows by ``order_by``, numbered from 1, with cells as strings truncated to ``width``."""
    if width <= len("..."):
        raise ValueError("width must leave room for more than the three dots")
    row_no = row_number().over(Window.orderBy(*order_by)).alias("row_no")
    cells = [format_cell(df[name], width).alias(name) for name in df.columns]
    return df.orderBy(*order_by).limit(n_rows).select(row_no, *cells)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its 1-based position, name, data type and non-null count."""
    profiles = [
        struct(
            lit(position).alias("column_no"),
            lit(name).alias("column_name"),
            lit(data_type).alias("data_type"),
            count(df[name]).alias("n_values"),
        )
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    return df.agg(array(*profiles).alias("columns")).select(inline("columns"))


def fits_data_type(value: Column, data_type: str) -> Column:
    """Check whether a value can be cast to ``data_type``. Nulls always pass."""
    return value.isNull() | value.try_cast(data_type).isNotNull()


def split_by_range(df: DataFrame, column: str, n_splits: int) -> list[DataFrame]:
    """Split ``df`` into ``n_splits`` consecutive ranges of ``column`` with roughly equal row counts.

    Rows with equal values stay together, so a range may be empty. Nulls go to the first range.
    """
    if n_splits < 2:
        return [df]
    quantiles = [i / n_splits for i in range(1, n_splits)]
    bounds = df.agg(percentile_approx(column, quantiles).cast("array<string>")).first()[
        0
    ] or [None] * len(quantiles)
    data_type = df.schema[column].dataType
    exceeds_bound = [
        (col(column) > lit(bound).cast(data_type)).eqNullSafe(True) for bound in bounds
    ]
    return [
        df.filter(low & ~high)
        for low, high in zip([lit(True), *exceeds_bound], [*exceeds_bound, lit(False)])
    ]


def summarize_loads(staged: DataFrame) -> DataFrame:
    """Compute control totals per load for reconciling a stored table with its source loads."""
    return staged.groupBy("load_id").agg(
        count("*").alias("n_rows"),
        count_if(col("id").isNull()).alias("n_null_ids"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        coalesce(F.sum(length("txt")), lit(0)).alias("txt_chars"),
    )
