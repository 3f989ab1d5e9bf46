"""Aligned text tables: a header, a dashed separator and one line per row, with cells padded to the column width."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    concat,
    concat_ws,
    greatest,
    inline,
    length,
    lit,
    posexplode,
    rpad,
    size,
    struct,
    transform,
    when,
)

from jobtrail.functions.text import null_to_empty
from jobtrail.operators.ordered import sort_with_row_numbers

COLUMN_GAP = "  "


def _format_line(
    cells: Sequence[Column], widths: Sequence[Column], filler: str = " "
) -> Column:
    return concat_ws(
        COLUMN_GAP, *[rpad(cell, width, filler) for cell, width in zip(cells, widths)]
    )


def _format_header(headers: Sequence[str], widths: Sequence[Column]) -> Column:
    header_line = _format_line([lit(header) for header in headers], widths)
    return array(
        header_line, _format_line([lit("")] * len(headers), widths, filler="-")
    )


def _to_string(name: str) -> Column:
    return null_to_empty(col(name).cast("string"))


def compute_column_widths(df: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Compute the maximum header or cell length, in code points, for each column in ``headers``."""
    widths = [
        struct(
            lit(name).alias("column_name"),
            lit(header).alias("header"),
            greatest(lit(len(header)), F.max(length(_to_string(name)))).alias("width"),
        )
        for name, header in headers.items()
    ]
    return df.agg(array(*widths).alias("widths")).select(inline("widths"))


def format_aligned_table(
    df: DataFrame,
    headers: Mapping[str, str],
    widths: Mapping[str, int],
    order_by: Sequence[str],
    empty_message: str,
) -> DataFrame:
    """Format ``df`` as ``line_no`` and ``line`` rows, using `compute_column_widths` values keyed by column name.

    The partitions are already in line order, so no further sort is needed before writing.
    """
    width_cols = [lit(widths[name]) for name in headers]
    header_lines = (
        array(lit(empty_message))
        if df.isEmpty()
        else _format_header(list(headers.values()), width_cols)
    )
    header_df = df.sparkSession.range(1, numPartitions=1).select(
        posexplode(header_lines).alias("line_no", "line")
    )
    numbered = sort_with_row_numbers(df, order_by, "line_no", start=2)
    return header_df.unionByName(
        numbered.select(
            "line_no",
            _format_line(list(map(_to_string, headers)), width_cols).alias("line"),
        )
    )


def format_aligned_table_per_row(
    df: DataFrame, array_column: str, headers: Mapping[str, str], empty_message: str
) -> DataFrame:
    """Replace ``array_column``, an array of structs of string cells, with an array of formatted table ``lines``."""
    widths = {
        f"_width_{name}": greatest(
            lit(len(header)), array_max(transform(col(array_column)[name], length))
        )
        for name, header in headers.items()
    }
    width_cols = [col(name) for name in widths]
    body = transform(
        array_column,
        lambda entry: _format_line([entry[name] for name in headers], width_cols),
    )
    table = concat(_format_header(list(headers.values()), width_cols), body)
    lines = when(size(array_column) > 0, table).otherwise(array(lit(empty_message)))
    return df.withColumns(widths).withColumn("lines", lines).drop(array_column, *widths)
