"""Parse the ASCII tables printed by ``DataFrame.show``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    get,
    length,
    lit,
    nullif,
    posexplode,
    size,
    split,
    substr,
    trim,
)

from jobtrail.operators.statements import get_completion_polls
from jobtrail.sources.schemas import STATEMENT_KEY

_LINE_OUTSIDE_GRID = r"(?md)^(?![+|]).*\n?"


def _is_cell_line(line: Column) -> Column:
    return line.startswith("|") & line.endswith("|") & (line != "|")


def _split_cells(line: Column) -> Column:
    return split(substr(line, lit(2), length(line) - 2), r"\|")


def parse_printed_cells(statement_polls: DataFrame) -> DataFrame:
    """Parse the tables in each finished statement's output into one row per cell, with its column name.

    Rows whose cell count differs from the header's, e.g. because a value contains ``|``, are skipped.
    """
    outputs = get_completion_polls(statement_polls, "output_text").filter(
        col("output_text").contains("|")
    )
    grid_texts = array_remove(split("output_text", _LINE_OUTSIDE_GRID), "")
    grids = outputs.select(
        *STATEMENT_KEY, posexplode(grid_texts).alias("grid", "text")
    ).select(
        *STATEMENT_KEY,
        "grid",
        F.filter(split("text", "\n"), _is_cell_line).alias("lines"),
    )
    rows = (
        grids.withColumn("header", _split_cells(get("lines", 0)))
        .select(
            *STATEMENT_KEY,
            "grid",
            "header",
            posexplode("lines").alias("row_no", "line"),
        )
        .withColumn("cells", _split_cells(col("line")))
        .filter((col("row_no") > 0) & (size("cells") == size("header")))
    )
    return rows.select("*", posexplode("cells").alias("column", "cell")).select(
        *STATEMENT_KEY,
        (col("grid") + 1).alias("grid_no"),
        "row_no",
        (col("column") + 1).alias("col_no"),
        trim(get("header", "column")).alias("column_name"),
        nullif(trim("cell"), lit("NULL")).alias("cell"),
    )
