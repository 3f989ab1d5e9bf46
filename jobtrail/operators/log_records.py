"""Group log lines into multiline records, keeping each stack trace with its header line."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    get,
    lag,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    when,
)

from jobtrail.functions.log_lines import parse_header_fields, is_header
from jobtrail.functions.text import null_to_empty
from jobtrail.operators.ordered import number_block, is_block_start


def assemble_log_records(logs: DataFrame) -> DataFrame:
    """Return one row per log record. A record starts at a header line or after a gap in the line numbers.

    The text is shuffled once into blocks of line numbers and split into fragments within each block. Only
    fragments at a block boundary, at most two per block, are shuffled again to merge with adjacent fragments.
    """
    blocks = _group_lines_by_block(logs)
    line_numbers = col("lines.line_no")
    is_boundary_fragment = _touches_block_boundary(
        col("line_no"), col("line_no") + col("n_lines") - 1
    )
    has_boundary_fragment = _touches_block_boundary(
        array_min(line_numbers), array_max(line_numbers)
    )
    interior_records = _split_into_fragments(blocks).filter(~is_boundary_fragment)
    boundary_records = _merge_fragments(
        _split_into_fragments(blocks.filter(has_boundary_fragment)).filter(
            is_boundary_fragment
        )
    )

    line = col("line")
    has_header = col("is_header")
    fields = parse_header_fields(line)
    return interior_records.unionByName(boundary_records).select(
        "session_id",
        "line_no",
        "logged_at",
        when(has_header, fields["level"]).alias("level"),
        when(has_header, fields["logger"]).alias("logger"),
        when(has_header, fields["message"]).otherwise(line).alias("message"),
        "n_lines",
        "detail",
    )


def _touches_block_boundary(first_line_no: Column, last_line_no: Column) -> Column:
    return (is_block_start(first_line_no) & (first_line_no > 0)) | is_block_start(
        last_line_no + 1
    )


def _group_lines_by_block(logs: DataFrame) -> DataFrame:
    """Collect the distinct ``lines`` per session and block, deduplicating before the shuffle."""
    text = null_to_empty("line")
    entry = struct(
        "line_no", "logged_at", text.alias("line"), is_header(text).alias("is_header")
    )
    return logs.groupBy("session_id", number_block("line_no")).agg(
        collect_set(entry).alias("lines")
    )


def _split_into_fragments(blocks: DataFrame) -> DataFrame:
    """Split each block independently into fragments with the first line's fields, ``n_lines`` and ``detail``."""
    lines, start = col("lines"), col("start")

    def get_start_index(entry: Column, index: Column) -> Column:
        is_consecutive = get(lines, index - 1)["line_no"].eqNullSafe(
            entry["line_no"] - 1
        )
        return when(entry["is_header"] | ~is_consecutive, index)

    size = coalesce(get("starts", col("piece_no") + 1), F.size(lines)) - start
    detail = when(
        size > 1, array_join(F.slice(lines, start + 2, size - 1)["line"], "\n")
    )
    return (
        blocks.withColumn("lines", sort_array(lines))
        .withColumn("starts", array_compact(transform(lines, get_start_index)))
        .select("*", posexplode_outer("starts").alias("piece_no", "start"))
        .select(
            "session_id",
            lines[start].alias("first"),
            size.cast("bigint").alias("n_lines"),
            detail.alias("detail"),
        )
        .select("session_id", "first.*", "n_lines", "detail")
    )


def _merge_fragments(fragments: DataFrame) -> DataFrame:
    """Merge each fragment without a header into the fragment that ends on the preceding line number."""
    window = Window.partitionBy("session_id").orderBy("line_no")
    line_no = col("line_no")
    is_consecutive = lag(line_no + col("n_lines")).over(window).eqNullSafe(line_no)
    record_no = F.max(when(col("is_header") | ~is_consecutive, line_no)).over(window)
    full_text = concat_ws("\n", "line", "detail")
    detail_text = when(line_no == col("record_no"), col("detail")).otherwise(full_text)
    texts = sort_array(collect_list(struct(line_no, detail_text.alias("text"))))["text"]
    return (
        fragments.withColumn("record_no", record_no)
        .groupBy("session_id", "record_no")
        .agg(
            F.min(struct("line_no", "logged_at", "line", "is_header")).alias("first"),
            F.sum("n_lines").alias("n_lines"),
            when(F.sum("n_lines") > 1, array_join(texts, "\n")).alias("detail"),
        )
        .select("session_id", "first.*", "n_lines", "detail")
    )
