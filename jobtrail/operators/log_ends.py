"""Extract the head and tail of session logs and build reports from them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_set,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from jobtrail.functions import states
from jobtrail.operators import number_sets
from jobtrail.operators.joins import (
    broadcast_if_small,
    salted_lookup_join,
    size_aware_lookup_join,
)
from jobtrail.operators.ordered import number_block
from jobtrail.sources.scratch import materialize

LOG_PAGE_LINES = 2000

_MISSING_LOG_DEFAULTS = {"found": False, "n_lines": 0, "log_text": ""}


def _with_cutoff_line_numbers(logs: DataFrame, **positions: Column) -> DataFrame:
    """Add a column per entry in ``positions`` with the session's line number there, or null if out of range.

    A position is a zero-based index into the existing lines and may reference their count, ``n_lines``. The lookup
    uses only line numbers: it locates the block from cumulative block sizes, then indexes into that block.
    """
    bitmaps = number_sets.pack_bitmaps(
        logs, ["session_id", number_block("line_no").alias("block")], "line_no"
    )
    window = Window.partitionBy("session_id")
    size = col("size")
    position = col("place")
    named_positions = array(
        *[
            struct(lit(name).alias("name"), pos.alias("place"))
            for name, pos in positions.items()
        ]
    )
    block_offsets = (
        bitmaps.groupBy("session_id", "block")
        .agg(number_sets.cardinality().alias("size"))
        .withColumns(
            {
                "n_lines": F.sum(size).over(window),
                "n_through": F.sum(size).over(window.orderBy("block")),
            }
        )
        .select("*", inline(named_positions))
        .withColumn("place", position - col("n_through") + size)
        .filter(position.between(0, size - 1))
    )
    cutoffs = materialize(
        bitmaps.join(block_offsets, ["session_id", "block"])
        .groupBy("session_id", "name", "place")
        .agg(number_sets.sorted_members()[position.cast("int")].alias("line_no"))
        .groupBy("session_id")
        .agg(
            *[
                F.max(when(col("name") == name, col("line_no"))).alias(name)
                for name in positions
            ]
        )
    )
    return size_aware_lookup_join(
        logs.select("session_id", "line_no", "line"), cutoffs, "session_id"
    )


def _is_in_head() -> Column:
    return col("after_head").isNull() | (col("line_no") < col("after_head"))


def get_head_and_tail_lines(
    logs: DataFrame, n_head: int = LOG_PAGE_LINES, n_tail: int = LOG_PAGE_LINES
) -> DataFrame:
    """Return each session's first ``n_head`` and last ``n_tail`` existing lines, with head and tail flags."""
    in_tail = col("before_tail").isNull() | (col("line_no") > col("before_tail"))
    head_and_tail = (
        _with_cutoff_line_numbers(
            logs, after_head=lit(n_head), before_tail=col("n_lines") - n_tail - 1
        )
        .select(
            "session_id",
            "line_no",
            "line",
            _is_in_head().alias("in_head"),
            in_tail.alias("in_tail"),
        )
        .filter("in_head OR in_tail")
    )
    return number_sets.deduplicate_by_word(
        head_and_tail, ["session_id"], "line_no"
    ).drop("word")


def get_head_lines(logs: DataFrame, n_lines: int = LOG_PAGE_LINES) -> DataFrame:
    """Return the rows for each session's first ``n_lines`` existing lines."""
    return (
        _with_cutoff_line_numbers(logs, after_head=lit(n_lines))
        .filter(_is_in_head())
        .drop("after_head")
    )


def concat_log_lines(head_lines: DataFrame) -> DataFrame:
    """Concatenate each session's distinct lines from `get_head_lines` into ``log_text`` and count them."""
    lines = sort_array(collect_set(struct("line_no", "line"))).alias("lines")
    return (
        head_lines.groupBy("session_id")
        .agg(lines)
        .select(
            "session_id",
            F.size("lines").cast("bigint").alias("n_lines"),
            array_join("lines.line", "\n", null_replacement="").alias("log_text"),
        )
    )


def build_failure_report(
    sessions: DataFrame, logs: DataFrame, n_lines: int = LOG_PAGE_LINES
) -> DataFrame:
    """Return the record and log head of each session not known to be idle. Either may be missing."""
    is_idle = states.is_idle(col("state"))
    idle_ids = broadcast_if_small(sessions.filter(is_idle).select("session_id"))
    log_texts = concat_log_lines(
        get_head_lines(logs, n_lines).join(idle_ids, "session_id", "left_anti")
    )
    records = sessions.filter(~is_idle).withColumn("found", lit(True))
    return records.join(log_texts, "session_id", "full").fillna(_MISSING_LOG_DEFAULTS)


def build_session_reports(
    requests: DataFrame,
    sessions: DataFrame,
    logs: DataFrame,
    n_lines: int = LOG_PAGE_LINES,
) -> DataFrame:
    """Add the session record and log head to each (``run_id``, ``session_id``) request. Either may be missing.

    Each requested session's report is built once, regardless of how many requests reference it.
    """
    requested_ids = requests.select("session_id").dropna().distinct()
    log_texts = concat_log_lines(
        get_head_lines(logs, n_lines).join(
            broadcast_if_small(requested_ids), "session_id", "left_semi"
        )
    )
    records = sessions.withColumn("found", lit(True))
    reports = requested_ids.join(records, "session_id", "left").join(
        log_texts, "session_id", "left"
    )
    return salted_lookup_join(
        requests, reports, "session_id", spread_by="run_id"
    ).fillna(_MISSING_LOG_DEFAULTS)
