"""Gateway health metrics and data quality checks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
    window,
)

from jobtrail.functions import states
from jobtrail.functions.times import (
    SECONDS_PER_HOUR,
    seconds,
    get_time_bucket,
    get_bucket_start,
)
from jobtrail.operators import number_sets
from jobtrail.operators.joins import union_by_name
from jobtrail.operators.number_sets import cardinality
from jobtrail.operators.ordered import Ordering, nearest_non_null, scan
from jobtrail.sources.schemas import STATEMENT_KEY

LATE_THRESHOLD_S = 600
WINDOW_S = 900
SLIDE_S = 300
# An alarm requires both a minimum error count and an error rate of at least 1 / ALARM_POLLS_PER_ERROR in a window.
ALARM_MIN_ERRORS = 2
ALARM_POLLS_PER_ERROR = 20
BASELINE_HOURS = 24


def is_late() -> Column:
    """Return whether a poll reached the collector more than ten minutes after it was made."""
    return col("received_at") - col("ts") > seconds(LATE_THRESHOLD_S)


def compute_gateway_error_rates(
    session_pages: DataFrame,
    log_pages: DataFrame,
    session_polls: DataFrame,
    statement_polls: DataFrame,
    deletes: DataFrame,
) -> DataFrame:
    """Count calls, errors and 404s per call kind and hour, with the preceding 24 hours' error rate as a baseline.

    Calls are deduplicated by key, so no payload is read, and polls are shuffled only as bitmaps.
    """
    status = col("http_status")
    conditions = {
        "n_errors": states.is_gateway_error(status),
        "n_not_found": status == states.HTTP_NOT_FOUND,
    }

    def pack_calls(
        kind: str, df: DataFrame, time_col: str, keys: list[str], number_col: str
    ) -> DataFrame:
        hour = get_time_bucket(col(time_col), SECONDS_PER_HOUR).alias("hour")
        bitmaps = number_sets.pack_bitmaps(df, [*keys, hour], number_col, **conditions)
        return bitmaps.select(lit(kind).alias("call_kind"), "hour", "mask", *conditions)

    hourly_counts = (
        union_by_name(
            pack_calls("session_pages", session_pages, "fetched_at", [], "page_id"),
            pack_calls("log_pages", log_pages, "fetched_at", [], "page_id"),
            pack_calls("session_polls", session_polls, "ts", ["session_id"], "seq"),
            pack_calls("statement_polls", statement_polls, "ts", STATEMENT_KEY, "seq"),
            # Deletes have no sequence number, so deduplicate on all columns.
            pack_calls(
                "delete_responses",
                deletes.withColumn("number", lit(0)),
                "ts",
                deletes.columns,
                "number",
            ),
        )
        .groupBy("call_kind", "hour")
        .agg(
            cardinality().alias("n_calls"),
            *[cardinality(name).alias(name) for name in conditions],
        )
    )
    baseline_window = (
        Window.partitionBy("call_kind")
        .orderBy("hour")
        .rangeBetween(-BASELINE_HOURS, -1)
    )
    return hourly_counts.select(
        "call_kind",
        get_bucket_start(col("hour"), SECONDS_PER_HOUR).alias("hour_start"),
        "n_calls",
        "n_errors",
        "n_not_found",
        (col("n_errors") / col("n_calls")).alias("error_rate"),
        (
            F.sum("n_errors").over(baseline_window)
            / F.sum("n_calls").over(baseline_window)
        ).alias("baseline_rate"),
    )


def poll_sets(statement_polls: DataFrame) -> DataFrame:
    """Build bitmaps of all polls and ``failed`` polls per statement and five-minute ``slide``."""
    slide = get_time_bucket(col("ts"), SLIDE_S).alias("slide")
    is_error = states.is_gateway_error(col("http_status"))
    return number_sets.pack_bitmaps(
        statement_polls, [*STATEMENT_KEY, slide], "seq", failed=is_error
    ).drop("n_rows")


def poll_error_windows(bitmaps: DataFrame) -> DataFrame:
    """Count distinct polls and errors and flag alarms in 15-minute windows that slide every 5 minutes.

    ``bitmaps`` may contain `poll_sets` output from several batches. A poll in multiple batches is counted once.
    """
    n_polls = col("n_polls")
    n_errors = col("n_errors")
    alarm = (n_errors >= ALARM_MIN_ERRORS) & (
        n_errors * ALARM_POLLS_PER_ERROR >= n_polls
    )
    return (
        bitmaps.groupBy(*STATEMENT_KEY, "slide", "word")
        .agg(bit_or("mask").alias("mask"), bit_or("failed").alias("failed"))
        .groupBy(
            window(
                get_bucket_start(col("slide"), SLIDE_S),
                f"{WINDOW_S} seconds",
                f"{SLIDE_S} seconds",
            )
        )
        .agg(cardinality().alias("n_polls"), cardinality("failed").alias("n_errors"))
        .select(
            col("window.start").alias("window_start"),
            n_polls,
            n_errors,
            alarm.alias("alarm"),
        )
    )


def audit_integrity(
    runs: DataFrame,
    configs: DataFrame,
    sessions: DataFrame,
    session_polls: DataFrame,
    statements: DataFrame,
    statement_polls: DataFrame,
    logs: DataFrame,
) -> DataFrame:
    """Run ten checks for duplicates, late rows, clock jumps and broken references, reading each large table once."""
    known_sessions = sessions.select("session_id", lit(True).alias("is_known"))
    known_configs = configs.select("config_id", lit(True).alias("is_known"))
    has_valid_times = (col("created_at") <= col("seen_at")).eqNullSafe(True)
    return union_by_name(
        _check_referential_integrity(
            "run_without_config", runs, known_configs, "config_id"
        ),
        _check_referential_integrity(
            "statement_without_session", statements, known_sessions, "session_id"
        ),
        _aggregate_checks(
            sessions, bad_session_times=(count("*"), count_if(~has_valid_times))
        ),
        _check_session_polls(session_polls),
        _check_statement_polls(statements, statement_polls),
        _check_logs(logs, known_sessions),
    )


def _aggregate_checks(df: DataFrame, **checks: tuple[Column, Column]) -> DataFrame:
    """Return one row per named check, each given as a (checked count, failed count) pair of aggregates."""
    results = [
        struct(
            lit(name).alias("check_name"),
            n_checked.alias("n_checked"),
            n_bad.alias("n_bad"),
        )
        for name, (n_checked, n_bad) in checks.items()
    ]
    return df.agg(array(*results).alias("results")).select(inline("results")).fillna(0)


def _check_referential_integrity(
    check_name: str, df: DataFrame, known_keys: DataFrame, key: str
) -> DataFrame:
    """Count rows whose ``key`` is missing from ``known_keys``, pre-aggregating by key to avoid join skew."""
    references = df.groupBy(key).count().join(known_keys, key, "left")
    n_orphaned = F.sum(when(col("is_known").isNull(), col("count")))
    return _aggregate_checks(references, **{check_name: (F.sum("count"), n_orphaned)})


def _duplicate_counts() -> tuple[Column, Column]:
    return F.sum("n_rows"), F.sum("n_rows") - F.sum("n_distinct")


def _check_session_polls(session_polls: DataFrame) -> DataFrame:
    polls = session_polls.groupBy("session_id", "seq", "ts").agg(
        count("*").alias("n_rows")
    )
    with_previous_ts = scan(
        polls,
        Ordering.by_number(["session_id"], "seq"),
        before={"previous_ts": nearest_non_null(col("ts"))},
    )
    return _aggregate_checks(
        with_previous_ts.withColumn("n_distinct", lit(1)),
        repeated_session_polls=_duplicate_counts(),
        clock_jumps=(count("*"), count_if(col("ts") < col("previous_ts"))),
    )


def _check_statement_polls(
    statements: DataFrame, statement_polls: DataFrame
) -> DataFrame:
    poll_counts = (
        number_sets.pack_bitmaps(statement_polls, STATEMENT_KEY, "seq", late=is_late())
        .groupBy(*STATEMENT_KEY)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            cardinality().alias("n_distinct"),
            cardinality("late").alias("n_late"),
        )
    )
    return _aggregate_checks(
        poll_counts.join(
            statements.select(*STATEMENT_KEY, "run_id"), STATEMENT_KEY, "full"
        ),
        repeated_statement_polls=_duplicate_counts(),
        late_statement_polls=(F.sum("n_distinct"), F.sum("n_late")),
        statement_without_polls=(count("run_id"), count_if(col("n_rows").isNull())),
    )


def _check_logs(logs: DataFrame, known_sessions: DataFrame) -> DataFrame:
    line_counts = (
        number_sets.pack_bitmaps(logs, ["session_id"], "line_no")
        .groupBy("session_id")
        .agg(F.sum("n_rows").alias("n_rows"), cardinality().alias("n_distinct"))
    )
    joined = line_counts.join(known_sessions, "session_id", "left")
    orphan_counts = count("*"), count_if(col("is_known").isNull())
    return _aggregate_checks(
        joined,
        repeated_session_logs=_duplicate_counts(),
        log_without_session=orphan_counts,
    )
