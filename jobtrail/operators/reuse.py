"""Session reuse: attach decisions, time savings and leaked sessions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
)

from jobtrail.functions import states
from jobtrail.functions.settings import setting
from jobtrail.functions.text import parse_id, strip_whitespace
from jobtrail.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    micros_between,
    integer_divide,
)
from jobtrail.operators.configs import join_config_values
from jobtrail.operators.graphs import find_forest_roots
from jobtrail.operators.joins import lookup_join, union_by_name
from jobtrail.operators.ordered import Ordering, highest, scan
from jobtrail.operators.runs import filter_by_command
from jobtrail.operators.startup import wait_polls
from jobtrail.sources.scratch import materialize


def filter_attach_polls(session_polls: DataFrame) -> DataFrame:
    """Return the attach-phase polls, which check the state of a saved session."""
    return session_polls.filter(col("phase") == "attach")


def parse_saved_ids(runs: DataFrame) -> DataFrame:
    """Parse each run's saved session ID from the primary or fallback file, and flag if either is malformed."""
    primary_id = parse_id("saved_text")
    fallback_id = parse_id("saved_text_alt")
    is_malformed = ((strip_whitespace("saved_text") != "") & primary_id.isNull()) | (
        (strip_whitespace("saved_text_alt") != "") & fallback_id.isNull()
    )
    return runs.select(
        "run_id",
        primary_id.alias("primary_id"),
        coalesce(primary_id, fallback_id).alias("saved_id"),
        is_malformed.eqNullSafe(True).alias("damaged"),
    )


def decide_session_reuse(
    runs: DataFrame, configs: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Decide whether each job run can attach to its saved session or must create one, and give the reason.

    Job runs read only the primary file and treat a saved ID of 0 as missing.
    """
    job_runs = filter_by_command(runs, "run").select(
        "run_id", "config_id", parse_id("saved_text").alias("saved_id")
    )
    state = col("state")
    condition = (
        when(states.is_terminal(state), "terminal")
        .when(states.is_idle(state), "idle")
        .otherwise("not_idle")
    )
    saved_sessions = sessions.select(
        col("session_id").alias("saved_id"), condition.alias("condition")
    )
    reason = (
        when(~setting("reuse_session"), "reuse_off")
        .when(coalesce("saved_id", lit(0)) == 0, "no_saved_id")
        .otherwise(coalesce("condition", lit("not_found")))
    )
    runs_with_config = join_config_values(
        job_runs, configs, reuse_session=col("reuse_session")
    )
    return lookup_join(runs_with_config, saved_sessions, "saved_id").select(
        "run_id",
        "saved_id",
        when(reason == "idle", "attach").otherwise("create").alias("action"),
        reason.alias("reason"),
        (~reason.isin("idle", "reuse_off")).alias("save_new_id"),
    )


def get_session_saves(
    runs: DataFrame, configs: DataFrame, session_polls: DataFrame
) -> DataFrame:
    """Return the ``session_id`` saved to the workspace by each run that created a session.

    The ID is saved once the session is ready, and only if session reuse is enabled. Null clears the saved ID.
    """
    ready_poll = when(
        states.is_ready(col("state")), struct(col("ts").alias("saved_at"), "session_id")
    )
    startups = (
        wait_polls(session_polls)
        .groupBy("run_id")
        .agg(F.min(ready_poll).alias("ready"))
    )
    cold_runs = join_config_values(
        runs.join(startups, "run_id"), configs, reuse_session=col("reuse_session")
    )
    saves = cold_runs.withColumn("saved", when(setting("reuse_session"), col("ready")))
    return saves.select(
        "workspace", "started_at", "run_id", "saved.session_id", "saved.saved_at"
    )


def get_latest_saves(saves: DataFrame) -> DataFrame:
    """Return the latest `get_session_saves` row for each workspace."""
    latest = F.max(struct("started_at", "run_id", "session_id", "saved_at")).alias(
        "latest"
    )
    return saves.groupBy("workspace").agg(latest).select("workspace", "latest.*")


def find_abandoned_sessions(
    session_polls: DataFrame, statements: DataFrame, deletes: DataFrame
) -> DataFrame:
    """Find live sessions that a run abandoned as not idle, flagged ``leaked`` if never reused or deleted."""
    state = col("state")
    abandoned = (
        filter_attach_polls(session_polls)
        .filter(~states.is_idle(state) & ~states.is_terminal(state))
        .groupBy("session_id")
        .agg(
            count_distinct("seq").alias("n_abandoned"),
            F.max("ts").alias("abandoned_at"),
        )
    )
    activity = union_by_name(
        statements.select("session_id", "submitted_at"),
        deletes.filter(states.is_gone(col("http_status"))).select(
            "session_id", col("ts").alias("removed_at")
        ),
    )
    is_later = (col("submitted_at") > col("abandoned_at")) | (
        col("removed_at") >= col("abandoned_at")
    )
    later_activity = lookup_join(activity, abandoned, "session_id", "inner").filter(
        is_later
    )
    return (
        union_by_name(abandoned, later_activity)
        .groupBy(*abandoned.columns)
        .agg(
            count("submitted_at").alias("n_later_statements"),
            F.min("removed_at").alias("removed_at"),
        )
        .withColumn(
            "leaked", (col("n_later_statements") == 0) & col("removed_at").isNull()
        )
    )


def compute_reuse_hit_rate(
    session_polls: DataFrame, statements: DataFrame
) -> DataFrame:
    """Compute the attach hit rate by whole hours since the session's last statement (-1 if it had none)."""
    state = col("state")
    reused = states.is_idle(state)
    gone = ~reused & (
        (col("http_status") == states.HTTP_NOT_FOUND) | states.is_terminal(state)
    )
    attempts = filter_attach_polls(session_polls).select(
        "session_id", "seq", "ts", reused.alias("reused"), gone.alias("gone")
    )
    events = union_by_name(
        attempts, statements.select("session_id", col("submitted_at").alias("ts"))
    )
    is_attempt = col("seq").isNotNull()
    timeline = scan(
        events.distinct(),
        # Submissions have a null seq, so they sort before attach attempts with the same timestamp.
        Ordering.by_time(events, ["session_id"], "ts", "seq"),
        before={"last_used_at": highest(when(~is_attempt, col("ts")))},
    )
    age_hours = integer_divide(
        micros_between(col("last_used_at"), col("ts")), MICROS_PER_HOUR
    )
    return (
        timeline.filter(is_attempt)
        .groupBy(coalesce(age_hours, lit(-1)).alias("age_hours"))
        .agg(
            count("*").alias("n_attempts"),
            count_if("reused").alias("n_reused"),
            count_if("gone").alias("n_gone"),
        )
        .withColumn("hit_rate", col("n_reused") / col("n_attempts"))
    )


def estimate_reuse_savings(
    runs: DataFrame, statements: DataFrame, session_polls: DataFrame
) -> DataFrame:
    """Estimate the daily time saved by reuse from the start-to-submission latency of cold and warm runs."""
    cold_runs = (
        wait_polls(session_polls).select("run_id", lit(True).alias("waited")).distinct()
    )
    is_cold = col("waited").isNotNull()
    submit_latency_s = (
        micros_between(col("started_at"), col("submitted_at")) / MICROS_PER_SECOND
    )
    return (
        runs.select("run_id", "started_at")
        .join(statements.select("run_id", "submitted_at"), "run_id")
        .filter(col("submitted_at") >= col("started_at"))
        .join(cold_runs, "run_id", "left")
        .groupBy(col("started_at").cast("date").alias("utc_day"))
        .agg(
            count_if(~is_cold).alias("n_warm"),
            count_if(is_cold).alias("n_cold"),
            avg(when(~is_cold, submit_latency_s)).alias("mean_warm_s"),
            avg(when(is_cold, submit_latency_s)).alias("mean_cold_s"),
        )
        .withColumn(
            "saved_s", col("n_warm") * (col("mean_cold_s") - col("mean_warm_s"))
        )
    )


def find_replaced_sessions(session_polls: DataFrame) -> DataFrame:
    """Find each new session's ``parent_id``: the highest lower ID that a run waiting for it tried to attach to."""
    polled_sessions = (
        session_polls.filter(col("phase").isin("attach", "wait"))
        .select("run_id", "session_id", (col("phase") == "attach").alias("tried"))
        .distinct()
    )
    with_parents = scan(
        polled_sessions,
        Ordering.by_number(["run_id"], "session_id", "tried"),
        before={"parent_id": highest(when(col("tried"), col("session_id")))},
    )
    replacements = with_parents.filter(~col("tried") & col("parent_id").isNotNull())
    return replacements.groupBy("session_id").agg(F.max("parent_id").alias("parent_id"))


def build_replacement_chains(session_polls: DataFrame) -> DataFrame:
    """Return each polled session with its parent, root, depth and the size of its replacement tree."""
    parents = materialize(find_replaced_sessions(session_polls))
    roots = find_forest_roots(parents.toDF("node", "parent")).withColumnsRenamed(
        {"node": "session_id", "root": "root_id"}
    )
    tree_sizes = roots.groupBy("root_id").agg((count("*") + 1).alias("family_size"))
    lineage = (
        session_polls.select("session_id")
        .distinct()
        .join(parents, "session_id", "left")
        .join(roots, "session_id", "left")
        .withColumn("root_id", coalesce("root_id", "session_id"))
    )
    return lookup_join(lineage, tree_sizes, "root_id").fillna(
        {"depth": 0, "family_size": 1}
    )
