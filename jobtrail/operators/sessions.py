"""Session inventory: health, ownership and resolving requests to session IDs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    coalesce,
    col,
    count,
    explode,
    lit,
    lower,
    max_by,
    struct,
    when,
)

from jobtrail.functions import states
from jobtrail.functions.text import first_non_empty, parse_id
from jobtrail.operators.configs import join_config_values
from jobtrail.operators.graphs import connected_components
from jobtrail.operators.ingest import SESSION_FIELDS
from jobtrail.operators.joins import lookup_join

# Fields that can identify a session's account, in order of precedence.
ACCOUNT_FIELDS = ("owner_name", "proxy_user", "proxy_user_name")


def account() -> Column:
    """Return the session's first non-empty account field, or null if there is none."""
    return first_non_empty(*ACCOUNT_FIELDS)


def classify_session_health(sessions: DataFrame) -> DataFrame:
    """Classify each session's ``health`` and flag whether it passes the stricter idle check for reuse."""
    state = col("state")
    return sessions.select(
        "session_id",
        states.health(state).alias("health"),
        states.is_idle(state).alias("is_idle"),
    )


def count_sessions_by_state(filters: DataFrame, sessions: DataFrame) -> DataFrame:
    """Add to each row of ``filters`` the number of sessions whose lowercased state matches its ``value``."""
    counts = sessions.groupBy(lower("state").alias("value")).agg(
        count("*").alias("n_sessions")
    )
    return (
        filters.join(counts, "value", "left")
        .select(*filters.columns, "n_sessions")
        .fillna(0, ["n_sessions"])
    )


def filter_sessions_by_owner(sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Return the sessions whose account exactly matches a ``username`` in ``users``."""
    accounts = users.select(col("username").alias("account")).distinct()
    session_accounts = sessions.select(
        "session_id", account().alias("account"), "state"
    )
    return lookup_join(session_accounts, accounts, "account", "left_semi")


def get_run_usernames(runs: DataFrame, configs: DataFrame) -> DataFrame:
    """Return the ``username`` of each config referenced by ``runs``."""
    return configs.join(
        runs.select("config_id").distinct(), "config_id", "left_semi"
    ).select("username")


def get_latest_session_per_owner(sessions: DataFrame) -> DataFrame:
    """Return each account's session count and its session with the highest ID, regardless of state."""
    session_accounts = sessions.select(
        account().alias("account"), "session_id", "state"
    ).dropna(subset="account")
    return session_accounts.groupBy("account").agg(
        F.max("session_id").alias("session_id"),
        max_by("state", "session_id").alias("state"),
        count("*").alias("n_sessions"),
    )


def resolve_sessions(
    requests: DataFrame, configs: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Resolve each log request to a session ID and report the matching rule. The session may not exist.

    In order of precedence: the ID passed on the command line, the ID forced in code, the ID saved by an
    earlier run, and the configured user's latest session.
    """
    latest = get_latest_session_per_owner(sessions).select(
        "account", col("session_id").alias("latest_id")
    )
    candidates = {
        "explicit": col("explicit_id"),
        "forced": col("forced_id"),
        "saved": col("saved_id"),
        "latest": col("latest_id"),
    }
    rules = [
        when(candidate.isNotNull(), rule) for rule, candidate in candidates.items()
    ]
    parsed = requests.withColumn(
        "saved_id", coalesce(parse_id("saved_text"), parse_id("saved_text_alt"))
    )
    return lookup_join(
        join_config_values(parsed, configs, account=col("username")), latest, "account"
    ).select(
        "run_id",
        coalesce(*candidates.values()).alias("session_id"),
        coalesce(*rules, lit("unresolved")).alias("resolved_by"),
    )


def compute_inventory_upserts(
    inventory: DataFrame, listed_sessions: DataFrame
) -> DataFrame:
    """Build the full inventory rows to upsert from listed sessions, each with its ``merge_action``.

    Only a session's latest record is used, and only if it is newer than the inventory row. Fields that
    listings do not include, such as the creation time, are preserved.
    """
    listing_fields = [name for name in SESSION_FIELDS if name != "session_id"]
    latest_records = (
        listed_sessions.dropna(subset="session_id")
        .groupBy("session_id")
        .agg(
            F.max(struct("fetched_at", "page_id", "pos", *listing_fields)).alias(
                "newest"
            )
        )
        .select("session_id", "newest.*")
    )
    existing = inventory.select(
        "session_id", "app_info.driver_log_url", "config_id", "created_at", "seen_at"
    )
    seen_at = col("seen_at")
    action = when(seen_at.isNull(), "inserted").when(
        col("fetched_at") > seen_at, "updated"
    )
    app_info = struct(col("info_app_id").alias("application_id"), "driver_log_url")
    columns = [name for name in inventory.columns if name != "merge_action"]
    return (
        latest_records.join(existing, "session_id", "left")
        .withColumn("merge_action", action)
        .dropna(subset="merge_action")
        .withColumns({"app_info": app_info, "seen_at": col("fetched_at")})
        .select(*columns, "merge_action")
    )


def find_account_groups(sessions: DataFrame) -> DataFrame:
    """Group accounts into connected components of direct or transitive owner/proxy relationships."""
    account_names = array_distinct(
        F.filter(array(*ACCOUNT_FIELDS), lambda name: name != "")
    )
    edges = sessions.select(
        explode(account_names).alias("a"), array_min(account_names).alias("b")
    )
    accounts = edges.groupBy(col("a").alias("account")).agg(
        count("*").alias("n_sessions")
    )
    components = connected_components(edges).withColumnRenamed("node", "account")
    group_sizes = components.groupBy(col("least").alias("group_name")).agg(
        (count("*") + 1).alias("group_size")
    )
    grouped = accounts.join(components, "account", "left").withColumn(
        "group_name", coalesce("least", "account")
    )
    return (
        lookup_join(grouped, group_sizes, "group_name")
        .fillna(1, ["group_size"])
        .select("account", "group_name", "group_size", "n_sessions")
    )
