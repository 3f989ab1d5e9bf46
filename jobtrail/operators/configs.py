"""Job configurations: defaults, validation, effective Spark settings and drift detection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    lit,
    map_concat,
    map_contains_key,
    map_entries,
    map_filter,
    map_from_arrays,
    map_from_entries,
    map_zip_with,
    sort_array,
    struct,
    to_json,
    transform_keys,
    when,
)

from jobtrail.functions import settings
from jobtrail.functions.settings import setting
from jobtrail.operators.joins import lookup_join
from jobtrail.operators.ordered import Ordering, nearest_non_null, scan

# Resource settings size a session. Tracked settings are those that affect the job rather than its connection.
RESOURCE_SETTINGS = (
    "executor_instances",
    "executor_cores",
    "executor_memory",
    "driver_memory",
)
TRACKED_SETTINGS = (
    "master",
    "queue",
    "dynamic_allocation",
    *RESOURCE_SETTINGS,
    "reuse_session",
)


def with_defaults(configs: DataFrame) -> DataFrame:
    """Fill missing settings with their defaults. Other columns are unchanged."""
    return configs.withColumns({name: setting(name) for name in settings.DEFAULTS})


def with_validation_verdict(configs: DataFrame) -> DataFrame:
    """Add ``verdict``: unknown_key, bad_endpoint, unsupported_auth, missing_credentials or valid."""
    return configs.withColumn("verdict", settings.verdict())


def join_config_values(
    df: DataFrame, configs: DataFrame, how: str = "left", **values: Column
) -> DataFrame:
    """Add ``values`` computed from each row's configuration. Other config columns are pruned before the join."""
    config_values = configs.select(
        "config_id", *[value.alias(name) for name, value in values.items()]
    )
    return lookup_join(df, config_values, "config_id", how)


def find_config_warnings(configs: DataFrame) -> DataFrame:
    """Return one row per valid configuration and ``warning``, with the ``value`` that triggered it.

    - credentials_not_sent: the auth method is validated case-insensitively, but only 'basic' sends credentials;
    - deploy_mode_ignored: the deploy mode is accepted but not included in the session request;
    - queue_overridden: an extra setting overrides the configured queue with a different one;
    - executor_memory_unreadable, driver_memory_unreadable: the value is not an integer with a unit.
    """
    warning_rules = {
        "credentials_not_sent": ("auth_method", col("auth_method") != "basic"),
        "deploy_mode_ignored": ("deploy_mode", lit(True)),
        "queue_overridden": ("queue", col("queue") != settings.get_effective_queue()),
        "executor_memory_unreadable": (
            "executor_memory",
            settings.gibibytes(col("executor_memory")).isNull(),
        ),
        "driver_memory_unreadable": (
            "driver_memory",
            settings.gibibytes(col("driver_memory")).isNull(),
        ),
    }
    values = [
        when(condition, col(name)).alias(warning)
        for warning, (name, condition) in warning_rules.items()
    ]
    valid_configs = configs.filter(settings.verdict() == settings.VALID)
    return valid_configs.unpivot("config_id", values, "warning", "value").dropna(
        subset="value"
    )


def resolve_effective_conf(configs: DataFrame) -> DataFrame:
    """Return one row per configuration and Spark setting, with its ``origin``: base, override or extra."""
    extra, key = col("extra"), col("conf_key")
    is_base = key.isin(*settings.BASE_CONF)
    origin = (
        when(~is_base, "extra")
        .when(map_contains_key(extra, key), "override")
        .otherwise("base")
    )
    return (
        configs.withColumn("extra", settings.extra_conf())
        .select(
            "*",
            explode(settings.build_requested_conf(extra)).alias(
                "conf_key", "conf_value"
            ),
        )
        .select("config_id", "conf_key", "conf_value", origin.alias("origin"))
    )


def session_requests(configs: DataFrame, kind: str = "pyspark") -> DataFrame:
    """Build the session request JSON for each valid configuration. Conf keys are sorted for deterministic output."""
    conf = map_from_entries(
        sort_array(map_entries(settings.build_requested_conf(col("extra"))))
    )
    request = struct(
        lit(kind).alias("kind"),
        setting("driver_memory").alias("driverMemory"),
        setting("executor_memory").alias("executorMemory"),
        setting("executor_cores").alias("executorCores"),
        setting("executor_instances").alias("numExecutors"),
        conf.alias("conf"),
    )
    valid_configs = configs.filter(settings.verdict() == settings.VALID).withColumn(
        "extra", settings.extra_conf()
    )
    return valid_configs.select("config_id", to_json(request).alias("request_json"))


def detect_config_drift(configs: DataFrame) -> DataFrame:
    """Return one row per setting that changed since the workspace's previous configuration."""
    tracked = _to_string_map(
        TRACKED_SETTINGS, settings.extra_conf(), conf_prefix="extra_conf."
    )
    with_previous = scan(
        configs.select("config_id", "workspace", "saved_at", tracked.alias("settings")),
        Ordering.by_time(configs, ["workspace"], "saved_at", "config_id"),
        before={"previous": nearest_non_null(struct("config_id", "settings"))},
    )
    changes = _diff_maps(old_value=col("previous.settings"), new_value=col("settings"))
    return with_previous.select(
        "config_id",
        "workspace",
        col("previous.config_id").alias("previous_config_id"),
        explode(changes).alias("setting", "change"),
    ).select("config_id", "setting", "workspace", "previous_config_id", "change.*")


def find_stale_settings(
    runs: DataFrame, statements: DataFrame, sessions: DataFrame, configs: DataFrame
) -> DataFrame:
    """Return one row per statement and requested setting that differs between its run and session configurations."""
    configs = configs.withColumn("extra", settings.extra_conf())
    requested = _to_string_map(
        RESOURCE_SETTINGS,
        settings.build_requested_conf(col("extra")),
        conf_prefix="conf.",
    )
    session_configs = sessions.select(
        "session_id", col("config_id").alias("session_config_id")
    )
    submissions = statements.select("run_id", "session_id").join(
        runs.select("run_id", "config_id"), "run_id"
    )
    candidates = lookup_join(
        submissions, session_configs, "session_id", "inner"
    ).filter("config_id != session_config_id")
    actual_settings = configs.select(
        col("config_id").alias("session_config_id"), requested.alias("actual")
    )
    mismatches = _diff_maps(wanted_value=col("wanted"), actual_value=col("actual"))
    return (
        lookup_join(
            join_config_values(candidates, configs, "inner", wanted=requested),
            actual_settings,
            "session_config_id",
            "inner",
        )
        .select(
            "run_id", "session_id", explode(mismatches).alias("setting", "mismatch")
        )
        .select("run_id", "setting", "session_id", "mismatch.*")
    )


def _to_string_map(names: Sequence[str], conf: Column, conf_prefix: str) -> Column:
    """Merge the named settings and ``conf`` into one string map, prefixing the ``conf`` keys with ``conf_prefix``."""
    settings_map = map_from_arrays(
        lit(list(names)), array(*[setting(name).cast("string") for name in names])
    )
    return map_concat(
        settings_map, transform_keys(conf, lambda key, _: concat(lit(conf_prefix), key))
    )


def _diff_maps(**named_maps: Column) -> Column:
    """Compare two maps, mapping each differing key to a struct of both values named after the keyword arguments."""
    (left_name, left), (right_name, right) = named_maps.items()
    zipped = map_zip_with(
        left, right, lambda _, a, b: struct(a.alias(left_name), b.alias(right_name))
    )
    return map_filter(
        zipped, lambda _, pair: ~pair[left_name].eqNullSafe(pair[right_name])
    )
