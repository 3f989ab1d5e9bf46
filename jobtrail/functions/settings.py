"""Column expressions for job configurations."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    element_at,
    exists,
    lit,
    lower,
    map_concat,
    map_contains_key,
    map_filter,
    map_from_arrays,
    map_from_entries,
    position,
    regexp_extract,
    when,
)

from jobtrail.functions.text import non_empty

# Default values for settings missing from the configuration document.
DEFAULTS = {
    "endpoint": "",
    "auth_method": "basic",
    "username": "",
    "master": "yarn",
    "deploy_mode": "cluster",
    "queue": "default",
    "dynamic_allocation": False,
    "executor_instances": 2,
    "executor_cores": 2,
    "executor_memory": "4g",
    "driver_memory": "2g",
    "reuse_session": True,
}

# Spark conf keys sent with every session request, mapped to the settings that supply their values.
QUEUE_KEY = "spark.yarn.queue"
BASE_CONF = {
    "spark.master": "master",
    QUEUE_KEY: "queue",
    "spark.dynamicAllocation.enabled": "dynamic_allocation",
}

VALID = "valid"

# Sections where a key outside the schema is an error. Unknown keys elsewhere are ignored.
_CLOSED_SECTION_PATTERN = r"\A(gateway\.auth|gateway\.ssl|spark|runner)\."
_MEMORY_SIZE_PATTERN = r"(?i)\A([0-9]+)([kmgt])b?\z"


def setting(name: str) -> Column:
    """Return a setting, falling back to its default if null. An explicit 0, false or '' is preserved."""
    return coalesce(col(name), lit(DEFAULTS[name]))


def verdict() -> Column:
    """Return the first validation rule that the configuration fails, or 'valid'."""
    has_credentials = (setting("username") != "") & col("has_password").eqNullSafe(True)
    return (
        when(
            exists("other_keys", lambda key: key.rlike(_CLOSED_SECTION_PATTERN)),
            "unknown_key",
        )
        .when(~setting("endpoint").rlike(r"\Ahttps?://"), "bad_endpoint")
        .when(lower(setting("auth_method")) != "basic", "unsupported_auth")
        .when(~has_credentials, "missing_credentials")
        .otherwise(VALID)
    )


def extra_conf() -> Column:
    """Return the extra settings as a map, keeping the last entry per key and skipping null keys."""
    entries = coalesce(col("extra_conf"), array())
    keys = entries["conf_key"]

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        later_keys = F.slice(keys, index + 2, F.size(keys))
        return array_position(later_keys, entry["conf_key"]) == 0

    return map_from_entries(F.filter(entries, is_last_occurrence))


def build_requested_conf(overrides: Column) -> Column:
    """Build the Spark conf map for a session request by merging ``overrides`` into the base conf."""
    values = [setting(name).cast("string") for name in BASE_CONF.values()]
    base_conf = map_from_arrays(lit(list(BASE_CONF)), array(*values))
    return map_concat(
        map_filter(base_conf, lambda key, _: ~map_contains_key(overrides, key)),
        overrides,
    )


def get_effective_queue() -> Column:
    """Return the queue that a session runs in after applying ``extra_conf`` overrides."""
    overrides = F.filter("extra_conf", lambda entry: entry["conf_key"] == QUEUE_KEY)
    queue = when(
        F.size(overrides) > 0, element_at(overrides, -1)["conf_value"]
    ).otherwise(col("queue"))
    return coalesce(queue, lit(DEFAULTS["queue"]))


def gibibytes(size: Column) -> Column:
    """Convert a memory size such as '512m' or '8GB' to GiB. Null unless it is a whole number with a unit."""
    amount = non_empty(regexp_extract(size, _MEMORY_SIZE_PATTERN, 1)).cast("double")
    power_of_1024 = position(
        lower(regexp_extract(size, _MEMORY_SIZE_PATTERN, 2)), lit("kmgt")
    )
    return amount * F.pow(lit(1024), power_of_1024 - 3)
