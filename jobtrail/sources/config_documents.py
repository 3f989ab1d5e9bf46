"""Parse client YAML configuration documents into ``job_configs`` rows. Requires PyYAML on the executors.

A document has up to three sections::

    gateway:
      endpoint: https://gateway.example/api/
      auth: {method: basic, username: NAME, password: PASSWORD}
    spark:
      queue: etl
      extra_conf: {spark.sql.shuffle.partitions: 400}
    runner:
      reuse_session: true
"""

import json

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    concat,
    from_json,
    greatest,
    lit,
    make_dt_interval,
    make_valid_utf8,
    map_entries,
    map_keys,
    nullif,
    pandas_udf,
    regexp_replace,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    unix_seconds,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from jobtrail.sources import schemas

try:
    import yaml
except ImportError:
    yaml = None

# Allowed keys per section, each mapped to its output column, if any.
SECTIONS = {
    "gateway": {"endpoint": "endpoint", "auth": None, "ssl": None},
    "gateway.auth": {
        "method": "auth_method",
        "username": "username",
        "password": None,
        "bearer_token": None,
    },
    "gateway.ssl": {"verify": None, "client_cert": None, "client_key": None},
    "spark": {
        "master": "master",
        "deploy_mode": "deploy_mode",
        "queue": "queue",
        "dynamic_allocation": "dynamic_allocation",
        "executor_instances": "executor_instances",
        "executor_cores": "executor_cores",
        "executor_memory": "executor_memory",
        "driver_memory": "driver_memory",
        "extra_conf": None,
    },
    "runner": {"reuse_session": "reuse_session", "session_file": None},
}

_MAPPING_PATHS = (*SECTIONS, "spark.extra_conf")
_STRING_MAP_TYPE = "map<string, string>"
# JSON encodings of the non-null values that a client treats as unset.
_FALSY_VALUES = ("false", "0", "0.0", '""', "[]", "{}")


def read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively read every ``config.yaml`` or ``config.yml``. A file's parent directory is its workspace."""
    files_df = spark.read.load(
        input_dir,
        "binaryFile",
        pathGlobFilter="config.{yaml,yml}",
        recursiveFileLookup=True,
    )
    epoch_offset = make_dt_interval(secs=unix_seconds("modificationTime"))
    return files_df.select(
        xxhash64("path", "modificationTime").alias("config_id"),
        regexp_replace("path", "/[^/]*$", "").alias("workspace"),
        (lit("1970-01-01").cast("timestamp_ntz") + epoch_offset).alias("saved_at"),
        make_valid_utf8(col("content").cast("string")).alias("document"),
    )


def parse_documents(
    documents_df: DataFrame, gateway_section: str = "gateway"
) -> DataFrame:
    """Parse each ``document`` into the ``job_configs`` columns plus ``problem`` (malformed, bad_value or null).

    ``gateway_section`` is the top-level key that holds the connection settings. The raw text and the password
    are excluded from the result.
    """
    schema = StructType.fromDDL(schemas.TABLE_SCHEMAS["job_configs"])
    raw_columns = {
        column: _section_column(path)[key]
        for path, keys in SECTIONS.items()
        for key, column in keys.items()
        if column
    }
    typed_columns = {
        column: raw_value.try_cast(schema[column].dataType)
        for column, raw_value in raw_columns.items()
    }
    has_cast_error = greatest(
        *[
            raw_columns[column].isNotNull() & typed_columns[column].isNull()
            for column in raw_columns
        ]
    )
    has_invalid_section = greatest(
        *[_is_set(path) & _section_column(path).isNull() for path in _MAPPING_PATHS]
    )
    unknown_keys = [
        _unknown_keys(_section_column(path), f"{path}.", list(keys))
        for path, keys in SECTIONS.items()
    ]
    derived_columns = {
        "has_password": _is_set("gateway.auth.password"),
        "extra_conf": map_entries(_section_column("spark.extra_conf")).cast(
            schema["extra_conf"].dataType
        ),
        "other_keys": concat(
            _unknown_keys(_section_column(""), "", list(SECTIONS)), *unknown_keys
        ),
        "problem": when(_section_column("").isNull(), "malformed").when(
            has_cast_error | has_invalid_section, "bad_value"
        ),
    }
    return (
        _with_sections(documents_df, gateway_section)
        .withColumns({**typed_columns, **derived_columns})
        .select(*schema.names, "problem")
    )


def _with_sections(documents_df: DataFrame, gateway_section: str) -> DataFrame:
    """Add a string map column for the top level and each section. Nested values in each map remain JSON strings."""
    json_df = documents_df.withColumn(
        "_json", _yaml_to_json(col("document"), gateway_section)
    )
    top_level = from_json("_json", _STRING_MAP_TYPE)
    parsed_df = json_df.withColumns(
        {_section_column_name(""): top_level, "_tree": try_parse_json("_json")}
    )
    for path in _MAPPING_PATHS:
        parent, _, key = path.rpartition(".")
        parsed_df = parsed_df.withColumn(
            _section_column_name(path),
            from_json(_section_column(parent)[key], _STRING_MAP_TYPE),
        )
    return parsed_df


def _section_column_name(path: str) -> str:
    return "_section_" + path.replace(".", "_")


def _section_column(path: str) -> Column:
    return col(_section_column_name(path))


def _is_set(path: str) -> Column:
    """Return whether the value at ``path`` is truthy, or null if it is missing or null."""
    return ~nullif(
        to_json(try_variant_get("_tree", f"$.{path}", "variant")), lit("null")
    ).isin(*_FALSY_VALUES)


def _unknown_keys(section: Column, prefix: str, known_keys: list[str]) -> Column:
    unknown_keys = array_except(coalesce(map_keys(section), array()), lit(known_keys))
    return transform(unknown_keys, lambda key: concat(lit(prefix), key))


def _yaml_to_json(document: Column, gateway_section: str) -> Column:
    """Convert a YAML document to a JSON object string, or null if it is invalid YAML or not a mapping."""
    if yaml is None:
        raise ImportError(
            "reading configuration documents needs PyYAML: install jobtrail[yaml]"
        )

    def convert_document(text: str | None) -> str | None:
        try:
            config = (
                yaml.load(text or "", getattr(yaml, "CSafeLoader", yaml.SafeLoader))
                or {}
            )
            if not isinstance(config, dict):
                return None
            normalized_config = {
                "gateway" if key == gateway_section else key: value
                for key, value in config.items()
            }
            return json.dumps(normalized_config, default=str, allow_nan=False)
        except (yaml.YAMLError, TypeError, ValueError):
            return None

    def convert_batch(texts: pd.Series) -> pd.Series:
        return texts.map(convert_document)

    # Marked nondeterministic only to stop the optimizer from re-evaluating the UDF in filters on its result.
    return pandas_udf(convert_batch, "string").asNondeterministic()(document)
