"""Jobs that import, validate and analyze saved configurations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from jobtrail.functions.settings import DEFAULTS, VALID
from jobtrail.operators import configs
from jobtrail.sources.config_documents import parse_documents, read_documents
from jobtrail.sources.outputs import Outputs
from jobtrail.sources.records import RecordReader
from jobtrail.sources.scratch import materialize


def config_import(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    gateway_section: str = "gateway"
) -> DataFrame:
    """Import YAML configurations from a tree of workspace directories into a table.

    This job bootstraps ``job_configs``, so ``input_dir`` is the workspace tree rather than a directory of tables.
    Passwords are replaced by a ``has_password`` flag. ``gateway_section`` is the top-level YAML key that holds
    the connection settings.

    Writes ``job_configs`` and lists the documents that could not be read in ``unreadable_documents``.
    """
    outputs = Outputs(spark, output_dir)
    parsed_df = materialize(
        parse_documents(read_documents(spark, input_dir), gateway_section)
    )
    unreadable_df = parsed_df.filter(col("problem").isNotNull())
    outputs.write(
        "unreadable_documents",
        unreadable_df.select("config_id", "workspace", "saved_at", "problem"),
    )
    return outputs.write(
        "job_configs", parsed_df.filter(col("problem").isNull()).drop("problem")
    )


def config_load_job(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each configuration as a client would: apply defaults, then validate.

    Detects invalid configurations before they prevent a client from starting. Returns one row per
    configuration, whose ``verdict`` is valid or the first validation error: unknown_key, bad_endpoint,
    unsupported_auth or missing_credentials.

    Writes ``valid_configs`` and ``invalid_configs``.
    """
    outputs = Outputs(spark, output_dir)
    configs_df = configs.with_validation_verdict(
        configs.with_defaults(RecordReader(spark, input_dir).job_configs)
    )
    valid_df = outputs.write(
        "valid_configs", configs_df.filter(col("verdict") == VALID)
    )
    invalid_df = outputs.write(
        "invalid_configs", configs_df.filter(col("verdict") != VALID)
    )
    return valid_df.unionByName(invalid_df).select("config_id", "verdict", *DEFAULTS)


def config_defaults(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each configuration with defaults applied.

    These are the effective values a client uses. Defaults apply only to missing keys: an explicit 0, false
    or '' is preserved.
    """
    return configs.with_defaults(RecordReader(spark, input_dir).job_configs).select(
        "config_id", *DEFAULTS
    )


def config_validate(spark: SparkSession, input_dir: str) -> DataFrame:
    """Validate each configuration without writing any output.

    Runs only the validation step of ``config_load_job``, to show which configurations a client would reject and why.
    """
    return configs.with_validation_verdict(
        RecordReader(spark, input_dir).job_configs
    ).select("config_id", "verdict")


def config_warnings(spark: SparkSession, input_dir: str) -> DataFrame:
    """List ignored, overridden or unparseable settings in valid configurations.

    These mistakes pass validation and only surface at runtime. Returns one row per configuration and
    ``warning``: credentials_not_sent, deploy_mode_ignored, queue_overridden, executor_memory_unreadable or
    driver_memory_unreadable.
    """
    return configs.find_config_warnings(RecordReader(spark, input_dir).job_configs)


def effective_conf(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resolve the effective Spark settings for each configuration.

    Extra settings silently override the configured master, queue and dynamic allocation. Returns one row per
    configuration and Spark key, whose ``origin`` is base, override or extra.
    """
    return configs.resolve_effective_conf(RecordReader(spark, input_dir).job_configs)


def session_requests(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    kind: str = "pyspark"
) -> DataFrame:
    """Build the JSON session creation request for each valid configuration.

    Key order is fixed, so equal requests serialize identically and can be compared, counted or passed to a
    session launcher. ``kind`` is the interpreter type to request.

    Writes ``session_requests`` as JSON Lines.
    """
    requests = configs.session_requests(
        RecordReader(spark, input_dir).job_configs, kind
    )
    json_line = concat(
        lit('{"config_id":'), "config_id", lit(',"request":'), "request_json", lit("}")
    )
    Outputs(spark, output_dir).write_text(
        "session_requests", requests.select(json_line.alias("line"))
    )
    return requests


def config_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Detect changes between consecutive configurations of each workspace.

    Useful as a first check when a job's behaviour changes. Returns one row per configuration and changed
    ``setting``, with the old and new values. Defaults are applied first, so explicitly setting a default value
    does not count as a change.
    """
    return configs.detect_config_drift(RecordReader(spark, input_dir).job_configs)


def stale_session_settings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find runs whose session settings differ from their configuration.

    Settings are sent only at session creation, so a run that attaches to a saved session silently inherits its
    settings. Returns one row per run and mismatched ``setting``, with the requested and actual values. Only runs
    that submitted a statement are included.
    """
    records = RecordReader(spark, input_dir)
    return configs.find_stale_settings(
        records.client_runs, records.statements, records.sessions, records.job_configs
    )
