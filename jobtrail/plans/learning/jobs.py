"""Machine learning jobs for prediction and log analysis."""

from pyspark.sql import DataFrame, SparkSession

from jobtrail.models import forecasts, templates
from jobtrail.models.anomalies import compute_anomaly_scores
from jobtrail.models.failure_clusters import cluster_failures
from jobtrail.sources.outputs import Outputs
from jobtrail.sources.records import RecordReader


def startup_failure_model(
    spark: SparkSession, input_dir: str, *, scored_days: int = forecasts.SCORED_DAYS
) -> DataFrame:
    """Train a startup failure model on session configurations and score the latest sessions.

    Helps flag high-risk requests before a client waits on them. Sessions from the last ``scored_days`` days are
    held out. Returns one row per holdout session, with the predicted ``risk`` and the actual ``failed`` label.
    """
    records = RecordReader(spark, input_dir)
    return forecasts.predict_startup_risks(
        records.sessions, records.job_configs, records.session_polls, scored_days
    )


def config_startup_risks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict the probability that each configuration's next session fails during startup.

    Trains the model from ``startup_failure_model`` on all recorded startups. Configurations that have not opened
    a session yet are also scored, so their owners can be warned in advance. Returns one row per configuration.
    """
    records = RecordReader(spark, input_dir)
    return forecasts.predict_config_risks(
        records.sessions, records.job_configs, records.session_polls
    )


def statement_runtime_model(
    spark: SparkSession, input_dir: str, *, scored_days: int = forecasts.SCORED_DAYS
) -> DataFrame:
    """Train a model that predicts runtime at submission and score the latest statements.

    Clients poll at a fixed interval with no timeout; a forecast lets them tune both. Statements from the last
    ``scored_days`` days are held out. Returns one row per holdout statement, with ``predicted_us`` and the
    actual ``runtime_us``.
    """
    records = RecordReader(spark, input_dir)
    return forecasts.forecast_runtimes(
        records.statements,
        records.statement_polls,
        records.client_runs,
        records.job_configs,
        scored_days,
    )


def log_template_mining(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    min_variants: int = templates.MIN_VARIANTS
) -> DataFrame:
    """Mine message templates from the logs and tag each line with its template.

    A few logging statements produce billions of lines; templates make them easy to count, search and compare.
    Numbers, paths and names are masked as <*>. A token is treated as a name when at least ``min_variants``
    distinct values occur in its position. Returns one row per distinct line.

    Writes ``tagged_lines``, and ``log_templates`` with line and session counts per template.
    """
    logs = RecordReader(spark, input_dir).session_logs
    outputs = Outputs(spark, output_dir)
    tagged_df = outputs.write(
        "tagged_lines", templates.assign_templates(logs, min_variants)
    )
    outputs.write("log_templates", templates.build_template_catalog(tagged_df))
    return tagged_df


def failure_log_clusters(
    spark: SparkSession, input_dir: str, *, templates_dir: str = ""
) -> DataFrame:
    """Cluster failed sessions by log content.

    Thousands of failures share a few root causes, so it is enough to review the session marked ``is_example`` in
    each cluster. Returns one row per dead, failed or killed session. The number of clusters is inferred from the
    logs. Clusters are numbered by descending size and labelled with their most distinctive message.

    Set ``templates_dir`` to an output directory of ``log_template_mining`` to avoid mining the templates again.
    """
    records = RecordReader(spark, input_dir)
    return cluster_failures(
        records.sessions, _get_session_templates(records, templates_dir)
    )


def log_anomaly_scores(
    spark: SparkSession, input_dir: str, *, templates_dir: str = ""
) -> DataFrame:
    """Rank all sessions by how far their logs deviate from those of healthy sessions.

    Detects problems that no rule covers, even in sessions that still appear healthy. Returns one row per session
    in the inventory or logs, with its anomaly ``score``, its ``rank_no`` (most anomalous first) and the
    ``rarest_template`` to look for in its log.

    Set ``templates_dir`` to an output directory of ``log_template_mining`` to avoid mining the templates again.
    """
    records = RecordReader(spark, input_dir)
    return compute_anomaly_scores(
        records.sessions, _get_session_templates(records, templates_dir)
    )


def _get_session_templates(records: RecordReader, templates_dir: str) -> DataFrame:
    if templates_dir:
        return templates.count_tagged_session_templates(
            Outputs(records.spark, templates_dir).table("tagged_lines").read()
        )
    return templates.count_session_templates(records.session_logs)
