"""Jobs that monitor gateway health and data quality."""

from pyspark.sql import DataFrame, SparkSession

from jobtrail.operators import monitoring
from jobtrail.sources.records import RecordReader


def gateway_error_rates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the hourly error rate per gateway call type, with the preceding 24 hours as a baseline.

    An ``error_rate`` far above ``baseline_rate`` indicates an outage. A call is an error if it has no response
    or a status of 400 or higher. 404s are counted separately, since requests for ended sessions are expected.
    """
    records = RecordReader(spark, input_dir)
    return monitoring.compute_gateway_error_rates(
        records.session_pages,
        records.log_pages,
        records.session_polls,
        records.statement_polls,
        records.delete_responses,
    )


def record_integrity_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check the records for duplicates, late-arriving rows, clock jumps and referential integrity violations.

    Other jobs silently tolerate these issues, so use this audit to detect a degrading collector.
    Returns one row for each of the ten checks, with ``n_checked`` and ``n_bad``.
    """
    records = RecordReader(spark, input_dir)
    return monitoring.audit_integrity(
        records.client_runs,
        records.job_configs,
        records.sessions,
        records.session_polls,
        records.statements,
        records.statement_polls,
        records.session_logs,
    )
