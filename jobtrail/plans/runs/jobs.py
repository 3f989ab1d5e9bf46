"""Jobs that report on client command runs."""

from pyspark.sql import DataFrame, SparkSession

from jobtrail.operators import runs, traces
from jobtrail.operators.startup import STARTUP_TIMEOUT_S
from jobtrail.sources.outputs import Outputs
from jobtrail.sources.records import RecordReader


def job_run_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    timeout_s: int = STARTUP_TIMEOUT_S
) -> DataFrame:
    """Report the result and printed output of each job run.

    Clients print results only to their own terminal, so this job reconstructs them from the records.
    Returns one row per 'run' command. Its ``result`` is the first that applies: bad_config;
    startup_failed, startup_timeout or not_submitted if no statement was sent; otherwise the statement outcome
    (succeeded, failed, aborted or pending). ``timeout_s`` is the client's session startup timeout.

    Writes ``run_report`` and two derived tables: ``sessions_to_diagnose`` (sessions whose logs need review) and
    ``sessions_to_close`` (sessions opened for a single run).
    """
    records = RecordReader(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    results = runs.compute_run_results(
        records.client_runs,
        records.job_configs,
        records.session_polls,
        records.statements,
        records.statement_polls,
        timeout_s,
    )
    report = outputs.write("run_report", results)
    outputs.write("sessions_to_diagnose", runs.sessions_to_diagnose(report))
    outputs.write("sessions_to_close", runs.sessions_to_close(report))
    return report.drop("reuse_session")


def run_time_breakdown(spark: SparkSession, input_dir: str) -> DataFrame:
    """Break down the elapsed time of each client command by stage.

    Returns one row per run and stage with a gateway call: attach, wait, debug, statement, list, log or delete.
    ``spent_us`` sums the intervals preceding the stage's calls, so a run's stages add up to the time from its
    start to its last call even when they interleave. A clock jump can make it negative.
    """
    records = RecordReader(spark, input_dir)
    calls = traces.get_run_calls(
        records.session_polls,
        records.statements,
        records.statement_polls,
        records.session_pages,
        records.log_pages,
        records.delete_responses,
    )
    return traces.compute_time_by_stage(records.client_runs, calls)
