"""Command-line interface: ``python -m jobtrail JOB --input FOLDER [--output FOLDER] [job options]``."""

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from jobtrail.plans import Job, discover_jobs
from jobtrail.session import build_session
from jobtrail.sources.outputs import Outputs, export

EXPORT_FORMATS = ("parquet", "orc", "json", "csv")


def run(
    spark: SparkSession,
    job: Job,
    input_dir: str,
    output_dir: str | None = None,
    **options,
) -> DataFrame:
    """Run a job. If it writes no output itself, save its result under ``output_dir`` as a table named after it."""
    if "output_dir" in inspect.signature(job).parameters:
        return job(spark, input_dir, output_dir, **options)
    result = job(spark, input_dir, **options)
    return (
        Outputs(spark, output_dir).write(job.__name__, result) if output_dir else result
    )


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, plus ``list-obsolete``. Keyword-only parameters become options."""
    parser = argparse.ArgumentParser(
        prog="jobtrail", description="Spark jobs over the records of gateway clients."
    )
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", dest="command_name", required=True
    )

    def add_command(name: str, doc_source: object) -> argparse.ArgumentParser:
        description = inspect.getdoc(doc_source).replace("``", "'")
        command = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        command.add_argument(
            "--conf",
            type=_setting,
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        return command

    for name, job in sorted((jobs or discover_jobs()).items()):
        _add_job_arguments(add_command(name, job), job)
    list_obsolete_command = add_command("list-obsolete", _list_obsolete)
    list_obsolete_command.add_argument(
        "--output",
        required=True,
        metavar="FOLDER",
        help="folder that jobs have written to",
    )
    list_obsolete_command.set_defaults(action=_list_obsolete)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Parse the arguments and run the selected command. ``jobs`` defaults to the jobs over recorded tables."""
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("jobtrail").setLevel(logging.INFO)
    spark = build_session(f"jobtrail {args.command_name}", dict(args.conf))
    try:
        args.action(spark, args)
    except FileNotFoundError as exc:
        raise SystemExit(f"jobtrail: {exc}") from exc


def _add_job_arguments(command: argparse.ArgumentParser, job: Job) -> None:
    command.set_defaults(action=_run_job, job=job)
    command.add_argument(
        "--input", required=True, metavar="FOLDER", help="folder of the recorded tables"
    )
    command.add_argument(
        "--output", metavar="FOLDER", help="folder for the job's tables"
    )
    command.add_argument(
        "--export", metavar="FOLDER", help="a new folder for the result as plain files"
    )
    command.add_argument(
        "--format",
        choices=EXPORT_FORMATS,
        default="parquet",
        help="of the export (default: parquet)",
    )
    command.add_argument(
        "--show", type=int, default=20, metavar="N", help="rows to print (default: 20)"
    )
    for option in _get_job_options(job):
        flag = "--" + option.name.replace("_", "-")
        default = option.default
        argument_kwargs = (
            {"nargs": "+"} if isinstance(default, tuple) else {"type": type(default)}
        )
        command.add_argument(
            flag, default=default, help="(default: %(default)s)", **argument_kwargs
        )


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(job).parameters.values()
        if param.kind is param.KEYWORD_ONLY
    ]


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not (key and separator):
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def _run_job(spark: SparkSession, given: argparse.Namespace) -> None:
    options = {
        option.name: getattr(given, option.name)
        for option in _get_job_options(given.job)
    }
    result = run(spark, given.job, given.input, given.output, **options)
    if given.export:
        export(result, given.export, given.format)
    if given.show > 0:
        result.show(given.show, truncate=60)


def _list_obsolete(spark: SparkSession, given: argparse.Namespace) -> None:
    """List the output subdirectories that are no longer used by any table.

    These have been superseded by later writes. Nothing is deleted, because readers may still be using
    an old version.
    """
    for directory in Outputs(spark, given.output).obsolete_folders():
        print(directory)
