"""Command-line interface: ``python -m countyscope list``, ``run`` and ``locate``."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from countyscope.jobs import Job, find_jobs, get_job_summary
from countyscope.quality.report import ChecksFailed
from countyscope.session import get_session
from countyscope.sources.csv_folder import CsvFolder
from countyscope.storage.tables import StoredTable


def _parse_assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected name=value, not {text!r}")
    return name, value


def _parser(job_names: Sequence[str]) -> argparse.ArgumentParser:
    spark_options = argparse.ArgumentParser(add_help=False)
    spark_options.add_argument("--master", help="Spark master, such as local[8]")
    spark_options.add_argument(
        "--conf",
        type=_parse_assignment,
        action="append",
        default=[],
        help="a Spark setting, name=value",
    )
    parser = argparse.ArgumentParser(prog="countyscope", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show the jobs and their options")

    run_parser = subparsers.add_parser(
        "run", parents=[spark_options], help="run one job"
    )
    run_parser.add_argument("job", choices=job_names, metavar="job")
    run_parser.add_argument("data_dir", help="the folder with the input tables")
    run_parser.add_argument(
        "options", type=_parse_assignment, nargs="*", help="job options, name=value"
    )
    run_parser.add_argument(
        "--csv", help="store the whole result as CSV in a folder below this one"
    )
    run_parser.add_argument(
        "--show", type=int, default=20, help="rows to print (default 20)"
    )

    locate_parser = subparsers.add_parser(
        "locate", parents=[spark_options], help="print the folders of a stored table"
    )
    locate_parser.add_argument("location")
    locate_parser.add_argument(
        "--retired", action="store_true", help="print those no longer in use"
    )
    return parser


def _get_option_defaults(job: Job) -> dict[str, object]:
    _, _, *options = inspect.signature(job).parameters.values()
    return {option.name: option.default for option in options}


def _parse_option_value(text: str, default: object) -> object:
    """Parse an option as JSON, keeping the raw text if the default is a string or parsing fails."""
    try:
        return text if isinstance(default, str) else json.loads(text)
    except ValueError:
        return text


def _run_job(spark: SparkSession, job: Job, arguments: argparse.Namespace) -> int:
    defaults = _get_option_defaults(job)
    options = {
        name: _parse_option_value(text, defaults[name])
        for name, text in arguments.options
    }
    if "strict" in defaults and job.__module__.startswith("countyscope.quality"):
        options.setdefault("strict", True)
    try:
        result_df = job(spark, arguments.data_dir, **options)
    except ChecksFailed as exc:
        exc.report.rows.filter("status <> 'PASS'").show(100, truncate=False)
        return 1
    if arguments.csv:
        csv_folder = CsvFolder(spark, arguments.csv.rstrip("/"), arguments.job)
        result_df = csv_folder.replace(result_df)
        print("Stored in", csv_folder.location)
    result_df.show(arguments.show, truncate=40)
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI and return the exit code: 1 if a quality job or strict refresh fails a check."""
    jobs = find_jobs()
    parser = _parser(list(jobs))
    arguments = parser.parse_args(argv)
    if arguments.command == "list":
        for name, job in jobs.items():
            print(
                name,
                *(f"[{option}=]" for option in _get_option_defaults(job)),
                f"\n    {get_job_summary(job)}",
            )
        return 0
    if arguments.command == "run":
        unknown_options = (
            dict(arguments.options).keys()
            - _get_option_defaults(jobs[arguments.job]).keys()
        )
        if unknown_options:
            parser.error(
                f"{arguments.job} has no option {', '.join(sorted(unknown_options))}"
            )

    logging.basicConfig(stream=sys.stderr, format="%(levelname)s %(message)s")
    logging.getLogger("countyscope").setLevel(logging.INFO)
    spark = get_session(arguments.master, dict(arguments.conf))
    if arguments.command == "run":
        return _run_job(spark, jobs[arguments.job], arguments)
    table = StoredTable(spark, arguments.location)
    print(
        *(table.retired_folders() if arguments.retired else table.folders()), sep="\n"
    )
    return 0
