"""Command-line interface: list jobs, run a job, or import a CSV file as an input table."""

import argparse
import ast
import logging
from collections.abc import Sequence
from typing import Any

from shotspark.catalog import discover_jobs, build_job_kwargs, get_job_options, summary
from shotspark.plans.deliveries.importing import import_csv
from shotspark.session import build_session
from shotspark.sources.csv_lines import UTF_8
from shotspark.sources.csv_table import CsvTable
from shotspark.storage import join_path, write_table

log = logging.getLogger(__name__)


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in discover_jobs().items():
        print(f"{name:32}{summary(job).replace('``', '')}")
        if options := get_job_options(job):
            print(
                " " * 32
                + " ".join(f"{option}={value}" for option, value in options.items())
            )


def _parse_option(text: str) -> tuple[str, Any]:
    name, _, value = text.partition("=")
    try:
        return name, ast.literal_eval(value)
    except (SyntaxError, ValueError):
        return name, value


def _validate_run_args(
    parser: argparse.ArgumentParser, arguments: argparse.Namespace
) -> None:
    if arguments.save and not arguments.output:
        parser.error("--save needs --output")
    defaults = get_job_options(discover_jobs()[arguments.job])
    for name, value in arguments.set:
        if name not in defaults:
            parser.error(f"{arguments.job} has no option {name}")
        if isinstance(value, str) != isinstance(defaults[name], str):
            parser.error(f"{name} takes a value like {defaults[name]}")


def _run_job(arguments: argparse.Namespace) -> None:
    job = discover_jobs()[arguments.job]
    job_kwargs = build_job_kwargs(job, dict(arguments.set, output_dir=arguments.output))
    result_df = job(build_session(arguments.local), arguments.input, **job_kwargs)
    if arguments.save:
        path = join_path(arguments.output, "results", arguments.job)
        if arguments.save == "csv":
            result_df = CsvTable(path, result_df.schema).write(result_df)
        else:
            result_df = write_table(result_df, path)
        log.info("the result is in %s", path)
    result_df.show(arguments.show, truncate=False)


def _import_table(arguments: argparse.Namespace) -> None:
    spark = build_session(arguments.local)
    headers = dict(arguments.header)
    import_args = arguments.source, arguments.input, arguments.table
    table_df = import_csv(
        spark, *import_args, headers, arguments.encoding, arguments.multiline
    )
    log.info("%s now has %d rows", arguments.table, table_df.count())


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shotspark", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)

    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--input", required=True, help="the folder of the input tables")
    common.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )

    run_parser = subparsers.add_parser("run", parents=[common], help="run a job")
    run_parser.add_argument(
        "job", choices=discover_jobs(), metavar="JOB", help="a name from 'list'"
    )
    run_parser.add_argument("--output", help="the folder that the job writes to")
    run_parser.add_argument(
        "--save", choices=["parquet", "csv"], help="keep the result in the output"
    )
    run_parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    run_parser.add_argument(
        "--set",
        type=_parse_option,
        action="append",
        default=[],
        metavar="OPTION=VALUE",
        help="change one of the options that 'list' shows for the job",
    )
    run_parser.set_defaults(command=_run_job)

    import_parser = subparsers.add_parser(
        "import", parents=[common], help="import CSV as an input table"
    )
    import_parser.add_argument("table", help="the table to replace, such as players")
    import_parser.add_argument("source", help="a .csv file or a folder of them")
    import_parser.add_argument("--encoding", default=UTF_8)
    import_parser.add_argument(
        "--multiline", action="store_true", help="quoted fields may hold line breaks"
    )
    import_parser.add_argument(
        "--header",
        nargs=2,
        action="append",
        default=[],
        metavar=("COLUMN", "HEADER"),
        help="read a column from a header of another name",
    )
    import_parser.set_defaults(command=_import_table)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if arguments.command is _run_job:
        _validate_run_args(parser, arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shotspark").setLevel(logging.INFO)
    arguments.command(arguments)
