"""Run reports, stored jobs and streaming queries from the command line."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from dataclasses import asdict
from datetime import date

from pyspark.errors import AnalysisException

from tallyworks.jobs.catalog import JOBS
from tallyworks.jobs.report_run import ReportsFailed, run_all_reports
from tallyworks.plans.catalog import (
    ADDITIONAL_REPORTS,
    REPORTS,
    STANDARD_REPORTS,
    Query,
)
from tallyworks.session import build_session
from tallyworks.sources.folders import Folder
from tallyworks.sources.schemas import SCHEMAS
from tallyworks.sources.tables import table_path
from tallyworks.sources.versions import VersionedTable
from tallyworks.streaming.runner import DEFAULT_TRIGGER, Pace

# Parsers for parameter values, keyed by the type of the parameter's default.
_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    tuple: lambda text: tuple(text.split(",")),
}


class UsageError(Exception):
    """Raised when the command line contains an unknown name or an invalid value."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code: 1 for a failed run, 2 for a usage error."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallyworks").setLevel(logging.INFO)
    try:
        options.command(options)
    except (UsageError, ValueError, AnalysisException, OSError, ReportsFailed) as error:
        print(f"tallyworks: {error}", file=sys.stderr)
        return 2 if isinstance(error, UsageError) else 1
    return 0


def _list(options: argparse.Namespace) -> None:
    groups = {
        "Reports": STANDARD_REPORTS,
        "Further reports": ADDITIONAL_REPORTS,
        "Jobs": JOBS,
    }
    for title, queries in groups.items():
        print(f"{title}:")
        for name, query in queries.items():
            defaults = [
                f"{key}={_format_param_value(value)}"
                for key, value in _get_default_params(query).items()
            ]
            print(f"  {name}" + (f" ({'; '.join(defaults)})" if defaults else ""))
            print(f"      {inspect.getdoc(query).splitlines()[0]}")


def _show(options: argparse.Namespace) -> None:
    query = _get_query(REPORTS, options.name)
    parameters = _parameters(query, options.set)
    tables = _resolve_table_paths(options)
    report_df = query(build_session(options.name), tables, **parameters)
    if options.explain:
        report_df.explain("formatted")
    else:
        report_df.show(options.rows, truncate=60)


def _run(options: argparse.Namespace) -> None:
    reports = {
        name: _get_query(REPORTS, name) for name in options.names or STANDARD_REPORTS
    }
    parameters = {}
    for key, text in options.set:
        name, _, parameter = key.partition(".")
        if name not in reports:
            raise UsageError(
                f"--set {key} must start with the name of a report in this run"
            )
        parameters.setdefault(name, {}).update(
            _parameters(reports[name], [(parameter, text)])
        )
    tables = _resolve_table_paths(options)
    counts_df = run_all_reports(
        build_session(),
        tables,
        reports=reports,
        parameters=parameters,
        concurrency=options.concurrency,
        work_dir=options.work_dir,
    )
    counts_df.orderBy("report").show(len(reports), truncate=False)


def _job(options: argparse.Namespace) -> None:
    job = _get_query(JOBS, options.name)
    parameters = _parameters(job, options.set)
    tables = _resolve_table_paths(options)
    trigger_config = Pace(
        options.files_per_batch, options.poll_every, options.versions_kept
    )
    if "pace" in inspect.signature(job).parameters:
        parameters["pace"] = trigger_config
    elif trigger_config != DEFAULT_TRIGGER:
        raise UsageError(f"{options.name} reads no stream, so it cannot be paced")
    result_df = job(
        build_session(options.name), tables, work_dir=options.work_dir, **parameters
    )
    result_df.show(options.rows, truncate=60)


def _read(options: argparse.Namespace) -> None:
    table = VersionedTable.open(Folder(build_session(), options.folder))
    if options.superseded:
        for version in table.superseded():
            print((table.folder / version).path)
    else:
        table.read().show(options.rows, truncate=60)


def _get_query(queries: dict[str, Query], name: str) -> Query:
    if name not in queries:
        raise UsageError(f"this command knows no {name}; see `tallyworks list`")
    return queries[name]


def _resolve_table_paths(options: argparse.Namespace) -> dict[str, str]:
    if unknown := [name for name, _ in options.table if name not in SCHEMAS]:
        raise UsageError(f"unknown table(s): {', '.join(unknown)}")
    default_paths = (
        {name: table_path(options.data, name) for name in SCHEMAS}
        if options.data
        else {}
    )
    return default_paths | dict(options.table)


def _get_default_params(query: Query) -> dict[str, object]:
    """Return the parameters that can be set from the command line, with their defaults."""
    parameters = inspect.signature(query).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if type(param.default) in _PARSERS
    }


def _parameters(
    query: Query, overrides: Sequence[tuple[str, str]]
) -> dict[str, object]:
    defaults = _get_default_params(query)
    parameters = {}
    for name, text in overrides:
        if name not in defaults:
            valid_names = ", ".join(defaults) or "none"
            raise UsageError(
                f"{query.__name__} has no parameter {name!r}; it has: {valid_names}"
            )
        try:
            parameters[name] = _PARSERS[type(defaults[name])](text)
        except ValueError as error:
            raise UsageError(f"{query.__name__}.{name}: {error}") from None
    return parameters


def _format_param_value(value: object) -> str:
    return ",".join(value) if isinstance(value, tuple) else str(value)


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _positive(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError(
            f"expected a positive whole number, not {text!r}"
        )
    return int(text)


def _build_parser() -> argparse.ArgumentParser:
    key_value_kwargs = {"type": _assignment, "action": "append", "default": []}
    input_args = argparse.ArgumentParser(add_help=False)
    input_args.add_argument(
        "--data", metavar="FOLDER", help="folder with NAME.parquet for each table"
    )
    input_args.add_argument(
        "--table",
        metavar="NAME=PATH",
        help="a table stored elsewhere",
        **key_value_kwargs,
    )
    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument(
        "--work-dir",
        metavar="FOLDER",
        required=True,
        help="where to store; reuse it to resume",
    )
    display_args = argparse.ArgumentParser(add_help=False)
    display_args.add_argument(
        "--rows", type=_positive, default=20, help="how many rows to print"
    )
    query_args = argparse.ArgumentParser(add_help=False, parents=[display_args])
    query_args.add_argument("name")
    query_args.add_argument("--set", metavar="PARAMETER=VALUE", **key_value_kwargs)

    parser = argparse.ArgumentParser(prog="tallyworks", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="describe all reports and jobs").set_defaults(
        command=_list
    )

    show_parser = subparsers.add_parser(
        "show", parents=[query_args, input_args], help="print one report"
    )
    show_parser.add_argument(
        "--explain", action="store_true", help="print its plan instead"
    )
    show_parser.set_defaults(command=_show)

    run_parser = subparsers.add_parser(
        "run", parents=[input_args, output_args], help="store reports in folders"
    )
    run_parser.add_argument("names", nargs="*", help="default: the standard reports")
    run_parser.add_argument(
        "--set", metavar="REPORT.PARAMETER=VALUE", **key_value_kwargs
    )
    run_parser.add_argument(
        "--concurrency", type=_positive, default=4, help="reports run side by side"
    )
    run_parser.set_defaults(command=_run)

    job_parser = subparsers.add_parser(
        "job", parents=[query_args, input_args, output_args], help="run a job or stream"
    )
    job_parser.add_argument(
        "--files-per-batch", type=_positive, help="cut a backlog into batches"
    )
    job_parser.add_argument(
        "--poll-every", metavar="INTERVAL", help='keep running, e.g. "1 minute"'
    )
    job_parser.add_argument(
        "--versions-kept", type=_positive, help="batches that a reader may take"
    )
    job_parser.set_defaults(command=_job, **asdict(DEFAULT_TRIGGER))

    read_parser = subparsers.add_parser(
        "read", parents=[display_args], help="print a table that a job keeps"
    )
    read_parser.add_argument("folder")
    read_parser.add_argument(
        "--superseded", action="store_true", help="list its unneeded versions"
    )
    read_parser.set_defaults(command=_read)
    return parser
