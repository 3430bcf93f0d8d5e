"""CLI entry point: `python -m ledgerlens <job> <source> [<output>]`. Also runs via spark-submit."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence
from dataclasses import asdict, replace
from datetime import date

from ledgerlens.catalog import JOBS
from ledgerlens.schema import STORED_TABLES, TABLES
from ledgerlens.session import build_session
from ledgerlens.sources.outputs import OutputTable
from ledgerlens.sources.periods import Period, read_tables_for_period
from ledgerlens.sources.tables import has_table
from ledgerlens.streaming.runner import Pace
from ledgerlens.thresholds import DEFAULTS


def _parse_limit(assignment: str) -> tuple[str, object]:
    """Parse a `name=value` threshold override as its default's type. Lists are comma-separated."""
    name, _, raw_value = assignment.partition("=")
    defaults = asdict(DEFAULTS)
    if name not in defaults:
        raise argparse.ArgumentTypeError(
            f"{name!r} is not one of: {', '.join(defaults)}"
        )
    if isinstance(defaults[name], tuple):
        return name, tuple(filter(None, raw_value.split(",")))
    try:
        return name, type(defaults[name])(raw_value)
    except (ArithmeticError, ValueError):
        raise argparse.ArgumentTypeError(
            f"{raw_value!r} is no value for {name}"
        ) from None


def _build_parser() -> argparse.ArgumentParser:
    summaries = (
        f"  {name}\n      {job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        prog="ledgerlens",
        description="Run one report or job and show the first rows of its result.",
        epilog="jobs:\n" + "\n".join(summaries),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="job")
    parser.add_argument("source", help="folder of the input tables")
    parser.add_argument(
        "output", nargs="?", help="folder to write to; reuse it to resume a job"
    )
    parser.add_argument(
        "--limit",
        type=_parse_limit,
        action="append",
        metavar="NAME=VALUE",
        help="change a rule's limit",
    )
    parser.add_argument(
        "--first-day", type=date.fromisoformat, help="leave out earlier events"
    )
    parser.add_argument(
        "--last-day", type=date.fromisoformat, help="leave out later events"
    )
    parser.add_argument(
        "--table",
        choices=[spec.name for spec in STORED_TABLES],
        action="append",
        help="load or check only this table; may be repeated",
    )
    parser.add_argument(
        "--stored-only", action="store_true", help="check without incoming data"
    )
    parser.add_argument("--csv-folder", help="load the CSV files in this folder")
    parser.add_argument(
        "--every-seconds", type=int, help="keep a stream running at this interval"
    )
    parser.add_argument(
        "--files-per-batch", type=int, help="the most files in a stream's batch"
    )
    parser.add_argument(
        "--train-before", type=date.fromisoformat, help="the first day to score"
    )
    parser.add_argument(
        "--model", help="score with this saved model instead of training one"
    )
    parser.add_argument(
        "--show", type=int, default=20, help="rows to print (default: 20)"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    job = JOBS[args.job]
    job_params = inspect.signature(job).parameters
    has_trigger_options = args.every_seconds or args.files_per_batch
    period = None
    if args.first_day or args.last_day:
        try:
            period = Period(args.first_day or date.min, args.last_day or date.max)
        except ValueError as error:
            parser.error(str(error))
    # Reports maintain no tables of their own, so a period can be applied by filtering their input.
    is_report = "output" not in job_params
    cli_options = {
        "period": not is_report and period,
        "targets": args.table
        and [spec for spec in STORED_TABLES if spec.name in args.table],
        "stored_only": args.stored_only,
        "limits": args.limit and replace(DEFAULTS, **dict(args.limit)),
        "csv_folder": args.csv_folder,
        "train_before": args.train_before,
        "model": args.model,
        "pace": has_trigger_options and Pace(args.every_seconds, args.files_per_batch),
        "output": not is_report and args.output,
    }
    job_kwargs = {name: value for name, value in cli_options.items() if value}
    if unsupported := job_kwargs.keys() - job_params:
        parser.error(f"{args.job} takes no {' or '.join(sorted(unsupported))}")

    spark, source = build_session(), args.source
    if is_report and period:
        available_tables = [name for name in TABLES if has_table(spark, source, name)]
        source = read_tables_for_period(spark, source, period, available_tables)
    result = job(spark, source, **job_kwargs)
    if is_report and args.output:
        result = OutputTable(spark, f"{args.output}/{args.job}").replace(result).read()
    result.show(args.show, truncate=40)


if __name__ == "__main__":
    main()
