"""Command-line interface: ``python -m levybook <command> ...``."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path
from typing import Any, get_args

from pyspark.sql import SparkSession

from levybook import __version__
from levybook.configuration import Configuration
from levybook.errors import LevybookError
from levybook.functions.money import resolve_thousands_separator
from levybook.jobs import daily
from levybook.jobs.backfill import backfill
from levybook.jobs.loading import ContributionLoad, StatementLoad, read_ledger
from levybook.jobs.reconfigure import export_yaml, import_yaml
from levybook.jobs.totals import InboxTotals
from levybook.plans import get_named_queries
from levybook.session import build_session
from levybook.sinks import quarantine
from levybook.sinks.html import STYLESHEET, PageStyle
from levybook.sources.inbox import open_inbox
from levybook.streaming import inbox, ledger

_STREAM_JOBS = {
    job.name: job
    for job in (
        inbox.StatementIngest,
        inbox.LiveReport,
        inbox.LatestStatements,
        inbox.BudgetPairing,
        inbox.ContributionTotals,
        ledger.LiveLineTotals,
        ledger.ArrivalWindows,
        ledger.UnmatchedCodeAlerts,
    )
}
_TYPE_PARSERS = {
    int: int,
    str: str,
    bool: lambda text: bool(["false", "true"].index(text.lower())),
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}
_DAYS_IN_LEAP_YEAR = 366


def _column(text: str) -> tuple[str, tuple[int, ...]]:
    name, _, districts = text.partition("=")
    if not name.isidentifier() or not all(
        district.isdecimal() for district in districts.split(",")
    ):
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form north=83,87")
    return name, tuple(int(district) for district in districts.split(","))


def _named_text(text: str) -> tuple[str, str]:
    key, _, value = text.partition("=")
    return key, value


def _stylesheet(path: str) -> str:
    try:
        return Path(path).read_text(encoding="utf-8")
    except OSError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _parse_query_parameter(query: Callable, text: str) -> tuple[str, Any]:
    """Parse ``name=value`` into a query keyword argument. An empty value sets an optional parameter to ``None``."""
    name, _, value = text.partition("=")
    param_names = inspect.getfullargspec(query).kwonlyargs
    if name not in param_names:
        raise LevybookError(
            f"{query.__name__} has no parameter {name!r}; it has {', '.join(param_names) or 'none'}."
        )
    annotation = query.__annotations__[name]
    value_type, *optional = get_args(annotation) or [annotation]
    try:
        return name, (
            None if optional and not value else _TYPE_PARSERS[value_type](value)
        )
    except ValueError as error:
        raise LevybookError(f"{value!r} is not a valid {name}: {error}") from error


def _load_validated_config(
    spark: SparkSession, args: argparse.Namespace
) -> Configuration:
    """Load and validate the configuration, then apply command-line overrides for columns, headings and wording."""
    config = Configuration(spark, args.config)
    config.validate()
    defaults = config.presentation
    columns, headings, wording = (
        dict(getattr(args, option, [])) for option in ("column", "heading", "wording")
    )
    overrides = {
        "headings": {**defaults.headings, **headings},
        "wording": {**defaults.wording, **wording},
    }
    return Configuration(
        spark,
        args.config,
        replace(defaults, columns=columns or defaults.columns, **overrides),
    )


def _print_quarantine_summary(spark: SparkSession, output_dir: str) -> None:
    for kind in quarantine.KINDS:
        table = quarantine.table(spark, output_dir, kind)
        if table.version and (row_count := table.read().count()):
            print(f"Set aside in {table.path}: {row_count}", file=sys.stderr)


def _daily(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.grouping and resolve_thousands_separator(args.mark) != args.mark:
        print(
            f"{args.mark!r} cannot set thousands apart; using {resolve_thousands_separator(args.mark)!r}.",
            file=sys.stderr,
        )
    options = daily.RunOptions(
        year=args.year,
        run_date=args.run_date,
        write_xml=args.xml,
        save_tables=args.save_tables,
        skip_deleted=args.skip_deleted,
        style=PageStyle(
            args.mark if args.grouping else None, args.stylesheet or STYLESHEET
        ),
    )
    source = open_inbox(spark, args.inbox, args.year)
    config = _load_validated_config(spark, args)
    summary = daily.run(
        source.statement_files(),
        source.contribution_archives(),
        config,
        args.out,
        options,
    )
    summary.orderBy("bank_date").show(_DAYS_IN_LEAP_YEAR, truncate=False)
    _print_quarantine_summary(spark, args.out)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    config = _load_validated_config(spark, args)
    source = open_inbox(spark, args.inbox, args.year)
    StatementLoad(config, args.out, args.year).run(
        source.statement_files(), withdraw=args.withdraw
    )
    ContributionLoad(config, args.out).run(
        source.contribution_archives(), withdraw=args.withdraw
    )
    _print_quarantine_summary(spark, args.out)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    totals = InboxTotals(_load_validated_config(spark, args), args.out, args.year)
    rebuilt_dates = totals.refresh(
        open_inbox(spark, args.inbox, args.year).statement_files()
    )
    print(f"Dates rebuilt: {', '.join(map(str, sorted(rebuilt_dates))) or 'none'}")
    _print_quarantine_summary(spark, args.out)


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    ledger_df = read_ledger(spark, args.ledger)
    reports = backfill(
        ledger_df,
        _load_validated_config(spark, args),
        args.out,
        args.stop_before,
        args.dates_per_step,
    )
    print(f"Dates finished: {len(reports.partitions)}")
    _print_quarantine_summary(spark, args.out)


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    job_class = _STREAM_JOBS[args.job]
    year_args = [args.year] if issubclass(job_class, inbox.StatementJob) else []
    job = job_class(_load_validated_config(spark, args), args.out, *year_args)
    stream_options = {
        "batch_bytes": args.batch_bytes,
        "state_partitions": args.state_partitions,
    }
    job.start(args.folder, available_now=args.once, **stream_options).awaitTermination()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    query = get_named_queries()[args.name]
    result = query(
        spark,
        args.data,
        **dict(_parse_query_parameter(query, text) for text in args.set),
    )
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=False)


def _import_config(spark: SparkSession, args: argparse.Namespace) -> None:
    import_yaml(spark, args.yaml, args.config)


def _export_config(spark: SparkSession, args: argparse.Namespace) -> None:
    export_yaml(Configuration(spark, args.config), args.yaml)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="levybook", description="Revenue reports from treasury statements."
    )
    parser.add_argument(
        "--version", action="version", version=f"%(prog)s {__version__}"
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str,
        handler: Callable,
        help_text: str,
        *parents: argparse.ArgumentParser,
        **kwargs: Any,
    ):
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents, **kwargs
        )
        subparser.set_defaults(action=handler)
        return subparser

    job_opts, year_opts, inbox_opts, column_opts = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    job_opts.add_argument(
        "--config", required=True, help="folder of the configuration tables"
    )
    job_opts.add_argument(
        "--out", required=True, help="folder for everything that the job writes"
    )
    year_opts.add_argument(
        "--year",
        type=int,
        default=date.today().year,
        help="of the bank dates; default: this year",
    )
    inbox_opts.add_argument(
        "--inbox", required=True, help="folder of plain files, or of the inbox tables"
    )
    column_opts.add_argument(
        "--column",
        type=_column,
        action="append",
        default=[],
        help="a column, as in north=83,87",
    )

    daily_cmd = add_command(
        "daily",
        _daily,
        "publish the report of each bank date in an inbox",
        inbox_opts,
        year_opts,
        job_opts,
        column_opts,
    )
    daily_cmd.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=date.today(),
        help="default: today",
    )
    daily_cmd.add_argument(
        "--xml", action="store_true", help="also write the XML exchange files"
    )
    daily_cmd.add_argument(
        "--save-tables",
        action="store_true",
        help="also save each date's ledger and totals",
    )
    daily_cmd.add_argument(
        "--skip-deleted",
        action="store_true",
        help="leave out records that are flagged as deleted",
    )
    daily_cmd.add_argument(
        "--mark", default=" ", help="character between thousands; default: a space"
    )
    daily_cmd.add_argument(
        "--no-grouping",
        dest="grouping",
        action="store_false",
        help="do not set thousands apart",
    )
    daily_cmd.add_argument(
        "--stylesheet", type=_stylesheet, help="CSS file to embed in the pages"
    )
    daily_cmd.add_argument(
        "--heading",
        type=_named_text,
        action="append",
        default=[],
        help="a title, as in north=North",
    )
    daily_cmd.add_argument(
        "--wording",
        type=_named_text,
        action="append",
        default=[],
        help="a term, as in title=Receipts",
    )

    load_cmd = add_command(
        "load",
        _load,
        "store the records of new and changed statements and archives",
        inbox_opts,
        year_opts,
        job_opts,
    )
    load_cmd.add_argument(
        "--withdraw",
        action="store_true",
        help="also remove the records of files that have gone",
    )
    add_command(
        "refresh",
        _refresh,
        "rebuild the line totals of dates with new statements",
        inbox_opts,
        year_opts,
        job_opts,
    )

    backfill_cmd = add_command(
        "backfill",
        _backfill,
        "build the report of each unfinished date of a ledger",
        job_opts,
        column_opts,
    )
    backfill_cmd.add_argument(
        "--ledger",
        required=True,
        help="Parquet ledger records, or the ledger that load keeps",
    )
    backfill_cmd.add_argument(
        "--stop-before",
        type=date.fromisoformat,
        default=date.max,
        help="leave later dates undone",
    )
    backfill_cmd.add_argument(
        "--dates-per-step",
        type=int,
        default=31,
        help="how many dates each commit finishes",
    )

    watch_cmd = add_command(
        "watch",
        _watch,
        "keep tables current as Parquet files arrive",
        year_opts,
        job_opts,
        column_opts,
    )
    watch_cmd.add_argument("job", choices=_STREAM_JOBS)
    watch_cmd.add_argument(
        "--folder", required=True, help="folder in which the files arrive"
    )
    watch_cmd.add_argument(
        "--once", action="store_true", help="work off the files present, then stop"
    )
    watch_cmd.add_argument(
        "--batch-bytes",
        type=int,
        help="spread a backlog over batches of about this size",
    )
    watch_cmd.add_argument(
        "--state-partitions",
        type=int,
        help="fixed at the first start; default: one per core",
    )

    query_help = "\n".join(
        f"{name}: {query.__doc__.splitlines()[0]}"
        for name, query in get_named_queries().items()
    )
    query_cmd = add_command(
        "query",
        _query,
        "run a named query",
        epilog=query_help,
        formatter_class=argparse.RawTextHelpFormatter,
    )
    query_cmd.add_argument(
        "name",
        choices=get_named_queries(),
        metavar="name",
        help="one of the queries below",
    )
    query_cmd.add_argument(
        "--data", required=True, help="folder of the input and configuration tables"
    )
    query_cmd.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the query",
    )
    query_cmd.add_argument(
        "--save", help="write the whole result to this new Parquet folder"
    )
    query_cmd.add_argument(
        "--rows", type=int, default=50, help="how many rows to show when not saving"
    )

    import_cmd = add_command(
        "import-config",
        _import_config,
        "put YAML documents in force as the whole configuration",
    )
    import_cmd.add_argument("--yaml", required=True, help="folder of the YAML files")
    import_cmd.add_argument(
        "--config", required=True, help="folder of the configuration, new or in use"
    )

    export_cmd = add_command(
        "export-config",
        _export_config,
        "write the configuration in force as YAML documents",
    )
    export_cmd.add_argument(
        "--config", required=True, help="folder of the configuration"
    )
    export_cmd.add_argument(
        "--yaml", required=True, help="new folder for the YAML files"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    try:
        args.action(build_session(), args)
    except LevybookError as error:
        print(f"levybook: {error}", file=sys.stderr)
        return 1
    return 0
