"""Load fund position files, reconcile their prices and rank the funds.

Every option can also be set in a TOML file passed with --config, using underscores instead of dashes;
its [spark] table holds Spark settings. The exit status is 0 on success, 1 if the job failed and
2 if its settings were invalid, in which case nothing was written.
"""

import argparse
import inspect
import logging
import tomllib
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DataType, StructField

from fundtally.datasets import Datasets
from fundtally.errors import FundtallyError, InvalidSettingsError
from fundtally.functions.dates import month_start
from fundtally.jobs.corrections import append_from_folder, merge_from_folder
from fundtally.jobs.holding_summaries import update_summaries
from fundtally.jobs.late_prices import refresh_reconciliation, write_reconciliation
from fundtally.jobs.month_end import close_month
from fundtally.jobs.onboarding import backfill
from fundtally.jobs.reference_load import load_reference_data
from fundtally.jobs.reports import run_reports
from fundtally.jobs.sql_reports import define_view, run_statement
from fundtally.jobs.withdrawal import withdraw_files
from fundtally.operators.sketches import estimate_distinct_to_date
from fundtally.plans.catalogue import QUERIES, accepts_destination
from fundtally.session import job_session
from fundtally.settings import IngestSettings, ReportSettings, require
from fundtally.sources.csv_reports import save_result
from fundtally.sources.feed_rules import resolve_rules
from fundtally.sources.partitions import collect_distinct_months
from fundtally.sources.quarantine import Quarantine
from fundtally.sources.scratch import new_scratch_path, private_scratch
from fundtally.sources.stores import (
    Store,
    check_destinations,
    open_folder_store,
    open_store,
)
from fundtally.streaming.archive import archive_files
from fundtally.streaming.ingestion import ingest

log = logging.getLogger(__name__)

JOB_FAILED, SETTINGS_REFUSED = 1, 2

_PREVIEW_ROWS = 40

_OPTIONS = {
    "store": {"help": "folder of Parquet tables, or JDBC URL"},
    "source": {"help": "where the input lies"},
    "checkpoint": {"help": "folder that remembers which files are done"},
    "progress": {
        "help": "folder that remembers which file names this command has taken; default: read all files"
    },
    "rules": {
        "help": "CSV file or Parquet table of fund_name and date_format; default: the store's, or standard"
    },
    "quarantine": {"help": "folder for the input that is set aside"},
    "strict": {
        "help": "fail on bad input instead of setting it aside",
        "action": argparse.BooleanOptionalAction,
    },
    "max_files_per_batch": {
        "help": "take at most this many files at a time",
        "type": int,
    },
    "reconciliation_report": {
        "help": "folder that the price reconciliation report replaces"
    },
    "top_fund_report": {"help": "folder that the top performing fund report replaces"},
    "name": {"help": "name of the query, view or column"},
    "statement": {"help": "a Spark SQL query over the store's tables and views"},
    "files": {"help": "text file with one file name on each line"},
    "type": {"help": "Spark SQL type of the column; default: string"},
    "after": {"help": "the column that it follows"},
    "destination": {"help": "where the job or query keeps what it stores"},
    "since": {
        "help": "redo only the months from this yyyy-mm-dd date on; default: all"
    },
    "output": {
        "help": "folder for the whole result, as CSV unless it ends in .parquet; default: show a preview"
    },
}


@dataclass(frozen=True)
class _Command:
    run: Callable[[SparkSession, Namespace], DataFrame | None]
    required: tuple[str, ...]
    optional: tuple[str, ...] = ()


def _build_ingest_settings(
    store: Store, options: Namespace, checkpoint: str | None
) -> IngestSettings:
    """Build and validate the ingest settings. Without a checkpoint, every file in the drop folder is read."""
    checkpoint = checkpoint or new_scratch_path(store.spark, "progress")
    strict = bool(options.strict)
    max_files = options.max_files_per_batch
    settings = IngestSettings(
        options.source, checkpoint, options.quarantine, strict, max_files
    )
    check_destinations(
        store, settings.checkpoint, settings.quarantine_folder, keep=(settings.source,)
    )
    return settings


def _build_report_settings(options: Namespace) -> ReportSettings:
    return ReportSettings(
        options.store, options.reconciliation_report, options.top_fund_report
    )


def _parse_since_date(options: Namespace) -> date | None:
    try:
        return date.fromisoformat(options.since) if options.since else None
    except ValueError as error:
        raise InvalidSettingsError(f"since: {error}") from error


def _run_load_reference(spark: SparkSession, options: Namespace) -> DataFrame:
    """Validate prices and instrument data from the store at --source and load them into --store."""
    return load_reference_data(
        open_store(spark, options.source),
        open_store(spark, options.store),
        options.quarantine,
    )


def _run_ingest(spark: SparkSession, options: Namespace) -> None:
    """Load new files from the drop folder at --source into the positions table."""
    store = open_store(spark, options.store)
    ingest(
        store.position_table(),
        resolve_rules(store, options.rules),
        _build_ingest_settings(store, options, options.checkpoint),
    )


def _run_report(spark: SparkSession, options: Namespace) -> DataFrame:
    """Publish the price reconciliation and top performing fund reports."""
    return run_reports(spark, _build_report_settings(options))


def _run_close(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run the month-end close: ingest new files, then publish the reports."""
    store = open_store(spark, options.store)
    rules = resolve_rules(store, options.rules)
    return close_month(
        store.position_table(),
        rules,
        _build_ingest_settings(store, options, options.checkpoint),
        _build_report_settings(options),
    )


def _run_append(spark: SparkSession, options: Namespace) -> DataFrame:
    """Append new holdings, including bonds, from the files at --source."""
    store = open_store(spark, options.store)
    rules = resolve_rules(store, options.rules)
    return append_from_folder(
        store.position_table(),
        rules,
        _build_ingest_settings(store, options, options.progress),
    )


def _run_merge(spark: SparkSession, options: Namespace) -> None:
    """Upsert the corrected files at --source, keeping the latest delivery of each holding."""
    store = open_folder_store(spark, options.store)
    rules = resolve_rules(store, options.rules)
    merge_from_folder(
        store.position_table(),
        rules,
        _build_ingest_settings(store, options, options.progress),
    )


def _run_withdraw(spark: SparkSession, options: Namespace) -> DataFrame:
    """Roll back the files listed in --files from the positions table, and load the rows they had blocked."""
    store = open_folder_store(spark, options.store)
    files = spark.read.text(options.files).toDF("file_name")
    quarantine = Quarantine(
        spark,
        _build_ingest_settings(store, options, options.checkpoint).quarantine_folder,
    )
    return withdraw_files(store.position_table(), files, quarantine)


def _run_onboard(spark: SparkSession, options: Namespace) -> DataFrame:
    """Infer a date format for each fund that lacks one, and backfill quarantined files that are now valid."""
    store = open_store(spark, options.store)
    return backfill(
        store,
        resolve_rules(store, options.rules),
        _build_ingest_settings(store, options, options.checkpoint),
    )


def _run_reconcile(spark: SparkSession, options: Namespace) -> DataFrame | None:
    """Write the reconciliation table, or refresh it for quotes dated on or after --since."""
    datasets = Datasets(spark, options.store)
    since = _parse_since_date(options)
    check_destinations(datasets.store, options.destination)
    if since is None:
        return write_reconciliation(
            datasets.positions, datasets.quotes, options.destination
        )
    late_quotes = datasets.quotes.filter(col("price_date") >= since)
    return refresh_reconciliation(
        datasets.positions, datasets.quotes, late_quotes, options.destination
    )


def _run_summarise(spark: SparkSession, options: Namespace) -> DataFrame:
    """Update the stored monthly sketches and estimate the distinct holdings to date."""
    datasets = Datasets(spark, options.store)
    since = _parse_since_date(options)
    check_destinations(datasets.store, options.destination)
    months = (
        collect_distinct_months(
            datasets.positions.filter(month_start() >= since.replace(day=1))
        )
        if since
        else None
    )
    return estimate_distinct_to_date(
        update_summaries(datasets.positions, options.destination, months)
    )


def _run_archive(spark: SparkSession, options: Namespace) -> None:
    """Copy the new files at --source, and the rules, into the store for the feed checks."""
    store = open_folder_store(spark, options.store)
    archive_files(
        store,
        resolve_rules(store, options.rules),
        options.source,
        options.max_files_per_batch,
    )


def _run_add_column(spark: SparkSession, options: Namespace) -> None:
    """Add a column to the positions table. Subsequent ingestion runs populate it."""
    column = StructField(options.name, DataType.fromDDL(options.type or "string"))
    open_folder_store(spark, options.store).position_table().add_column(
        column, options.after
    )


def _run_define_view(spark: SparkSession, options: Namespace) -> None:
    """Save --statement in the store as a view that the `sql` command can query."""
    define_view(
        open_folder_store(spark, options.store), options.name, options.statement
    )


def _run_sql(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run --statement over the store's tables and views, such as instrument_pricing."""
    return run_statement(spark, options.store, options.statement)


def _run_query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run one of the queries shown by `list`."""
    if options.name not in QUERIES:
        raise InvalidSettingsError(f"there is no query named {options.name}")
    if options.destination and not accepts_destination(options.name):
        raise InvalidSettingsError(
            f"{options.name} stores nothing, so it takes no destination"
        )
    destination_args = (options.destination,) if options.destination else ()
    return QUERIES[options.name](spark, options.store, *destination_args)


_LOAD = ("source", "checkpoint")
_LOAD_CHOICES = ("rules", "quarantine", "strict", "max_files_per_batch")
_REPORT_OPTIONS = ("reconciliation_report", "top_fund_report")
_PATH_OPTIONS = (
    *_LOAD,
    *_REPORT_OPTIONS,
    "progress",
    "rules",
    "quarantine",
    "destination",
    "files",
)

_COMMANDS = {
    "load-reference": _Command(
        _run_load_reference, ("store", "source", "quarantine"), ("output",)
    ),
    "ingest": _Command(_run_ingest, ("store", *_LOAD), _LOAD_CHOICES),
    "report": _Command(_run_report, ("store", *_REPORT_OPTIONS), ("output",)),
    "close": _Command(
        _run_close, ("store", *_LOAD, *_REPORT_OPTIONS), (*_LOAD_CHOICES, "output")
    ),
    "append": _Command(
        _run_append,
        ("store", "source", "quarantine"),
        ("progress", "rules", "strict", "output"),
    ),
    "merge": _Command(
        _run_merge, ("store", "source", "quarantine"), ("progress", "rules")
    ),
    "withdraw": _Command(
        _run_withdraw, ("store", *_LOAD, "files"), ("quarantine", "output")
    ),
    "onboard": _Command(_run_onboard, ("store", *_LOAD), (*_LOAD_CHOICES, "output")),
    "reconcile": _Command(
        _run_reconcile, ("store", "destination"), ("since", "output")
    ),
    "summarise": _Command(
        _run_summarise, ("store", "destination"), ("since", "output")
    ),
    "archive": _Command(
        _run_archive, ("store", "source"), ("rules", "max_files_per_batch")
    ),
    "add-column": _Command(_run_add_column, ("store", "name", "after"), ("type",)),
    "define-view": _Command(_run_define_view, ("store", "name", "statement")),
    "sql": _Command(_run_sql, ("store", "statement"), ("output",)),
    "query": _Command(_run_query, ("store", "name"), ("destination", "output")),
}


def _get_docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fundtally", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, command in _COMMANDS.items():
        options = subparsers.add_parser(
            name,
            help=_get_docstring_summary(command.run),
            description=_get_docstring_summary(command.run),
        )
        options.add_argument(
            "-c",
            "--config",
            help="TOML file with settings; options given here take precedence",
        )
        for option in (*command.required, *command.optional):
            options.add_argument(f"--{option.replace('_', '-')}", **_OPTIONS[option])
    subparsers.add_parser("list", help="Name and describe the queries.")
    return parser


def _read_config(path: str | None) -> dict:
    if path is None:
        return {}
    try:
        with open(path, "rb") as file:
            config = tomllib.load(file)
    except (OSError, tomllib.TOMLDecodeError) as error:
        raise InvalidSettingsError(f"cannot read {path}: {error}") from error
    expected_types = dict.fromkeys(_OPTIONS, str) | {
        "strict": bool,
        "max_files_per_batch": int,
        "spark": dict,
    }
    invalid_keys = [
        name
        for name, value in config.items()
        if type(value) is not expected_types.get(name)
    ]
    if invalid_keys:
        raise InvalidSettingsError(
            f"{path} has settings that are unknown or of the wrong type: {', '.join(invalid_keys)}"
        )
    if any(
        isinstance(value, dict | list) for value in config.get("spark", {}).values()
    ):
        raise InvalidSettingsError(
            f"{path}: each setting under [spark] needs its name in quotes and a single value"
        )
    return config


def _run(args: Namespace) -> None:
    command = _COMMANDS[args.command]
    config = _read_config(args.config)
    cli_overrides = {
        name: value for name, value in vars(args).items() if value is not None
    }
    options = dict.fromkeys(_OPTIONS) | config | cli_overrides
    require(**{name: options[name] for name in command.required})
    with job_session(
        f"fundtally {args.command}", config.get("spark", {})
    ) as spark, private_scratch(spark):
        if options["output"]:
            protected_paths = tuple(
                options[name] for name in _PATH_OPTIONS if options[name]
            )
            check_destinations(
                open_store(spark, options["store"]),
                options["output"],
                keep=protected_paths,
            )
        result = command.run(spark, Namespace(**options))
        if result is not None and options["output"]:
            save_result(result, options["output"])
        elif result is not None:
            result.show(_PREVIEW_ROWS, truncate=False)
            log.info("this is a preview; --output stores the whole result")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _parser().parse_args(argv)
    if args.command == "list":
        print(
            "\n".join(
                f"{name:40}{_get_docstring_summary(query)}"
                for name, query in QUERIES.items()
            )
        )
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("fundtally").setLevel(logging.INFO)
    try:
        _run(args)
    except FundtallyError as error:
        log.error("%s", error)
        return (
            SETTINGS_REFUSED if isinstance(error, InvalidSettingsError) else JOB_FAILED
        )
    except Exception:
        log.exception("%s failed", args.command)
        return JOB_FAILED
    return 0
