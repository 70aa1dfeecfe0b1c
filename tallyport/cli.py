"""Command-line interface with one subcommand per job, plus one that runs any query."""

import argparse
import inspect
import json
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallyport.jobs import (
    backfill,
    corrections,
    cycle,
    filings,
    ingest,
    intake,
    masters,
    publishing,
    refresh,
    staging,
)
from tallyport.jobs.cycle import Workspace
from tallyport.profiles import BASIC_PROFILES, country_codes, get_profiles
from tallyport.queries.audit import publish_basic_reports, publish_scorecards
from tallyport.queries.catalog import QUERIES
from tallyport.schemas import InputError
from tallyport.session import build_session
from tallyport.sources.database import DatabaseTable
from tallyport.sources.folders import (
    read_page_folder,
    stream_workbook_folder,
    read_workbook_folder,
)
from tallyport.sources.tables import Tables
from tallyport.storage.store import Store
from tallyport.streaming.intake import start_declaration_intake
from tallyport.streaming.invoices import start_invoice_balance, start_invoice_validation
from tallyport.streaming.landing import LandingZone
from tallyport.streaming.receipts import (
    start_daily_receipts,
    start_first_receipts,
    start_shipment_invoicing,
)

Command = Callable[[SparkSession, Namespace], DataFrame | None]

_MAX_DISPLAY_ROWS = 100

# Streaming jobs that read only from the landing zone, each with its source tables.
_STREAMS = {
    "invoice-balance": (start_invoice_balance, ("declarations", "invoices")),
    "first-receipts": (start_first_receipts, ("shipments_a", "shipments_b")),
    "daily-receipts": (start_daily_receipts, ("shipments_b",)),
    "shipment-invoicing": (start_shipment_invoicing, ("shipments_b", "invoices")),
}
_LOADERS = {
    "cells": intake.load_cells,
    "exports": intake.load_exports,
    "rates": intake.load_rates,
}


def year_and_month(text: str) -> date:
    """Parse a month such as ``2021-07`` into the date of its first day."""
    return date.fromisoformat(f"{text}-01")


def column_and_header(text: str) -> tuple[str, str]:
    """Split a mapping such as ``delivery_id=Delivery number`` into (column, header)."""
    column, header = text.split("=", 1)
    return column, header


_ARGUMENTS = {
    "--data": {"required": True, "help": "folder of input tables"},
    "--out": {"required": True, "help": "folder that the job keeps its output in"},
    "--files": {"required": True, "help": "folder of the files to read"},
    "--landing": {
        "required": True,
        "help": "folder with a subfolder of Parquet files per table",
    },
    "--countries": {
        "nargs": "+",
        "choices": country_codes(),
        "default": country_codes(),
    },
    "--only": {
        "nargs": "+",
        "choices": country_codes(BASIC_PROFILES),
        "help": "these countries",
    },
    "--run-id": {
        "help": "name of the run to resume; by default a fingerprint of the inputs"
    },
    "--month": {"required": True, "type": year_and_month, "metavar": "YYYY-MM"},
    "--period": {
        "type": year_and_month,
        "metavar": "YYYY-MM",
        "help": "by default the latest",
    },
    "--months": {"nargs": "+", "type": year_and_month, "metavar": "YYYY-MM"},
    "--source-file": {
        "required": True,
        "help": "the export that was added to the declarations",
    },
    "--url": {"required": True, "help": "JDBC address of the seller's database"},
    "--table": {"required": True, "help": "name of the invoice table there"},
    "--properties": {
        "type": Path,
        "help": "JSON file of connection properties and credentials",
    },
    "--columns": {
        "nargs": "+",
        "type": column_and_header,
        "default": [],
        "metavar": "COLUMN=NAME_THERE",
    },
    "--split-column": {
        "default": "row_id",
        "help": "integer column to divide the reading by",
    },
    "--connections": {
        "type": int,
        "default": 16,
        "help": "with 1, no split column is needed",
    },
    "--every": {
        "help": "batch interval, such as '5 minutes'; by default stop once caught up"
    },
    "--files-per-batch": {"type": int, "default": 1000},
    "--save": {"help": "new folder to write the whole result to, as Parquet"},
    "--superseded": {
        "action": "store_true",
        "help": "list the folders no longer in use instead",
    },
    "--sheet": {"default": 1, "help": "name of the sheet; by default the first"},
    "--headers": {
        "nargs": "+",
        "type": column_and_header,
        "default": [],
        "metavar": "COLUMN=HEADER",
    },
    "input_table": {"choices": list(ingest.SHEET_TABLES)},
    "content": {"choices": list(_LOADERS)},
    "stream": {"choices": list(_STREAMS)},
    "query": {"choices": list(QUERIES), "metavar": "QUERY"},
}
_DATABASE_ARGUMENTS = (
    "--url",
    "--table",
    "--properties",
    "--columns",
    "--split-column",
    "--connections",
)

_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def _register_command(name: str, *arguments: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = handler, arguments
        return handler

    return register


@_register_command("cycle", "--data", "--out", "--countries", "--period", "--run-id")
def _run_cycle(spark: SparkSession, args: Namespace) -> DataFrame:
    """Stage, audit and publish, resuming an interrupted run."""
    workspace = Workspace(spark, args.out)
    profiles = get_profiles(args.countries)
    cycle.run_cycle(
        Tables(spark, args.data), workspace, profiles, args.period, args.run_id
    )
    return cycle.summarize_cycle(workspace, profiles).orderBy("country")


@_register_command("stage", "--data", "--out", "--period")
def _run_staging(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the staged tables."""
    staging_store = Workspace(spark, args.out).staged
    staging.stage_inputs(Tables(spark, args.data), staging_store, args.period)
    return staging.summarize_staged_tables(staging_store).orderBy(
        "staged_table", "country"
    )


@_register_command("audit", "--data", "--out", "--countries")
def _run_audit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Audit countries from the staged tables and publish the reports."""
    workspace = Workspace(spark, args.out)
    profiles = get_profiles(args.countries)
    audit = staging.StagedAudit(workspace.staged, Tables(spark, args.data), profiles)
    publishing.store_audit(audit, workspace.audited)
    return _publish_reports(spark, args)


@_register_command("publish", "--out", "--countries")
def _publish_reports(spark: SparkSession, args: Namespace) -> DataFrame:
    """Republish the reports for audited countries."""
    workspace = Workspace(spark, args.out)
    publishing.publish(
        workspace.audited, workspace.published, get_profiles(args.countries)
    )
    return (
        workspace.published.read("digests", args.countries)
        .drop("html_rows")
        .orderBy("country")
    )


@_register_command("scorecards", "--data", "--out", "--countries")
def _publish_scorecards(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the scorecards and notices, leaving the reports unchanged."""
    scores = publish_scorecards(spark, args.data, args.out, args.countries)
    return scores.orderBy("country", "check_no")


@_register_command("corrections", "--data", "--out")
def _track_corrections(spark: SparkSession, args: Namespace) -> DataFrame:
    """Re-audit the period with the corrected filings and track the status of its findings."""
    findings = corrections.track_corrections(
        Tables(spark, args.data), Store(spark, args.out)
    )
    return findings.groupBy("country", "status").count().orderBy("country", "status")


@_register_command("basic", "--data", "--out", "--month", "--only")
def _run_basic_audit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the basic audit of one month's invoices."""
    countries = args.only or country_codes(BASIC_PROFILES)
    report = publish_basic_reports(
        spark, args.data, args.out, f"{args.month:%Y%m}", countries
    )
    return report.groupBy("country").count().orderBy("country")


@_register_command("backfill", "--data", "--out", "--months")
def _backfill_scorecards(spark: SparkSession, args: Namespace) -> None:
    """Backfill the scorecards for past months."""
    backfill.backfill_scorecards(
        Tables(spark, args.data), Store(spark, args.out), args.months
    )


@_register_command("refresh", "--data", "--out", "--source-file")
def _refresh(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Update the stored line report for one export file."""
    store = Store(spark, args.out)
    previous_report = store.read("lines") if "lines" in store else None
    refresh.apply_export(Tables(spark, args.data), store, args.source_file)
    if previous_report is None:
        return None
    return (
        refresh.diff_report_entries(previous_report, store.read("lines"))
        .groupBy("outcome")
        .count()
    )


@_register_command("snapshot", *_DATABASE_ARGUMENTS, "--data")
def _snapshot_invoices(spark: SparkSession, args: Namespace) -> None:
    """Snapshot the seller's invoice table over JDBC."""
    properties = json.loads(args.properties.read_text()) if args.properties else {}
    source = DatabaseTable(
        args.url,
        args.table,
        properties,
        args.split_column,
        args.connections,
        dict(args.columns),
    )
    intake.snapshot_invoices(source, Store(spark, args.data))


@_register_command("ingest-invoices", "--files", "--columns", "--data")
def _ingest_invoices(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the invoices with a Parquet copy of the seller's table, mapping column names."""
    raw_invoices = spark.read.parquet(args.files)
    intake.import_invoices(raw_invoices, dict(args.columns), Store(spark, args.data))


@_register_command("ingest-exports", "--files", "--data")
def _ingest_exports(spark: SparkSession, args: Namespace) -> None:
    """Append new export workbooks to the declarations."""
    ingest.ingest_exports(
        read_workbook_folder(spark, args.files), Store(spark, args.data)
    )


@_register_command("ingest-rates", "--files", "--data")
def _ingest_rates(spark: SparkSession, args: Namespace) -> None:
    """Overwrite both tariff tables with the rates read from workbooks."""
    ingest.ingest_rates(
        read_workbook_folder(spark, args.files), Store(spark, args.data)
    )


@_register_command("ingest-pages", "--files", "--data")
def _ingest_pages(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the classification pages with those read from per-country folders."""
    ingest.ingest_pages(read_page_folder(spark, args.files), Store(spark, args.data))


@_register_command(
    "ingest-sheets", "input_table", "--files", "--data", "--sheet", "--headers"
)
def _ingest_sheets(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the origin map or a logistics feed with a sheet that has a header row."""
    files = read_workbook_folder(spark, args.files)
    store = Store(spark, args.data)
    ingest.ingest_sheets(args.input_table, files, store, dict(args.headers), args.sheet)


@_register_command("load", "content", "--files", "--out")
def _load_workbooks(spark: SparkSession, args: Namespace) -> None:
    """Load a folder of workbooks into tables."""
    _LOADERS[args.content](
        read_workbook_folder(spark, args.files), Store(spark, args.out)
    )


@_register_command("merge-exports", "--files", "--out")
def _merge_exports(spark: SparkSession, args: Namespace) -> None:
    """Merge export workbooks into the stored declared lines."""
    filings.merge_workbooks(
        read_workbook_folder(spark, args.files), Store(spark, args.out)
    )


@_register_command("merge-rates", "--data", "--files", "--out")
def _merge_rates(spark: SparkSession, args: Namespace) -> None:
    """Merge workbooks of revised rates into the tariff table."""
    current_rates = masters.get_manual_rates(Tables(spark, args.data)["tariffs"])
    revised_rates = masters.read_revised_rates(read_workbook_folder(spark, args.files))
    masters.merge_rates(
        current_rates.unionByName(revised_rates), Store(spark, args.out)
    )


@_register_command("merge-classification", "--data", "--out")
def _merge_classification(spark: SparkSession, args: Namespace) -> None:
    """Merge classification pages into the master table."""
    pages = Tables(spark, args.data)["classification_pages"]
    masters.merge_classification(pages, Store(spark, args.out))


@_register_command("stream", "stream", "--landing", "--out", "--every")
def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that updates a table from the landing zone."""
    start_query, source_tables = _STREAMS[args.stream]
    streams = map(LandingZone(spark, args.landing).stream, source_tables)
    start_query(*streams, Store(spark, args.out), args.every).awaitTermination()


@_register_command("stream-faults", "--landing", "--data", "--out", "--every")
def _stream_faults(spark: SparkSession, args: Namespace) -> None:
    """Validate invoice lines as they arrive."""
    invoices = LandingZone(spark, args.landing).stream("invoices")
    tariffs = Tables(spark, args.data)["tariffs"]
    start_invoice_validation(
        invoices, tariffs, Store(spark, args.out), args.every
    ).awaitTermination()


@_register_command("stream-exports", "--files", "--out", "--every", "--files-per-batch")
def _stream_exports(spark: SparkSession, args: Namespace) -> None:
    """Load export workbooks as they arrive."""
    files = stream_workbook_folder(spark, args.files, args.files_per_batch)
    start_declaration_intake(
        files, Store(spark, args.out), args.every
    ).awaitTermination()


@_register_command("locate", "--out", "--superseded")
def _print_table_locations(spark: SparkSession, args: Namespace) -> None:
    """Print the location of the current version of each stored table."""
    store = Store(spark, args.out)
    current = (
        f"{name}\t{path}"
        for name in sorted(store.tables)
        for path in store.locations(name)
    )
    for line in store.superseded() if args.superseded else current:
        print(line)


@_register_command("query", "query", "--data", "--save")
def _run_query(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Run a query; 'query --help' lists them."""
    result = QUERIES[args.query](spark, args.data)
    if args.save is None:
        return result
    result.write.parquet(args.save)
    return None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tallyport", description="Audit customs import declarations."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    summaries = (
        f"{name:30}{inspect.getdoc(q).splitlines()[0]}" for name, q in QUERIES.items()
    )
    subparsers.choices["query"].epilog = "\n".join(summaries)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code: 2 if an input is missing or invalid."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallyport").setLevel(logging.INFO)
    try:
        summary = args.run(SparkSession.getActiveSession() or build_session(), args)
    except (InputError, AnalysisException) as error:
        if (
            isinstance(error, AnalysisException)
            and error.getCondition() != "PATH_NOT_FOUND"
        ):
            raise
        print(error, file=sys.stderr)
        return 2
    if summary is not None:
        summary.show(_MAX_DISPLAY_ROWS, truncate=False)
    return 0
