"""Jobs that stage raw exports, invoices and classification pages as audit input tables."""

import logging
from collections.abc import Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyport.functions.sql import Sql, case_when, literal
from tallyport.operators.frames import with_columns, project, union_by_name, summarize
from tallyport.plans import declarations, invoices
from tallyport.plans.lookups import map_origin
from tallyport.plans.monthly import MonthlyAudit
from tallyport.plans.period import Period
from tallyport.profiles import PROFILES, Profiles, country_codes, in_countries
from tallyport.session import use_report_settings
from tallyport.sources.tables import Tables
from tallyport.storage.scratch import materialize
from tallyport.storage.store import Store

log = logging.getLogger(__name__)

STAGING_INPUTS = ("declarations", "invoices", "origin_map", "classification_pages")
STAGED_TABLES = (
    "declarations_all",
    "declarations_period",
    "invoices_all",
    "invoices_period",
)

_EXPORT_ROWS_PER_FINDINGS_FILE = 1_000_000

# Declared lines are partitioned by country and in-period flag; undated lines get one partition.
_OTHER_COUNTRIES = "other"
_UNDATED = "undated"
_IN_PERIOD = "-period"

_QUARANTINE_COLUMNS = ("row_id", "source_file", "country", "entry_no")


def stage_inputs(
    tables: Tables, store: Store, month: date | None = None, run_id: str | None = None
) -> Period:
    """Atomically replace the four staged tables and the quarantine table of undated lines.

    The exports are filled and written once. Both declaration tables share those partitions.
    """
    tables.require(*STAGING_INPUTS)
    raw_audit = MonthlyAudit(tables, month=month)
    countries = [*country_codes(), _OTHER_COUNTRIES]
    period_partitions = _get_period_partitions(countries)
    columns = [*declarations.STAGED_COLUMNS, "in_period"]
    with use_report_settings(store.spark), store.revise() as revision:
        revision.replace_parts(
            "invoices_all", raw_audit.invoiced, "country", country_codes()
        )
        revision.replace_parts(
            "export_rows",
            _prepare_export_rows(raw_audit),
            _partition_expr(),
            [*countries, *period_partitions, _UNDATED],
        )
        revision.share_parts(
            "declarations_all", "export_rows", countries + period_partitions, columns
        )
        revision.share_parts(
            "declarations_period", "export_rows", period_partitions, columns
        )

        master_codes = materialize(raw_audit.master_codes)
        declared = revision.written("export_rows", period_partitions)
        invoiced = invoices.add_master_hts(
            raw_audit.invoiced_for(declared), master_codes
        )
        revision.replace_parts("invoices_period", invoiced, "country", country_codes())
        undated_lines = revision.written("export_rows", [_UNDATED])
        undated_lines = project(
            undated_lines, *_QUARANTINE_COLUMNS, entry_date="faulty_date"
        ).distinct()
        revision.replace(
            "rejected_declarations", declarations.get_undated_lines(undated_lines)
        )
        revision.notes.update(period=str(raw_audit.period), run_id=run_id)
    log.info("staged the period %s", raw_audit.period)
    return raw_audit.period


def _prepare_export_rows(raw_audit: MonthlyAudit) -> DataFrame:
    """Build the staged lines, including undated ones with their raw date in ``faulty_date``."""
    filled_lines = with_columns(
        raw_audit.filled(*declarations.STAGED_COLUMNS), faulty_date="entry_date"
    )
    return with_columns(
        map_origin(
            declarations.clean_values(filled_lines), raw_audit.tables["origin_map"]
        ),
        in_period=raw_audit.period.covers("entry_date"),
        faulty_date="if(entry_date IS NULL, faulty_date, NULL)",
    )


def _partition_expr() -> Sql:
    country_expr = f"if({in_countries()}, country, {literal(_OTHER_COUNTRIES)})"
    return case_when(
        ("entry_date IS NULL", literal(_UNDATED)),
        ("in_period", f"concat({country_expr}, {literal(_IN_PERIOD)})"),
        otherwise=country_expr,
    )


def _get_period_partitions(countries: Sequence[str]) -> list[str]:
    return [country + _IN_PERIOD for country in countries]


def summarize_staged_tables(store: Store) -> DataFrame:
    """Return the row count, invoice count and total amount per staged table and country."""
    columns = ("country", "invoice_no", "line_amount")
    staged_dfs = (
        project(store.read(name), *columns, staged_table=literal(name))
        for name in STAGED_TABLES
    )
    return summarize(
        union_by_name(*staged_dfs),
        ["staged_table", "country"],
        row_count="count(*)",
        invoice_count="count(DISTINCT invoice_no)",
        line_amount="sum(line_amount)",
    )


def stage_declarations(tables: Tables, store: Store) -> DataFrame:
    """Quarantine undated lines in ``store`` and return the staged declared lines."""
    tables.require("declarations", "origin_map")
    raw_audit = MonthlyAudit(tables)
    with store.revise() as revision:
        # Filling three columns again is cheaper than checkpointing all columns.
        undated_lines = declarations.get_undated_lines(
            raw_audit.filled(*_QUARANTINE_COLUMNS, "entry_date")
        )
        revision.replace("rejected_declarations", undated_lines)
        filled_lines = raw_audit.filled(*declarations.STAGED_COLUMNS)
        return declarations.stage_declarations(
            filled_lines, tables["origin_map"], raw_audit.period
        )


def validate_declarations(tables: Tables, store: Store) -> DataFrame:
    """Store the invalid export cells, partitioned by source file, for each broker to correct."""
    findings = declarations.find_invalid_cells(
        tables["declarations"], tables["origin_map"]
    )
    row_bucket = F.expr(f"row_id DIV {_EXPORT_ROWS_PER_FINDINGS_FILE}")
    num_partitions = int(tables.spark.conf.get("spark.sql.shuffle.partitions"))
    with store.revise() as revision:
        revision.replace(
            "findings",
            findings.repartition(num_partitions, "source_file", row_bucket),
            by="source_file",
        )
    return store.read("findings")


class StagedAudit(MonthlyAudit):
    """A monthly audit that reads the staged tables instead of their raw sources."""

    def __init__(
        self, staging_store: Store, tables: Tables, profiles: Profiles = PROFILES
    ):
        super().__init__(tables, profiles)
        partitions = [
            *country_codes(profiles),
            *_get_period_partitions(country_codes(profiles)),
        ]
        self._staged = {
            name: staging_store.read(name, partitions) for name in STAGED_TABLES
        }
        self._period = Period.parse(staging_store.notes["period"])

    def declared(self, *columns: str) -> DataFrame:
        """Return the audited countries' ``columns`` and entry dates, one row per mapped origin."""
        return project(
            self._staged["declarations_all"], *dict.fromkeys((*columns, "entry_date"))
        )

    @cached_property
    def period(self) -> Period:
        """The period that was staged."""
        return self._period

    @cached_property
    def invoiced(self) -> DataFrame:
        """The staged invoice lines for all dates."""
        return self._staged["invoices_all"]

    def sides(self, *columns: str) -> list[DataFrame]:
        """Return the audited countries' staged declarations and invoices for the period."""
        return [self._staged["declarations_period"], self._staged["invoices_period"]]
