"""Monthly audit pipeline over a directory of raw input tables."""

from collections.abc import Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame

from tallyport.plans import declarations, invoices, shipments
from tallyport.plans.line_report import filter_broker_lines, build_line_report
from tallyport.plans.lookups import map_origin, master_codes
from tallyport.plans.pairs import PAIRING_COLUMNS, align_lines
from tallyport.plans.period import Period, find_period
from tallyport.profiles import PROFILES, Profiles, in_countries
from tallyport.sources.classification import read_classification
from tallyport.sources.tables import Tables
from tallyport.storage.scratch import materialize, materialize_all


class MonthlyAudit:
    """Builds the audit of ``month`` (default: the latest) from raw tables without writing output.

    Each step is built lazily on first access and reused by downstream steps.
    """

    def __init__(
        self, tables: Tables, profiles: Profiles = PROFILES, month: date | None = None
    ):
        self.tables = tables
        self.profiles = profiles
        self._month = month

    def filled(self, *columns: str, first_row: int | None = None) -> DataFrame:
        """Return raw declaration ``columns`` from ``first_row`` on, with headers forward-filled."""
        return declarations.build_filled_lines(
            self.tables["declarations"], *columns, first_row=first_row
        )

    def declared(self, *columns: str) -> DataFrame:
        """Return cleaned ``columns`` and the entry date for all dated lines, in every country."""
        return declarations.clean_lines(self.filled(*columns, "entry_date"))

    def declared_in_period(self, *columns: str) -> DataFrame:
        """Return the rows of ``declared`` with an entry date in the audit period."""
        filled = self.filled(*columns, "entry_date", first_row=self.period.first_row)
        return declarations.clean_lines(filled).filter(self.period.covers("entry_date"))

    def invoiced_for(self, declared: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
        """Return the cleaned invoice lines whose invoice number appears in ``declared``."""
        raw_invoices = self.tables["invoices"].filter(in_countries(self.profiles))
        declared_invoices = invoices.filter_declared_invoices(
            raw_invoices, declared, scope
        )
        return invoices.clean_invoices(declared_invoices, self.profiles)

    @cached_property
    def period(self) -> Period:
        """The audit period."""
        return find_period(self.tables["declarations"], self._month)

    @cached_property
    def special_tariffs(self) -> DataFrame | None:
        """The special tariffs table, or None if no audited country has special codes."""
        has_special_codes = any(profile.special_codes for profile in self.profiles)
        return self.tables["special_tariffs"] if has_special_codes else None

    @cached_property
    def master_codes(self) -> DataFrame:
        """The master codes of the audited countries' products."""
        pages = self.tables["classification_pages"].filter(in_countries(self.profiles))
        return master_codes(read_classification(pages))

    @cached_property
    def invoiced(self) -> DataFrame:
        """Cleaned invoice lines for the audited countries, across all dates."""
        return invoices.clean_invoices(self.tables["invoices"], self.profiles)

    @cached_property
    def invoiced_in_period(self) -> DataFrame:
        """Cleaned lines of the invoices declared in the period, one row per ``row_id``."""
        return self.invoiced_for(self.declared_in_period("invoice_no"))

    @cached_property
    def classified(self) -> DataFrame:
        """The rows of ``invoiced_in_period`` joined to their master codes."""
        return invoices.add_master_hts(self.invoiced_in_period, self.master_codes)

    def sides(self, *columns: str) -> list[DataFrame]:
        """Return the period's materialized declared and invoiced lines for the audited countries.

        If ``columns`` are given, both sides are pruned to those plus the columns pairing requires.
        """
        required = {
            *PAIRING_COLUMNS,
            "master_hts",
            *(columns or declarations.AUDITED_COLUMNS),
        }
        lines = self.declared_in_period(
            *(c for c in declarations.AUDITED_COLUMNS if c in required)
        )
        lines = map_origin(
            lines.drop(*{*lines.columns} - required), self.tables["origin_map"]
        )
        declared, master_lookup = materialize_all(lines, self.master_codes)
        invoiced = invoices.add_master_hts(self.invoiced_for(declared), master_lookup)
        invoiced = materialize(invoiced.drop(*{*invoiced.columns} - required))
        return [declared.filter(in_countries(self.profiles)), invoiced]

    def pairs(self, *columns: str) -> DataFrame:
        """Align the two ``sides`` one to one, keeping ``columns`` (default: all)."""
        return align_lines(*self.sides(*columns))

    def report_on(self, pairs: DataFrame) -> DataFrame:
        """Build the line report for ``pairs``."""
        return build_line_report(
            pairs, self.tables["tariffs"], self.special_tariffs, self.profiles
        )

    @cached_property
    def lines(self) -> DataFrame:
        """The full line report."""
        return self.report_on(self.pairs())

    @cached_property
    def broker_lines(self) -> DataFrame:
        """The line report that brokers receive."""
        return filter_broker_lines(self.lines)

    @cached_property
    def receipts(self) -> DataFrame:
        """Receipts from both logistics feeds, across all dates."""
        return shipments.union_feeds(
            self.tables["shipments_a"], self.tables["shipments_b"]
        )

    @cached_property
    def shipments(self) -> DataFrame:
        """The shipment report."""
        declared = self.declared("country", "invoice_no", "airway_bill")
        return shipments.build_shipment_report(
            self.receipts, self.invoiced, declared, self.period, self.profiles
        )
