"""Entry points for running the audits and publishing their reports.

A country's audit reads the raw tables, or the output of ``stage_inputs`` at the ``staged`` path.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyport.jobs import cycle, publishing
from tallyport.jobs.cycle import Workspace
from tallyport.jobs.staging import StagedAudit
from tallyport.plans import basic, scorecards
from tallyport.plans.line_report import select_country_columns
from tallyport.plans.monthly import MonthlyAudit
from tallyport.profiles import (
    ARGENTINA,
    BASIC_PROFILES,
    CHILE,
    COLOMBIA,
    MEXICO,
    PERU,
    PROFILES,
    CountryProfile,
    Profiles,
    country_codes,
    get_profiles,
)
from tallyport.queries.wiring import (
    DEFAULT_MONTH,
    open_audit,
    open_store,
    resolve_output_folder,
)
from tallyport.schemas import InputError
from tallyport.sources.tables import Tables
from tallyport.storage.store import Store


def _audit_and_publish(audit: MonthlyAudit, target: str | None) -> Workspace:
    workspace = Workspace(
        audit.tables.spark, resolve_output_folder(audit.tables.spark, target)
    )
    publishing.store_audit(audit, workspace.audited)
    publishing.publish(workspace.audited, workspace.published, audit.profiles)
    return workspace


def _reconcile(
    tables: Tables, target: str | None, staged: str | None, profile: CountryProfile
) -> DataFrame:
    if staged is None:
        audit = MonthlyAudit(tables, [profile])
    else:
        audit = StagedAudit(Store(tables.spark, staged), tables, [profile])
    workspace = _audit_and_publish(audit, target)
    return select_country_columns(
        workspace.audited.read("lines", [profile.code]), profile
    )


def _write_and_read_by_country(
    report: DataFrame, target: str | None, table_name: str
) -> DataFrame:
    store = open_store(report.sparkSession, target)
    with store.revise() as revision:
        revision.replace_parts(table_name, report, "country", country_codes())
    return store.read(table_name)


def _publish_basic(
    tables: Tables, target: str | None, month: str, profiles: Profiles
) -> Store:
    matched = basic.match_lines(
        tables["declarations"], tables["invoices"], month, profiles
    )
    report = basic.build_basic_report(
        matched, tables["origin_map"], tables["tariffs"], profiles
    )
    store = open_store(tables.spark, target)
    publishing.publish_basic(report, store, profiles)
    return store


def reconcile_ar(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    staged: str | None = None,
) -> DataFrame:
    """Audit and publish Argentina: dotted codes, two known code pairs and one rate override."""
    return _reconcile(Tables(spark, data_dir), target, staged, ARGENTINA)


def reconcile_cl(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    staged: str | None = None,
) -> DataFrame:
    """Audit and publish Chile: special rates, dominant origins and tolerances of 3%."""
    return _reconcile(Tables(spark, data_dir), target, staged, CHILE)


def reconcile_co(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    staged: str | None = None,
) -> DataFrame:
    """Audit and publish Colombia: taxes in local currency, and no VAT on low-priced computers."""
    return _reconcile(Tables(spark, data_dir), target, staged, COLOMBIA)


def reconcile_mx(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    staged: str | None = None,
) -> DataFrame:
    """Audit and publish Mexico: VAT and totals in local currency, and totals summed per invoice."""
    return _reconcile(Tables(spark, data_dir), target, staged, MEXICO)


def reconcile_pe(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    staged: str | None = None,
) -> DataFrame:
    """Audit and publish Peru: eight-digit codes, and no tolerance on duty and VAT."""
    return _reconcile(Tables(spark, data_dir), target, staged, PERU)


def reconcile_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full line report for all five countries in one pass, without publishing it."""
    return open_audit(spark, data_dir).lines


def broker_report(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the report lines with no seller-side errors, partitioned by country."""
    return _write_and_read_by_country(
        open_audit(spark, data_dir).broker_lines, target, "broker_lines"
    )


def scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the broker's equal, different and blank lines per country and check."""
    return scorecards.build_scorecard(open_audit(spark, data_dir).broker_lines)


def scorecard_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each country's broker notice, with the scorecard as HTML table rows."""
    audit = open_audit(spark, data_dir)
    return scorecards.digest(
        scorecards.build_scorecard(audit.broker_lines), audit.period
    )


def shipment_completeness(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write each received shipment's invoice and declaration status, partitioned by country."""
    return _write_and_read_by_country(
        open_audit(spark, data_dir).shipments, target, "shipments"
    )


def publish_reports(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the full and broker reports for all countries and return their row counts."""
    workspace = _audit_and_publish(open_audit(spark, data_dir), target)
    return publishing.count_published_rows(workspace.published, PROFILES)


def publish_scorecards(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    countries: Sequence[str] = tuple(country_codes()),
) -> DataFrame:
    """Publish each country's scorecard and notice alongside its broker reports."""
    audit = open_audit(spark, data_dir, get_profiles(countries))
    published_store = Workspace(spark, resolve_output_folder(spark, target)).published
    publishing.publish_scorecards(audit, published_store)
    return publishing.read_published_scorecards(published_store, audit.profiles)


def audit_cycle(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run or resume the full monthly cycle for all five countries and summarize its outputs."""
    workspace = Workspace(spark, resolve_output_folder(spark, target))
    cycle.run_cycle(Tables(spark, data_dir), workspace)
    return cycle.summarize_cycle(workspace)


def match_lines_basic(
    spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH
) -> DataFrame:
    """Join each invoice line in ``month`` to every declared line with the same join key."""
    tables = Tables(spark, data_dir)
    return basic.match_lines(tables["declarations"], tables["invoices"], month)


def reconcile_basic(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    month: str = DEFAULT_MONTH,
) -> DataFrame:
    """Run the basic audit (13 exact checks) on one month's invoices and write it per country."""
    store = _publish_basic(Tables(spark, data_dir), target, month, BASIC_PROFILES)
    return store.read("basic_lines")


def publish_basic_reports(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    month: str = DEFAULT_MONTH,
    countries: Sequence[str] = tuple(country_codes(BASIC_PROFILES)),
) -> DataFrame:
    """Publish the basic audit as a spreadsheet per country, with '-' for blanks."""
    if unsupported := sorted({*countries} - {*country_codes(BASIC_PROFILES)}):
        raise InputError(f"the basic audit does not cover {', '.join(unsupported)}")
    profiles = [profile for profile in BASIC_PROFILES if profile.code in countries]
    store = _publish_basic(Tables(spark, data_dir), target, month, profiles)
    return publishing.read_published_basic(store, profiles)
