"""Jobs that store country audits as typed tables and publish them as human-readable files."""

from collections.abc import Iterable
from itertools import product

from pyspark.sql import DataFrame

from tallyport.concurrency import run_concurrently
from tallyport.functions.sql import Sql, literal
from tallyport.functions.text import BLANK
from tallyport.functions.verdicts import INVOICE_FAULTS
from tallyport.operators.frames import (
    with_columns,
    project,
    union_by_name,
    summarize,
    values,
)
from tallyport.plans.basic import ROW_ID_COLUMNS
from tallyport.plans.line_report import (
    has_any_verdict,
    filter_broker_lines,
    select_country_columns,
)
from tallyport.plans.monthly import MonthlyAudit
from tallyport.plans.period import Period
from tallyport.plans.scorecards import (
    COUNTED_VERDICTS,
    digest,
    extract_notice_field,
    render_notice_page,
    build_scorecard,
)
from tallyport.profiles import Profiles, country_codes, in_countries
from tallyport.schemas import InputError
from tallyport.session import use_report_settings
from tallyport.storage.scratch import materialize
from tallyport.storage.store import Revision, Store

AUDIENCES = ("full", "broker")

# Maps each report to the columns that its output files are sorted by.
REPORT_SORT_COLUMNS = {
    "lines": ("entry_no", "declared_row_id"),
    "shipments": ("received_at", "delivery_id"),
}

# Placeholder for null values in the basic report.
BASIC_NULL_PLACEHOLDER = "-"

# Stored report bytes per published file, which comes to roughly 100,000 rows.
_TARGET_BYTES_PER_FILE = 8 << 20


def store_audit(audit: MonthlyAudit, store: Store, run_id: str | None = None) -> None:
    """Overwrite only the audited countries' partitions of ``lines`` and ``shipments``."""
    countries = country_codes(audit.profiles)
    run_metadata = {"period": str(audit.period), "run_id": run_id}
    with use_report_settings(store.spark), store.revise() as revision:
        write_tasks = [
            lambda: revision.replace_parts("lines", audit.lines, "country", countries),
            lambda: revision.replace_parts(
                "shipments", audit.shipments, "country", countries
            ),
        ]
        run_concurrently(store.spark, write_tasks)
        revision.notes |= dict.fromkeys(countries, run_metadata)


def get_report_table_name(audience: str, country: str, report: str) -> str:
    """Return the name of a published CSV table, which is also its directory."""
    return f"{audience}/{country}/{report}"


def _overwrite_csv_tables(
    revision: Revision,
    table_names: list[str],
    df: DataFrame,
    sort_columns: Iterable[str],
    null_placeholder: str = BLANK,
    hidden: Iterable[str] = (),
    beside: str | None = None,
) -> None:
    """Overwrite ``table_names`` with ``df`` cast to strings, routing each row by ``_table``."""
    output_columns = df.drop(*hidden).columns
    string_exprs = {
        column: f"coalesce(string({column}), {literal(null_placeholder)})"
        for column in output_columns
    }
    sort_keys = {f"_by_{column}": column for column in sort_columns}
    revision.replace_csv(
        table_names, project(df, **string_exprs, **sort_keys), list(sort_keys), beside
    )


def _route_to_audiences(
    df: DataFrame, report: str, audience_filters: dict[str, Sql]
) -> DataFrame:
    """Emit each row once per audience whose filter it matches, with its target in ``_table``."""
    table_exprs = (
        f"if({condition}, concat_ws('/', {literal(audience)}, country, {literal(report)}), NULL)"
        for audience, condition in audience_filters.items()
    )
    return with_columns(df, _table=f"explode(array({', '.join(table_exprs)}))").filter(
        "_table IS NOT NULL"
    )


def _partition_for_output(
    audit_store: Store, report: str, countries: Iterable[str]
) -> DataFrame:
    def read_country(country: str) -> DataFrame:
        num_files = 1 + audit_store.size(report, [country]) // _TARGET_BYTES_PER_FILE
        return audit_store.read(report, [country]).coalesce(num_files)

    return union_by_name(*map(read_country, countries))


def publish(audit_store: Store, publish_store: Store, profiles: Profiles) -> None:
    """Atomically replace the reports, scorecards and digests of the countries in ``profiles``."""
    countries = country_codes(profiles)
    if missing := [
        country for country in countries if country not in audit_store.notes
    ]:
        raise InputError(f"no audit to publish for {', '.join(missing)}")
    periods = {audit_store.notes[country]["period"] for country in countries}
    if len(periods) > 1:
        raise InputError(
            f"cannot publish audits of different periods together: {sorted(periods)}"
        )

    with use_report_settings(publish_store.spark), publish_store.revise() as revision:
        _publish_lines(audit_store, revision, profiles)
        shipments = _partition_for_output(audit_store, "shipments", countries)
        _publish_to_all_audiences(
            revision,
            "shipments",
            shipments,
            countries,
            REPORT_SORT_COLUMNS["shipments"],
        )

        broker_lines = filter_broker_lines(audit_store.read("lines", countries))
        _publish_scores(revision, broker_lines, Period.parse(periods.pop()), profiles)
        revision.notes |= {country: audit_store.notes[country] for country in countries}


def publish_scorecards(audit: MonthlyAudit, publish_store: Store) -> None:
    """Replace the audited countries' scorecards and notices, leaving their reports unchanged."""
    with publish_store.revise() as revision:
        _publish_scores(revision, audit.broker_lines, audit.period, audit.profiles)


def _publish_scores(
    revision: Revision, broker_lines: DataFrame, period: Period, profiles: Profiles
) -> None:
    """Publish 14 scores and one notice per country; the output size is independent of the input."""
    countries = country_codes(profiles)
    scores = materialize(build_scorecard(broker_lines, profiles)).coalesce(1)
    notices = digest(scores, period)
    _publish_to_all_audiences(
        revision, "scorecard", scores, countries, ["check_no"], beside="lines"
    )
    revision.replace_parts("scorecards", scores, "country", countries)
    revision.replace_parts("digests", notices, "country", countries)
    for notice in notices.collect():
        table_name = get_report_table_name("broker", notice.country, "notice")
        revision.replace_page(table_name, render_notice_page(notice), beside="lines")


def read_published_scorecards(publish_store: Store, profiles: Profiles) -> DataFrame:
    """Read the published broker scorecards, joined to the week and period from their notices."""

    def read_broker_report(report: str) -> DataFrame:
        table_names = [
            get_report_table_name("broker", country, report)
            for country in country_codes(profiles)
        ]
        return union_by_name(*publish_store.read_alike(table_names))

    count_exprs = {
        column: f"bigint({column})" for column in (*COUNTED_VERDICTS, "total_rows")
    }
    scores = project(
        read_broker_report("scorecard"),
        "country",
        "criterion",
        check_no="int(check_no)",
        **count_exprs,
    )
    notice_fields = {
        name: extract_notice_field("value", name)
        for name in ("country", "week", "label")
    }
    return scores.join(
        project(read_broker_report("notice"), **notice_fields), "country", "left"
    )


def _publish_lines(audit_store: Store, revision: Revision, profiles: Profiles) -> None:
    """Publish the line reports with one write per schema.

    The first write covers the broker reports and the full reports that share their schema. The
    second covers the remaining full reports.
    """
    lines = _partition_for_output(audit_store, "lines", country_codes(profiles))
    wide_profiles = [profile for profile in profiles if profile.special_codes]
    audience_filters = {
        "full": in_countries(wide_profiles),
        "broker": f"NOT {has_any_verdict(INVOICE_FAULTS)}",
    }
    table_names = [
        get_report_table_name("broker", profile.code, "lines") for profile in profiles
    ]
    table_names += [
        get_report_table_name("full", profile.code, "lines")
        for profile in wide_profiles
    ]
    _overwrite_csv_tables(
        revision,
        table_names,
        _route_to_audiences(lines, "lines", audience_filters),
        REPORT_SORT_COLUMNS["lines"],
    )

    if narrow_profiles := [
        profile for profile in profiles if not profile.special_codes
    ]:
        lines = select_country_columns(
            _partition_for_output(audit_store, "lines", country_codes(narrow_profiles)),
            narrow_profiles[0],
        )
        table_names = [
            get_report_table_name("full", profile.code, "lines")
            for profile in narrow_profiles
        ]
        routed_df = _route_to_audiences(lines, "lines", {"full": "true"})
        _overwrite_csv_tables(
            revision, table_names, routed_df, REPORT_SORT_COLUMNS["lines"]
        )


def _publish_to_all_audiences(
    revision: Revision,
    report: str,
    df: DataFrame,
    countries: list[str],
    sort_columns: Iterable[str],
    beside: str | None = None,
) -> None:
    table_names = [
        get_report_table_name(*audience_country, report)
        for audience_country in product(AUDIENCES, countries)
    ]
    routed_df = _route_to_audiences(df, report, dict.fromkeys(AUDIENCES, "true"))
    _overwrite_csv_tables(revision, table_names, routed_df, sort_columns, beside=beside)


def publish_basic(report_df: DataFrame, store: Store, profiles: Profiles) -> None:
    """Overwrite the countries' ``basic_lines`` partitions, then their ``basic/<country>`` CSVs."""
    countries = country_codes(profiles)
    with store.revise() as revision:
        revision.replace_parts("basic_lines", report_df, "country", countries)
    routed_df = with_columns(
        _partition_for_output(store, "basic_lines", countries),
        _table="concat('basic/', country)",
    )
    table_names = [f"basic/{c}" for c in countries]
    sort_columns = ("invoice_number_gts", "invoice_row_id")
    with store.revise() as revision:
        _overwrite_csv_tables(
            revision,
            table_names,
            routed_df,
            sort_columns,
            BASIC_NULL_PLACEHOLDER,
            hidden=ROW_ID_COLUMNS,
        )


def read_published_basic(store: Store, profiles: Profiles) -> DataFrame:
    """Read the countries' published basic reports, with all columns as strings."""
    return union_by_name(
        *store.read_alike([f"basic/{country}" for country in country_codes(profiles)])
    )


def read_reports(
    publish_store: Store, report_keys: Iterable[tuple[str, str, str]]
) -> list[DataFrame]:
    """Read each (audience, country, report) table, adding ``audience`` and ``report`` columns."""
    grouped_table_names: dict[tuple[str, str], list[str]] = {}
    for audience, country, report in report_keys:
        grouped_table_names.setdefault((audience, report), []).append(
            get_report_table_name(audience, country, report)
        )
    return [
        with_columns(df, audience=literal(audience), report=literal(report))
        for (audience, report), table_names in grouped_table_names.items()
        for df in publish_store.read_alike(table_names)
    ]


def count_published_rows(publish_store: Store, profiles: Profiles) -> DataFrame:
    """Count the total rows and the rows without an invoice in each published report."""
    key_columns = ["audience", "country", "report"]
    report_keys = list(product(AUDIENCES, country_codes(profiles), REPORT_SORT_COLUMNS))
    report_dfs = (
        df.select(*key_columns, "invoice_number_gts")
        for df in read_reports(publish_store, report_keys)
    )
    return summarize(
        union_by_name(
            *report_dfs, values(publish_store.spark, key_columns, report_keys)
        ),
        key_columns,
        row_count="count(invoice_number_gts)",
        blank_rows=f"count_if(invoice_number_gts = {literal(BLANK)})",
    )
