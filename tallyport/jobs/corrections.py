"""Re-audit a period after corrected filings arrive, and track the status of its findings."""

from calendar import monthrange

from pyspark.sql import DataFrame

from tallyport.functions.dates import parse_day_first
from tallyport.functions.sql import any_of, case_when, literal, present
from tallyport.functions.verdicts import EQUAL
from tallyport.jobs.filings import (
    FILING_KEY,
    get_loaded_file_arrivals,
    get_workbook_arrivals,
)
from tallyport.jobs.staging import STAGING_INPUTS
from tallyport.operators.frames import with_columns, project, union_by_name, summarize
from tallyport.operators.joins import skew_safe_join
from tallyport.operators.windows import add_row_number
from tallyport.plans.declarations import (
    AUDITED_COLUMNS,
    clean_lines,
    build_filled_lines,
)
from tallyport.plans.invoices import add_master_hts
from tallyport.plans.line_report import grade_lines, build_priced_lines
from tallyport.plans.lookups import map_origin
from tallyport.plans.monthly import MonthlyAudit
from tallyport.plans.pairs import ENTRY_KEY, align_lines
from tallyport.plans.period import Period
from tallyport.profiles import CHECKS, country_codes, in_countries
from tallyport.session import use_report_settings
from tallyport.sources.exports import (
    to_declarations,
    read_export_sheets,
    rejected_exports,
)
from tallyport.sources.tables import Tables
from tallyport.storage.scratch import materialize, materialize_all, materialize_pass
from tallyport.storage.store import Store

_ENTRY_DATE = parse_day_first("entry_date")

# Tags each line with the audit it belongs to: before the corrections, after them, or both.
_SCOPE_COLUMNS = ["audit"]
_BEFORE, _AFTER, _BOTH = map(literal, range(3))

# Lines with the same filing and invoice are kept or dropped as a group.
_FILING_INVOICE_KEY = [*ENTRY_KEY, "source_file", "invoice_no"]


def track_corrections(tables: Tables, store: Store) -> DataFrame:
    """Audit the latest loaded month as originally filed, then with each entry's latest filing.

    Atomically overwrites the corrected report ``lines`` (partitioned by country), ``findings``,
    and the quarantined ``rejected_files`` and ``rejected_lines``, then returns ``findings``. No
    state is carried over between runs, so reapplying the same workbooks is idempotent. For older
    months only the entry numbers are read, since a filing dated there may still be the latest.
    """
    tables.require(
        *STAGING_INPUTS, "tariffs", "special_tariffs", "declaration_workbooks"
    )
    with use_report_settings(tables.spark):
        _audit_original_and_corrected(tables, store)
    return store.read("findings")


def _audit_original_and_corrected(tables: Tables, store: Store) -> None:
    original_audit = MonthlyAudit(tables)
    workbooks = tables["declaration_workbooks"]
    month = _expand_to_full_month(original_audit.period)
    in_month = month.covers(_ENTRY_DATE)
    sheets, file_arrivals, loaded_lines, master_codes, loaded_filings = materialize_all(
        read_export_sheets(workbooks),
        get_loaded_file_arrivals(tables["declarations"]),
        original_audit.filled(
            *AUDITED_COLUMNS, first_row=original_audit.period.first_row
        ).filter(in_month),
        original_audit.master_codes,
        _get_loaded_filings(tables["declarations"]),
    )
    workbook_lines = build_filled_lines(to_declarations(sheets), *AUDITED_COLUMNS)
    workbook_lines, filing_invoices = materialize_all(
        skew_safe_join(
            workbook_lines, get_workbook_arrivals(workbooks), ["source_file"]
        ),
        skew_safe_join(
            project(loaded_lines, *_FILING_INVOICE_KEY).distinct(),
            file_arrivals,
            ["source_file"],
        ),
    )

    entries = project(
        union_by_name(filing_invoices, workbook_lines.filter(in_month)), *ENTRY_KEY
    ).distinct()
    filings = union_by_name(
        skew_safe_join(loaded_filings, file_arrivals, ["source_file"]), workbook_lines
    )
    candidate_filings = skew_safe_join(filings, entries, ENTRY_KEY, "semi")
    latest_filings = materialize(
        summarize(candidate_filings, ENTRY_KEY, arrival="max(arrival)")
    )
    added_lines = materialize(
        skew_safe_join(
            workbook_lines.filter(in_month), latest_filings, FILING_KEY, "semi"
        )
    )

    with store.revise() as revision:
        revision.replace("rejected_files", rejected_exports(sheets))
        revision.replace(
            "rejected_lines",
            _find_rejected_lines(
                union_by_name(loaded_lines, workbook_lines.drop("arrival"))
            ),
        )
        tagged_lines = _tag_lines_by_audit(
            loaded_lines,
            _assign_row_ids(file_arrivals, added_lines),
            filing_invoices,
            latest_filings,
        )
        priced_lines = _pair_and_price(original_audit, tagged_lines, master_codes)
        corrected_report = grade_lines(
            priced_lines.filter(f"audit != {_BEFORE}"), original_audit.profiles
        )
        revision.replace_parts("lines", corrected_report, "country", country_codes())
        original_report = grade_lines(
            priced_lines.filter(f"audit != {_AFTER}"), original_audit.profiles
        )
        source_files = project(
            latest_filings, *ENTRY_KEY, source_file="arrival.source_file"
        )
        revision.replace(
            "findings",
            track_finding_status(
                original_report, revision.written("lines"), source_files
            ),
        )
        revision.notes["period"] = str(month)


def _get_loaded_filings(declarations: DataFrame) -> DataFrame:
    """Return the distinct entries per file. Lines with no country or entry number can't start one."""
    keyed_lines = declarations.filter(any_of(map(present, ENTRY_KEY)))
    return project(
        build_filled_lines(keyed_lines, *ENTRY_KEY), *ENTRY_KEY, "source_file"
    ).distinct()


def _tag_lines_by_audit(
    loaded_lines: DataFrame,
    added_lines: DataFrame,
    filing_invoices: DataFrame,
    latest_filings: DataFrame,
) -> DataFrame:
    """Return the cleaned lines of both audits, each tagged with the ``audit`` it belongs to.

    Lines are paired only within an invoice, so an invoice with no added or removed lines has the
    same pairs in both audits and its lines are emitted once. ``latest_filings`` holds the latest
    filing for each entry.
    """
    superseded = skew_safe_join(filing_invoices, latest_filings, FILING_KEY, "anti")
    changed_invoices = project(
        union_by_name(superseded, added_lines), "invoice_no"
    ).distinct()
    affected = skew_safe_join(filing_invoices, changed_invoices, ["invoice_no"], "semi")
    audit_tags = project(
        skew_safe_join(affected, with_columns(latest_filings, kept="true"), FILING_KEY),
        *_FILING_INVOICE_KEY,
        audits=f"if(kept, array({_BEFORE}, {_AFTER}), array({_BEFORE}))",
    )
    # Materialize the tags so their size is known; if small, a broadcast avoids shuffling wide lines.
    tagged_lines = skew_safe_join(
        clean_lines(loaded_lines),
        materialize_pass(audit_tags),
        _FILING_INVOICE_KEY,
        nulls_match=True,
    )
    return union_by_name(
        with_columns(
            tagged_lines, audit=f"explode(coalesce(audits, array({_BOTH})))"
        ).drop("audits"),
        with_columns(clean_lines(added_lines.drop("arrival")), audit=_AFTER),
    )


def _pair_and_price(
    audit: MonthlyAudit, lines: DataFrame, master_codes: DataFrame
) -> DataFrame:
    """Pair and price the cleaned ``lines`` of both audits in one pass."""
    tables = audit.tables
    declared = materialize(map_origin(lines, tables["origin_map"]))
    invoiced = materialize(
        add_master_hts(audit.invoiced_for(declared, _SCOPE_COLUMNS), master_codes)
    )
    pairs = align_lines(
        declared.filter(in_countries(audit.profiles)), invoiced, _SCOPE_COLUMNS
    )
    return build_priced_lines(
        pairs, tables["tariffs"], audit.special_tariffs, audit.profiles, _SCOPE_COLUMNS
    )


def _expand_to_full_month(period: Period) -> Period:
    """Expand ``period`` to its full month, since a correction may use a day with no prior filings."""
    if (first_day := period.month) is None:
        return period
    return Period(
        first_day, first_day.replace(day=monthrange(first_day.year, first_day.month)[1])
    )


def _assign_row_ids(file_arrivals: DataFrame, lines: DataFrame) -> DataFrame:
    """Assign row ids to workbook ``lines`` in arrival order, starting after the highest loaded id."""
    max_row_id = file_arrivals.selectExpr("coalesce(max(arrival.last_row), 0)").first()[
        0
    ]
    order_by = ["arrival.modified_at", "source_file", "row_id"]
    numbered = add_row_number(
        with_columns(lines, everything="true"), ["everything"], order_by, "position"
    )
    return with_columns(numbered, row_id=f"bigint({max_row_id}) + position").select(
        *lines.columns
    )


def _find_rejected_lines(lines: DataFrame) -> DataFrame:
    reason = case_when(
        (f"NOT {present(*ENTRY_KEY)}", "'no_entry'"),
        (f"{_ENTRY_DATE} IS NULL", "'no_date'"),
    )
    return with_columns(lines, reason=reason).filter(present("reason"))


def track_finding_status(
    original_report: DataFrame, corrected_report: DataFrame, source_files: DataFrame
) -> DataFrame:
    """Count the findings in both line reports per entry and check, and assign each a status.

    The status is ``new``, ``open``, ``fixed``, or ``withdrawn`` if the entry has no rows left in
    the corrected report. ``source_files`` holds the ``source_file`` of each entry's latest filing.
    """
    rows = union_by_name(
        with_columns(original_report, corrected="false"),
        with_columns(corrected_report, corrected="true"),
    )

    def finding_counts_expr(criterion: str, verdict_column: str) -> str:
        is_failed = f"{verdict_column} != {literal(EQUAL)}"
        return (
            f"struct({literal(criterion)} AS criterion, "
            f"count_if({is_failed} AND NOT corrected) AS findings_before, "
            f"count_if({is_failed} AND corrected) AS findings_after)"
        )

    entries = summarize(
        rows.filter(present(*ENTRY_KEY)),
        ENTRY_KEY,
        still_reported="bool_or(corrected)",
        checks=f"array({', '.join(finding_counts_expr(check.criterion, check.column) for check in CHECKS)})",
    )
    findings = project(
        skew_safe_join(entries, source_files, ENTRY_KEY), "*", "inline(checks)"
    )
    return project(
        findings.filter("findings_before + findings_after > 0"),
        *ENTRY_KEY,
        "criterion",
        "source_file",
        "findings_before",
        "findings_after",
        status=case_when(
            ("findings_before = 0", "'new'"),
            ("findings_after > 0", "'open'"),
            ("still_reported", "'fixed'"),
            otherwise="'withdrawn'",
        ),
    )
