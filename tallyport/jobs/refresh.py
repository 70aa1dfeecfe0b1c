"""Incremental refresh of the stored line report, one export file at a time."""

from pyspark.sql import DataFrame

from tallyport.functions.sql import case_when, literal, is_in
from tallyport.functions.verdicts import DIFFERENT
from tallyport.operators.frames import (
    with_columns,
    project,
    union_by_name,
    summarize,
    values,
)
from tallyport.operators.joins import skew_safe_join
from tallyport.plans.declarations import (
    AUDITED_COLUMNS,
    clean_lines,
    build_filled_lines,
)
from tallyport.plans.invoices import add_master_hts
from tallyport.plans.line_report import has_any_verdict
from tallyport.plans.lookups import map_origin
from tallyport.plans.monthly import MonthlyAudit
from tallyport.plans.pairs import ENTRY_KEY, INVOICE_KEY, align_lines
from tallyport.profiles import PROFILES, in_countries
from tallyport.session import use_report_settings
from tallyport.sources.tables import Tables
from tallyport.storage.scratch import materialize, materialize_all, materialize_pass
from tallyport.storage.store import Store


def rebuild_report(tables: Tables, store: Store) -> None:
    """Run a full audit of all countries and store the staged inputs for incremental updates."""
    _rebuild_from_audit(MonthlyAudit(tables), store)


def _rebuild_from_audit(audit: MonthlyAudit, store: Store) -> None:
    with use_report_settings(store.spark), store.revise() as revision:
        revision.replace("master_codes", audit.master_codes)
        revision.notes["month"] = str(audit.period.month)
        audit.master_codes = revision.written("master_codes")
        declared, invoiced = audit.sides()
        revision.replace("declared", declared)
        revision.replace("lines", audit.report_on(align_lines(declared, invoiced)))


def apply_export(tables: Tables, store: Store, source_file: str) -> None:
    """Update the stored report after ``source_file`` was added or replaced in the declarations.

    Only the entries that the file can affect are re-audited, unless it changes the period, which
    triggers a full rebuild. The other input tables must be unchanged since the report was built.
    """
    audit = MonthlyAudit(tables)
    if store.notes.get("month") != str(audit.period.month):
        _rebuild_from_audit(audit, store)
        return
    if "master_codes" in store:
        audit.master_codes = store.read("master_codes")
    with use_report_settings(store.spark):
        _merge_export(audit, store, source_file)


def _merge_export(audit: MonthlyAudit, store: Store, source_file: str) -> None:
    tables = audit.tables
    file_filter = f"source_file = {literal(source_file)}"
    export_lines = clean_lines(
        build_filled_lines(tables["declarations"].filter(file_filter), *AUDITED_COLUMNS)
    )
    in_scope_lines = export_lines.filter(
        f"{in_countries()} AND {audit.period.covers('entry_date')}"
    )
    new_lines = materialize(map_origin(in_scope_lines, tables["origin_map"]))
    stored_lines = store.read("declared")
    declared = union_by_name(stored_lines.filter(f"NOT {file_filter}"), new_lines)
    entry_keys = _find_affected_entries(
        declared, union_by_name(stored_lines.filter(file_filter), new_lines)
    )
    with store.revise() as revision:
        source_file_df = values(tables.spark, ["source_file"], [[source_file]])
        revision.merge("declared", new_lines, ["source_file"], outdated=source_file_df)
        report_lines = _audit_entries(audit, declared, entry_keys)
        revision.merge("lines", report_lines, ENTRY_KEY, outdated=entry_keys)


def _materialize_distinct_keys(lines: DataFrame, *columns: str) -> DataFrame:
    """Materialize the distinct ``columns`` so Spark knows they are small enough to broadcast."""
    return materialize_pass(project(lines, *columns).distinct())


def _find_affected_entries(declared: DataFrame, changed_lines: DataFrame) -> DataFrame:
    """Return the keys of the entries whose report rows may be affected by ``changed_lines``.

    One line can change the pairing and totals of its whole invoice. Lines with a null entry number
    are always affected because they share their entry key with every unmatched invoice line.
    """
    same_invoice_lines = skew_safe_join(
        declared,
        _materialize_distinct_keys(changed_lines, "invoice_no"),
        ["invoice_no"],
        "semi",
    )
    affected_lines = union_by_name(
        changed_lines, same_invoice_lines, declared.filter("entry_no IS NULL")
    )
    return _materialize_distinct_keys(affected_lines, *ENTRY_KEY)


def _audit_entries(
    audit: MonthlyAudit, declared: DataFrame, entry_keys: DataFrame
) -> DataFrame:
    """Build the report rows for ``entry_keys``. This requires pairing all their invoices' lines."""
    entry_lines = skew_safe_join(
        declared, entry_keys, ENTRY_KEY, "semi", nulls_match=True
    )
    invoice_keys = _materialize_distinct_keys(entry_lines, *INVOICE_KEY)
    null_entries = entry_keys.filter("entry_no IS NULL").take(len(PROFILES))
    full_country_filter = is_in("country", [entry.country for entry in null_entries])

    def filter_required_lines(lines: DataFrame) -> DataFrame:
        if not null_entries:
            return skew_safe_join(lines, invoice_keys, INVOICE_KEY, "semi")
        flagged_lines = skew_safe_join(
            lines, with_columns(invoice_keys, needed="true"), INVOICE_KEY
        )
        return flagged_lines.filter(f"needed OR {full_country_filter}").drop("needed")

    # The entries' invoices are declared in the period, so only full countries need that filter.
    invoiced = filter_required_lines(
        audit.invoiced_in_period if null_entries else audit.invoiced
    )
    sides = materialize_all(
        filter_required_lines(declared), add_master_hts(invoiced, audit.master_codes)
    )
    lines = audit.report_on(align_lines(*sides))
    return skew_safe_join(lines, entry_keys, ENTRY_KEY, "semi", nulls_match=True)


def diff_report_entries(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Classify each entry in either report version as added, removed, changed or unchanged."""
    # xxhash64 skips nulls, so hash each column's null flag as well.
    row_hash = f"xxhash64({', '.join(f'{column}, isnull({column})' for column in after_df.columns)})"
    hashed_df = union_by_name(
        project(before_df, *ENTRY_KEY, content=row_hash, is_new="false"),
        project(
            after_df,
            *ENTRY_KEY,
            content=row_hash,
            is_new="true",
            differs=has_any_verdict([DIFFERENT]),
        ),
    )
    counts_by_hash = summarize(
        hashed_df,
        [*ENTRY_KEY, "content"],
        earlier="count_if(NOT is_new)",
        later="count_if(is_new)",
        differing="count_if(differs)",
    )
    return summarize(
        counts_by_hash,
        ENTRY_KEY,
        rows_before="sum(earlier)",
        rows_after="sum(later)",
        different_rows="sum(differing)",
        outcome=case_when(
            ("sum(earlier) = 0", "'added'"),
            ("sum(later) = 0", "'removed'"),
            ("every(earlier = later)", "'unchanged'"),
            otherwise="'changed'",
        ),
    )
