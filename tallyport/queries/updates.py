"""Queries that build stored tables once and then update them incrementally."""

from pyspark.sql import DataFrame, SparkSession

from tallyport.functions.sql import literal
from tallyport.jobs import backfill, corrections, filings, masters, refresh
from tallyport.queries.wiring import open_store
from tallyport.sources.tables import Tables
from tallyport.streaming.landing import split_into_loads


def upsert_declarations(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the declared lines and new workbooks, and return each entry's current filing."""
    tables = Tables(spark, data_dir)
    store = open_store(spark, target)
    tables.require("declarations", "declaration_workbooks")
    filings.merge_declarations(tables["declarations"], store)
    filings.merge_workbooks(tables["declaration_workbooks"], store)
    return filings.get_current_filings(store)


def upsert_classification(
    spark: SparkSession, data_dir: str, target: str | None = None, loads: int = 2
) -> DataFrame:
    """Upsert the classification pages, one load at a time, into a master table of current codes."""
    store = open_store(spark, target)
    pages_df = Tables(spark, data_dir)["classification_pages"]
    for load_df in split_into_loads(pages_df, "export_id", loads):
        masters.merge_classification(load_df, store)
    return masters.get_current_classification(store)


def upsert_tariffs(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store the tariff table and upsert the revised rates into it by tariff code."""
    tables = Tables(spark, data_dir)
    store = open_store(spark, target)
    rates_df = masters.get_manual_rates(tables["tariffs"])
    masters.merge_rates(
        rates_df.unionByName(masters.read_revised_rates(tables["tariff_workbooks"])),
        store,
    )
    return masters.get_current_rates(store)


def refresh_line_report(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Apply the latest export file to the stored line report and return the changed entries.

    If no report is stored yet, it is first built from all the earlier files.
    """
    tables = Tables(spark, data_dir)
    store = open_store(spark, target)
    latest_file = (
        tables["declarations"].selectExpr("max_by(source_file, row_id)").first()[0]
        or ""
    )
    if "lines" not in store:
        prior_declarations_df = tables["declarations"].filter(
            f"source_file != {literal(latest_file)}"
        )
        refresh.rebuild_report(
            tables.replacing("declarations", prior_declarations_df), store
        )
    previous_report_df = store.read("lines")
    refresh.apply_export(tables, store, latest_file)
    return refresh.diff_report_entries(previous_report_df, store.read("lines"))


def track_corrections(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Re-audit the period with the corrected filings and return the status of each finding."""
    return corrections.track_corrections(
        Tables(spark, data_dir), open_store(spark, target)
    )


def backfill_scorecards(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Backfill the scorecard history by auditing every declared month."""
    return backfill.backfill_scorecards(
        Tables(spark, data_dir), open_store(spark, target)
    )
