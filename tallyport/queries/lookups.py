"""Queries on the data quality and history of the lookup tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyport.analysis import classification, lookups
from tallyport.jobs import masters
from tallyport.operators.frames import union_by_name
from tallyport.profiles import in_countries
from tallyport.queries.wiring import open_audit
from tallyport.sources.classification import read_classification
from tallyport.sources.tables import Tables
from tallyport.storage.scratch import materialize


def lookup_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the origins, tariff codes and products in use but missing from the lookup tables."""
    tables = Tables(spark, data_dir)
    return lookups.find_missing_lookup_keys(
        tables["declarations"],
        tables["invoices"],
        tables["origin_map"],
        tables["tariffs"],
        read_classification(tables["classification_pages"]),
    )


def lookup_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lookup keys that map to conflicting values."""
    tables = Tables(spark, data_dir)
    return lookups.find_lookup_conflicts(
        tables["origin_map"],
        tables["tariffs"],
        tables["special_tariffs"],
        read_classification(tables["classification_pages"]),
    )


def tariff_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how the revised rates would change the duty on all invoice lines."""
    tables = Tables(spark, data_dir)
    current_rates_df = masters.get_manual_rates(tables["tariffs"])
    all_rates_df = materialize(
        union_by_name(
            current_rates_df, masters.read_revised_rates(tables["tariff_workbooks"])
        )
    )
    return lookups.compute_tariff_change_impact(
        tables["invoices"], current_rates_df, masters.get_latest_rates(all_rates_df)
    )


def classification_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history of each product's master tariff code as validity intervals."""
    pages_df = Tables(spark, data_dir)["classification_pages"]
    return classification.build_classification_history(read_classification(pages_df))


def classification_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each declared line to the master tariff code known as of its entry date."""
    audit = open_audit(spark, data_dir)
    return classification.join_classification_as_of(
        audit.declared("country", "product_no", "hts").filter(in_countries()),
        read_classification(audit.tables["classification_pages"]),
    )
