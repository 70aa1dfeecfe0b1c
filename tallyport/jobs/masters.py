"""Maintain master tables of tariff codes and rates from files that may arrive out of order."""

from pyspark.sql import DataFrame

from tallyport.analysis.classification import OBSERVATION_STRUCT
from tallyport.functions.sql import literal, present
from tallyport.operators.frames import with_columns, project, union_by_name, summarize
from tallyport.operators.joins import skew_safe_join
from tallyport.plans.lookups import PRODUCT_KEY, TARIFF_KEY, clean_tariffs
from tallyport.sources.classification import read_classification
from tallyport.sources.tariff_sheets import extract_general_rates, read_tariff_sheets
from tallyport.storage.scratch import materialize
from tallyport.storage.store import Store

MANUAL_RATES_SOURCE = "tariffs"

_RATE_COLUMNS = (*TARIFF_KEY, "duty_rate", "vat_rate")


def merge_classification(pages: DataFrame, store: Store) -> None:
    """Upsert product classifications. Blank codes and older pages never overwrite a stored code."""
    classified = read_classification(pages).filter(present("master_hts"))
    updates = project(
        classified, *PRODUCT_KEY, latest=OBSERVATION_STRUCT, first_seen_at="exported_at"
    )
    with store.revise() as revision:
        revision.accumulate(
            "products",
            updates,
            PRODUCT_KEY,
            latest="max(latest)",
            first_seen_at="min(first_seen_at)",
        )


def get_current_classification(store: Store) -> DataFrame:
    """Return each stored product's current code, source page and first-seen timestamp."""
    latest_fields = (
        f"latest.{field}" for field in ("master_hts", "export_id", "exported_at")
    )
    return project(
        store.read("products"), *PRODUCT_KEY, *latest_fields, "first_seen_at"
    )


def get_manual_rates(tariffs: DataFrame) -> DataFrame:
    """Return the manually maintained rates with a null ``revised_at``, so any revision overrides them."""
    null_timestamp = "cast(NULL AS timestamp_ntz)"
    return project(
        clean_tariffs(tariffs),
        *_RATE_COLUMNS,
        rate_source=literal(MANUAL_RATES_SOURCE),
        revised_at=null_timestamp,
    )


def read_revised_rates(workbooks: DataFrame) -> DataFrame:
    """Read the complete rates from tariff workbooks, with each file's name and modification time."""
    rates = clean_tariffs(extract_general_rates(read_tariff_sheets(workbooks)))
    return project(
        rates, *_RATE_COLUMNS, rate_source="file_name", revised_at="modified_at"
    )


def get_latest_rates(rates: DataFrame) -> DataFrame:
    """Return each code's distinct rates from the latest source that lists it. Scans ``rates`` twice."""
    rates_with_source = with_columns(rates, source="struct(revised_at, rate_source)")
    latest_sources = summarize(rates_with_source, TARIFF_KEY, source="max(source)")
    return (
        skew_safe_join(
            rates_with_source, latest_sources, [*TARIFF_KEY, "source"], "semi"
        )
        .drop("source")
        .distinct()
    )


def merge_rates(rates: DataFrame, store: Store) -> None:
    """Upsert the output of ``get_manual_rates`` or ``read_revised_rates`` into ``tariffs`` by code."""
    candidates = materialize(rates)
    with store.revise() as revision:
        if "tariffs" in store:
            existing_rates = skew_safe_join(
                store.read("tariffs"), candidates, TARIFF_KEY, "semi"
            )
            candidates = union_by_name(candidates, existing_rates)
        revision.merge("tariffs", get_latest_rates(candidates), TARIFF_KEY)


def get_current_rates(store: Store) -> DataFrame:
    """Return the stored tariff rates with the source of each rate."""
    return store.read("tariffs").drop("revised_at")
