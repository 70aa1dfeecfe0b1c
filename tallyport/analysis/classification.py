"""Master tariff code history, and the product batches used to look the codes up."""

from pyspark.sql import DataFrame

from tallyport.functions.sql import literal, present
from tallyport.functions.text import BLANK
from tallyport.operators.frames import with_columns, project, union_by_name, summarize
from tallyport.operators.joins import skew_safe_join
from tallyport.operators.windows import (
    ROWS_THROUGH_CURRENT,
    add_row_number,
    over,
    add_previous_value,
)
from tallyport.plans.lookups import PRODUCT_KEY
from tallyport.profiles import PROFILES, case_by_country, in_countries
from tallyport.storage.scratch import materialize

# Sort key that orders a product's classification rows from earliest to latest.
OBSERVATION_STRUCT = "struct(exported_at, export_id, row_no, master_hts)"


def build_lookup_batches(invoice_lines: DataFrame, size: int = 400) -> DataFrame:
    """Batch each country's products in first-seen order for the classification system."""
    products = summarize(
        invoice_lines.filter(present("product_no")),
        PRODUCT_KEY,
        first_row="min(row_id)",
    )
    numbered_products = add_row_number(
        materialize(products), ["country"], ["first_row"], "place"
    )
    return summarize(
        with_columns(numbered_products, batch_no=f"int((place - 1) DIV {size:d})"),
        ["country", "batch_no"],
        product_count="int(count(*))",
        products=r"listagg(product_no, '\n') WITHIN GROUP (ORDER BY place)",
    )


def build_classification_history(classification: DataFrame) -> DataFrame:
    """Build each product's master code history as SCD Type 2 intervals without gaps or overlaps."""
    observations = summarize(
        classification.filter(present("master_hts")),
        [*PRODUCT_KEY, "exported_at"],
        master_hts=f"max({OBSERVATION_STRUCT}).master_hts",
    )
    with_previous_code = add_previous_value(
        materialize(observations), PRODUCT_KEY, "exported_at", "master_hts", "was"
    )
    changes = materialize(with_previous_code.filter("NOT master_hts <=> was"))
    versions = add_row_number(changes, PRODUCT_KEY, ["exported_at"], "version_no")
    return project(
        add_previous_value(
            versions, PRODUCT_KEY, "-version_no", "exported_at", "valid_to"
        ),
        *PRODUCT_KEY,
        version_no="int(version_no)",
        master_hts="master_hts",
        valid_from="exported_at",
        valid_to="valid_to",
    )


def join_classification_as_of(
    declared_lines: DataFrame, classification: DataFrame
) -> DataFrame:
    """Join each line to its master code as of the end of its entry date, and to the current code.

    Both sides are first aggregated to one row per product and day, so window partition size is
    bounded by the number of days regardless of how many lines a product has.
    """
    product_day_key = [*PRODUCT_KEY, "entry_date"]
    lines = materialize(project(declared_lines, "row_id", *product_day_key, "hts"))
    observations = project(
        classification.filter(present("master_hts")),
        *PRODUCT_KEY,
        entry_date="date(exported_at)",
        sighting=OBSERVATION_STRUCT,
    )
    product_days = summarize(
        union_by_name(project(lines, *product_day_key), observations),
        product_day_key,
        sighting="max(sighting)",
    )
    daily_codes = project(
        product_days,
        *product_day_key,
        by_then=f"max(sighting) {over(PRODUCT_KEY, ['entry_date'], ROWS_THROUGH_CURRENT)}",
        latest=f"max(sighting) {over(PRODUCT_KEY)}",
    )
    return project(
        skew_safe_join(lines, daily_codes, product_day_key),
        *lines.columns,
        "by_then.master_hts",
        "by_then.exported_at",
        current_hts="latest.master_hts",
    )


def find_inconsistent_codes(declared_lines: DataFrame) -> DataFrame:
    """Find products declared under multiple tariff codes in a country, with their most common code.

    Customs treats this inconsistency as a finding, even if each line matches its invoice.
    """
    valid_lines = declared_lines.filter(
        f"{in_countries()} AND hts IS NOT NULL AND product_no != {literal(BLANK)}"
    )
    normalized_lines = with_columns(
        valid_lines,
        hts=case_by_country(PROFILES, lambda profile: profile.declared_code("hts")),
    )
    products = summarize(
        summarize(normalized_lines, [*PRODUCT_KEY, "hts"], lines="count(*)"),
        PRODUCT_KEY,
        code_count="count(*)",
        line_count="sum(lines)",
        usual_hts="min(struct(-lines, hts)).hts",
        deviating_lines="sum(lines) - max(lines)",
    )
    return products.filter("code_count > 1")
