"""Manually maintained lookup tables: origins, tariff rates and master classifications.

Exact duplicates in a lookup are dropped. Conflicting rows are all joined, which fans out the
affected lines, so a conflict is visible in the report instead of being resolved arbitrarily.
Spark decides whether to broadcast a lookup based on its size.
"""

from pyspark.sql import DataFrame

from tallyport.functions.sql import present
from tallyport.operators.frames import with_columns, project
from tallyport.operators.joins import skew_safe_join
from tallyport.profiles import PROFILES, Profiles, tariff_code

PRODUCT_KEY = ["country", "product_no"]
TARIFF_KEY = ["country", "hts"]


def map_origin(
    lines: DataFrame, origin_map: DataFrame, column: str = "origin"
) -> DataFrame:
    """Replace the broker's origin code with the seller's. An unmapped code becomes null."""
    lookup = project(origin_map, "mapped_origin", **{column: "origin"}).distinct()
    mapped = skew_safe_join(lines, lookup, [column])
    return project(
        mapped, **{c: "mapped_origin" if c == column else c for c in lines.columns}
    )


def get_mapped_origins(origin_map: DataFrame) -> DataFrame:
    """Return the distinct declared origin codes that have a mapping."""
    return project(
        origin_map.filter(present("origin", "mapped_origin")), "origin"
    ).distinct()


def drop_incomplete_rows(lookup: DataFrame) -> DataFrame:
    """Drop lookup rows with a missing value in any column."""
    return lookup.filter(present(*lookup.columns))


def clean_tariffs(tariffs: DataFrame, profiles: Profiles = PROFILES) -> DataFrame:
    """Drop incomplete tariff rows and normalize each code to its country's lookup format."""
    return with_columns(drop_incomplete_rows(tariffs), hts=tariff_code("hts", profiles))


def master_codes(classification: DataFrame) -> DataFrame:
    """Return the distinct master codes per country and product, including nulls."""
    return project(classification, *PRODUCT_KEY, "master_hts").distinct()
