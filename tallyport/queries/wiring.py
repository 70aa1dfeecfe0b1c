"""Shared helpers for opening query inputs and outputs."""

from datetime import date

from pyspark.sql import SparkSession

from tallyport.plans.monthly import MonthlyAudit
from tallyport.profiles import PROFILES, Profiles
from tallyport.sources.tables import Tables
from tallyport.storage.scratch import new_scratch_folder
from tallyport.storage.store import Store

# Queries never read the system clock. These defaults apply when the caller passes no month or date.
DEFAULT_MONTH = "202107"
DEFAULT_AS_OF = date(2021, 8, 1)


def open_audit(
    spark: SparkSession, data_dir: str, profiles: Profiles = PROFILES
) -> MonthlyAudit:
    """Create a ``MonthlyAudit`` over the tables in ``data_dir``."""
    return MonthlyAudit(Tables(spark, data_dir), profiles)


def resolve_output_folder(spark: SparkSession, target: str | None) -> str:
    """Return ``target``, or a new shared scratch folder if it is not set."""
    return target or new_scratch_folder(spark, "output")


def open_store(spark: SparkSession, target: str | None) -> Store:
    """Open the store in the folder returned by ``resolve_output_folder``."""
    return Store(spark, resolve_output_folder(spark, target))
