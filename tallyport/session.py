"""Spark session configuration tuned for the audit. These settings never affect results."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark import SparkConf
from pyspark.sql import SparkSession

# These matter most for the reports' wide rows, and can be set at runtime on an existing session.
REPORT_SETTINGS = {
    # Use a shuffled hash join to avoid sorting wide report rows when AQE finds the other side small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Let identical stages reuse their generated code.
    "spark.sql.codegen.useIdInClassName": "false",
    # Spark regenerates the plan description after every stage, and the report plans are large.
    "spark.sql.ui.explainMode": "simple",
    # Otherwise a single task would write all the files of a report with one file per country.
    "spark.sql.unionOutputPartitioning": "false",
}

RECOMMENDED_SETTINGS = {
    **REPORT_SETTINGS,
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Audit steps share a lot of generated code; these settings let Spark compile it only once.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "3000",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``settings`` override ``RECOMMENDED_SETTINGS``."""
    conf = SparkConf().setAll(
        list({**RECOMMENDED_SETTINGS, **(settings or {})}.items())
    )
    if master:
        conf.setMaster(master)
    return SparkSession.builder.appName("tallyport").config(conf=conf).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def use_report_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily apply ``REPORT_SETTINGS`` as defaults, even on an externally created session."""
    return default_settings(spark, REPORT_SETTINGS)
