"""Intermediate tables stored in the shared checkpoint directory, so they survive executor loss."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from tallyport.session import default_settings
from tallyport.storage.scratch import new_scratch_folder

# Upstream shuffle files are not read again once a table is written, so Spark can delete them early.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Rows can be megabytes in size, and large rows may follow small ones. With its default size
# estimates, the Parquet writer would build huge pages and its compressors would retain native
# buffers of the same size.
_WRITE_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 64,
}


def keep(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a scratch table that later steps and the caller can read."""
    return _write(df, new_scratch_folder(df.sparkSession, "table"))


class Workspace:
    """A temporary directory for intermediate tables, deleted when the ``with`` block exits."""

    def __init__(self, spark: SparkSession):
        sc = spark.sparkContext
        self._location = new_scratch_folder(spark, "work")
        self._path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(self._location)
        self._system = self._path.getFileSystem(sc._jsc.hadoopConfiguration())

    def __enter__(self) -> "Workspace":
        self._system.mkdirs(self._path)
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._system.delete(self._path, True)

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as a table in this workspace."""
        return _write(df, f"{self._location}/{uuid.uuid4().hex}")


def _write(df: DataFrame, location: str) -> DataFrame:
    spark = df.sparkSession
    with default_settings(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.options(**_WRITE_OPTIONS).parquet(location)
    return spark.read.schema(df.schema).parquet(location)
