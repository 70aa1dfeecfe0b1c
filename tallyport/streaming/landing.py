"""Landing zone for streaming input files and replaying stored tables as streams."""

import uuid
from collections.abc import Iterator
from itertools import pairwise
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tallyport.schemas import INPUT_TABLES, to_ddl
from tallyport.sources.folders import NO_FILE_AGE_LIMIT_OPTIONS
from tallyport.sources.tables import Tables
from tallyport.storage.files import Folder


class LandingZone:
    """A directory with one subdirectory of Parquet files per streaming input table."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)

    def stream(self, table: str) -> DataFrame:
        """Return a streaming DataFrame for ``table``. Each micro-batch reads all new files."""
        return self._reader(table).parquet(self._folder.locate(table))

    def deliver(self, table: str, df: DataFrame, load_id: str | None = None) -> None:
        """Write ``df`` to the landing zone atomically, unless ``load_id`` already exists.

        Missing columns are read as null.
        """
        staging_path = f"_drafts/{uuid.uuid4().hex}"
        target_path = f"{table}/{load_id or uuid.uuid4().hex}"
        if not self._folder.exists(target_path):
            df.write.parquet(self._folder.locate(staging_path))
            self._folder.put_in_place(staging_path, target_path)

    def replay(self, tables: Tables, table: str, batches: int) -> DataFrame:
        """Stream a stored table in about ``batches`` micro-batches for an incremental backfill.

        A single directory with enough files is read in place. Any other table is first
        repartitioned and written to the landing zone.
        """
        df, (location, *other_locations) = tables[table], tables.locations(table)
        num_files = self.spark.read.load(location, format="binaryFile").count()
        if other_locations or num_files < max(batches, 2):
            num_files = batches * ceil(
                self.spark.sparkContext.defaultParallelism / batches
            )
            self.deliver(table, df.repartition(num_files), "history")
            location = self._folder.locate(table)
        reader = self._reader(table).option(
            "maxFilesPerTrigger", ceil(num_files / batches)
        )
        return reader.parquet(location)

    def _reader(self, table: str) -> DataStreamReader:
        reader = self.spark.readStream.schema(to_ddl(INPUT_TABLES[table]))
        return reader.options(recursiveFileLookup=True, **NO_FILE_AGE_LIMIT_OPTIONS)


def split_into_loads(df: DataFrame, column: str, num_loads: int) -> Iterator[DataFrame]:
    """Split ``df`` into ``num_loads`` equal, ascending ranges of a non-null integer ``column``."""
    min_value, max_value = df.selectExpr(f"min({column})", f"max({column})").first()
    min_value, max_value = min_value or 0, max_value or 0
    boundaries = (
        min_value + (max_value - min_value + 1) * i // num_loads
        for i in range(num_loads + 1)
    )
    return (
        df.filter(f"{column} >= {start} AND {column} < {end}")
        for start, end in pairwise(boundaries)
    )
