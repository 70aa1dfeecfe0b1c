"""Load and validate the audit's input tables."""

from copy import copy

from pyspark.sql import DataFrame, SparkSession

from tallyport.schemas import InputError, conform_to_schema
from tallyport.storage.store import Store


class Tables:
    """The input tables in one folder, each a Parquet file or folder named ``<name>.parquet``.

    A table committed to a ``Store`` in the same folder, such as a snapshot, takes precedence.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._store = Store(spark, folder)
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        """Return table ``name`` after validating that it exists and has the required columns."""
        if name not in self._opened:
            self._opened[name] = conform_to_schema(self._read(name), name)
        return self._opened[name]

    def replacing(self, name: str, df: DataFrame) -> "Tables":
        """Return a copy with table ``name`` overridden by ``df``."""
        tables = copy(self)
        tables._opened = self._opened | {name: conform_to_schema(df, name)}
        return tables

    def locations(self, name: str) -> list[str]:
        """Return the paths of the files or folders that hold table ``name``."""
        if name in self._store:
            return self._store.locations(name)
        location = self._store.folder.locate(f"{name}.parquet")
        if not self._store.folder.exists(f"{name}.parquet"):
            raise InputError(f"table {name}: cannot read {location}")
        return [location]

    def require(self, *names: str) -> None:
        """Validate the named tables up front, raising one error that lists every invalid table."""
        errors = []
        for name in names:
            try:
                self[name]
            except InputError as error:
                errors.append(str(error))
        if errors:
            raise InputError("\n".join(errors))

    def fingerprint(self, *names: str) -> str:
        """Return a hash that changes when a file in these tables is added, removed or rewritten."""
        locations = [location for name in names for location in self.locations(name)]
        files_df = self.spark.read.load(
            locations, format="binaryFile", recursiveFileLookup=True
        )
        digest = "concat(count(*), '-', hex(bit_xor(xxhash64(path, length, modificationTime))))"
        return files_df.selectExpr(digest).first()[0]

    def _read(self, name: str) -> DataFrame:
        if name in self._store:
            return self._store.read(name)
        return self.spark.read.parquet(*self.locations(name))
