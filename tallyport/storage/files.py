"""Read and write small text files on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop file system. Paths passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        sc = spark.sparkContext
        self._location = str(location).rstrip("/")
        self._path_class = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        root = self._path_class(self._location)
        self._system = root.getFileSystem(sc._jsc.hadoopConfiguration())

    def locate(self, path: str) -> str:
        """Return the full location of ``path``."""
        return f"{self._location}/{path}"

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at ``path``."""
        return self._system.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of the file or folder at ``path``."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def children(self, path: str) -> list[str]:
        """List the base names of the entries in ``path``, or an empty list if it does not exist."""
        entries = self._system.listStatus(self._path(path)) if self.exists(path) else []
        return [entry.getPath().getName() for entry in entries]

    def read_text(self, path: str) -> str:
        """Read a file as UTF-8 text."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically. Raise ``FileExistsError`` if it already exists."""
        staging_path = f"{path}.{uuid.uuid4().hex}.draft"
        stream = self._system.create(self._path(staging_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.put_in_place(staging_path, path)

    def put_in_place(self, source_path: str, target_path: str) -> None:
        """Rename a fully written file or folder to ``target_path``, which must not exist yet."""
        target = self._path(target_path)
        self._system.mkdirs(target.getParent())
        if self.exists(target_path) or not self._system.rename(
            self._path(source_path), target
        ):
            raise FileExistsError(self.locate(target_path))

    def _path(self, path: str):
        return self._path_class(self.locate(path))
