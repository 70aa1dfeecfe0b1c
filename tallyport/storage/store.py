"""Versioned output tables with atomic commits, so an interrupted job never exposes partial writes.

Spark writes each new version (``edition``) of a table to a new folder. Once all of a job's writes
have succeeded, one small manifest, ``_editions/<number>.json``, commits them together. Nothing is
overwritten or deleted, so readers of an earlier version are unaffected. The one exception is a
table that must be written next to an unchanged sibling table: its previous version is moved to an
archive to free the path. A store supports one writer at a time; the later of two concurrent
writers fails.

Append, merge and accumulate write only the new rows, as a delta layer that is merged with earlier
layers on read. Layers of similar size are periodically compacted, which keeps the layer count low
and rewrites each row only a logarithmic number of times.
"""

import json
import logging
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import Future
from contextlib import contextmanager
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyport.concurrency import ActionPool
from tallyport.functions.sql import Sql, case_when, literal
from tallyport.operators.frames import with_columns, project, union_by_name, summarize
from tallyport.schemas import InputError, to_ddl
from tallyport.storage.files import Folder

log = logging.getLogger(__name__)

# Spreadsheet applications only detect a CSV file as UTF-8 if it starts with a BOM.
_BYTE_ORDER_MARK = "\ufeff"

_CSV_OPTIONS = {"header": True, "escape": '"', "lineSep": "\n"}
_READ_OPTIONS = {
    "parquet": {},
    "csv": {**_CSV_OPTIONS, "multiLine": True, "nullValue": "\x00"},
    "text": {"wholetext": True},
}

# A spreadsheet holds 1,048,576 rows, one of which is the header.
_MAX_ROWS_PER_SHEET = 1_048_575

_COMPACTION_LAYER_THRESHOLD = 6
_BYTES_PER_COMPACTED_FILE = 32 << 20

# Holds one folder per version of the CSV tables, so a table's own folder never mixes versions.
_SHEETS_DIR = "editions"

# Holds table versions that were moved to free their path next to an unchanged sibling table.
_ARCHIVE_DIR = "_archive"


class _TableEntry(NamedTuple):
    """A table's entry in the manifest. ``paths`` are its folders within the store, oldest first.

    Rows with equal ``keys`` are either aggregated using ``measures`` or removed by equality
    deletes: ``hides`` maps a layer to the folder holding the keys it deletes from earlier layers.
    """

    file_format: str
    schema: str
    paths: list[str]
    keys: Sequence[str] = ()
    hides: Mapping[str, str] = {}
    measures: Mapping[str, Sql] = {}


def _is_in_partitions(path: str, partitions: Sequence[object]) -> bool:
    return path.endswith(tuple(f"/part={partition}" for partition in partitions))


def _new_staging_path() -> str:
    return f"_drafts/{uuid.uuid4().hex}"


def _manifest_path(version: int) -> str:
    return f"_editions/{version:010}.json"


class Store:
    """A snapshot of the named tables in one folder, as of when it was opened or last revised."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.folder = Folder(spark, location)
        self.edition = 0
        self._refresh()

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def read(self, name: str, partitions: Sequence[object] | None = None) -> DataFrame:
        """Read table ``name``, or only the given ``partitions`` of a partitioned table."""
        return self._fold(self._select(name, partitions))

    def read_alike(self, names: Sequence[str]) -> list[DataFrame]:
        """Read several tables that have no delta layers, using one scan per distinct schema."""
        tables_by_schema: dict[str, _TableEntry] = {}
        for table in map(self._select, names):
            tables_by_schema.setdefault(
                table.schema, table._replace(paths=[])
            ).paths.extend(table.paths)
        return [self._scan(table) for table in tables_by_schema.values()]

    def size(self, name: str, partitions: Sequence[object] | None = None) -> int:
        """Return the stored size in bytes of table ``name``, or of the given ``partitions``."""
        return sum(map(self.folder.size, self._select(name, partitions).paths))

    def locations(self, name: str) -> list[str]:
        """Return the folders that make up the current version of table ``name``."""
        return [self.folder.locate(path) for path in self._select(name).paths]

    def superseded(self) -> list[str]:
        """List unreferenced folders, which a retention job may delete while no job is running."""
        tables = self.tables.values()
        paths = (
            path for table in tables for path in (*table.paths, *table.hides.values())
        )
        referenced = {path.partition("/part=")[0] for path in paths}
        versions = self.folder.children(_SHEETS_DIR)
        candidates = {
            f"{_SHEETS_DIR}/{version}/{name}"
            for version in versions
            for name in self.tables
        }
        for name in (*self.tables, _ARCHIVE_DIR):
            candidates.update(f"{name}/{child}" for child in self.folder.children(name))
        return sorted(
            map(self.folder.locate, filter(self.folder.exists, candidates - referenced))
        )

    def replace(self, **tables: DataFrame) -> None:
        """Overwrite the named tables in one atomic commit."""
        with self.revise() as revision:
            for name, df in tables.items():
                revision.replace(name, df)

    @contextmanager
    def revise(self) -> Iterator["Revision"]:
        """Open a transaction whose writes run concurrently and commit atomically on exit."""
        self._refresh()
        with ActionPool(self.spark) as pool:
            revision = Revision(self, pool)
            yield revision
        tables = self.tables | {
            name: future.result() for name, future in revision.writes.items()
        }
        manifest = {
            "tables": {name: table._asdict() for name, table in tables.items()},
            "notes": self.notes | revision.notes,
        }
        manifest_path = _manifest_path(self.edition + 1)
        self.folder.create_text(manifest_path, json.dumps(manifest, indent=1))
        self.edition, self.tables, self.notes = (
            self.edition + 1,
            tables,
            manifest["notes"],
        )
        log.info(
            "committed %s to %s",
            ", ".join(revision.writes),
            self.folder.locate(manifest_path),
        )

    def _refresh(self) -> None:
        # Version numbers have no gaps, so exponential search finds the latest without a listing.
        while self.folder.exists(_manifest_path(self.edition + 1)):
            step = 1
            while self.folder.exists(_manifest_path(self.edition + 2 * step)):
                step *= 2
            self.edition += step
        manifest_json = (
            self.folder.read_text(_manifest_path(self.edition))
            if self.edition
            else "{}"
        )
        manifest = json.loads(manifest_json)
        self.tables = {
            name: _TableEntry(**table)
            for name, table in manifest.get("tables", {}).items()
        }
        self.notes: dict[str, Any] = manifest.get("notes", {})

    def _select(
        self, name: str, partitions: Sequence[object] | None = None
    ) -> _TableEntry:
        if name not in self:
            raise InputError(f"no table has been written at {self.folder.locate(name)}")
        table = self.tables[name]
        return table._replace(
            paths=[
                path
                for path in table.paths
                if partitions is None or _is_in_partitions(path, partitions)
            ]
        )

    def _fold(self, table: _TableEntry) -> DataFrame:
        """Merge the layers of ``table`` on read, applying its aggregations or deletes."""
        if table.measures and len(table.paths) > 1:
            return summarize(self._scan(table), table.keys, **table.measures)
        if not any(path in table.hides for path in table.paths[1:]):
            return self._scan(table)

        layer_dfs, delete_dfs = [], []
        for index, path in enumerate(table.paths):
            layer_dfs.append(
                with_columns(
                    self._scan(table._replace(paths=[path])), _layer=str(index)
                )
            )
            if index and path in table.hides:
                key_aliases = {f"_hidden_{key}": key for key in table.keys}
                delete_dfs.append(
                    project(
                        self._hidden_keys(table, [path]),
                        **key_aliases,
                        _below=str(index),
                    )
                )
        keys_match = " AND ".join(f"{key} <=> _hidden_{key}" for key in table.keys)
        is_deleted = F.expr(f"{keys_match} AND _layer < _below")
        return (
            union_by_name(*layer_dfs)
            .join(union_by_name(*delete_dfs), is_deleted, "anti")
            .drop("_layer")
        )

    def _hidden_keys(self, table: _TableEntry, layers: Sequence[str]) -> DataFrame:
        delete_paths = [table.hides[layer] for layer in layers if layer in table.hides]
        return (
            self._scan(table._replace(paths=delete_paths))
            .select(*table.keys)
            .distinct()
        )

    def _scan(self, table: _TableEntry) -> DataFrame:
        if not table.paths:
            return self.spark.createDataFrame([], table.schema).limit(0)
        return self.spark.read.load(
            [self.folder.locate(path) for path in table.paths],
            format=table.file_format,
            schema=table.schema,
            recursiveFileLookup=True,
            **_READ_OPTIONS[table.file_format],
        )


class Revision:
    """A store transaction with at most one write per table. ``notes`` are committed with it."""

    def __init__(self, store: Store, pool: ActionPool):
        self._store = store
        self._pool = pool
        self.writes: dict[str, Future[_TableEntry]] = {}
        self.notes: dict[str, Any] = {}
        self._edition = self._new_path(_SHEETS_DIR)

    def replace(self, name: str, df: DataFrame, by: str | None = None) -> None:
        """Overwrite the table with ``df``, partitioned by column ``by`` if given."""
        self._start(name, lambda: self._write(name, df, by))

    def replace_csv(
        self,
        names: Sequence[str],
        df: DataFrame,
        sort_columns: Sequence[str] = (),
        beside: str | None = None,
    ) -> None:
        """Overwrite the tables ``names`` with ``df``, as spreadsheet-compatible CSV files.

        Each row is routed to the table named in its ``_table`` column. Each file is sorted by
        ``sort_columns``, which are not written; all other columns are strings. Users browse these
        files without the manifest, so a table's folder is published atomically and holds a single
        version. With ``beside="lines"``, table ``a/b/scores`` is written next to the current
        version of table ``a/b/lines``.
        """
        folder = self._store.folder
        columns = df.drop("_table", *sort_columns).columns
        staging_path = _new_staging_path()
        target_paths = [self._browsed_path(name, beside) for name in names]
        table_index_expr = case_when(
            *((f"_table = {literal(name)}", str(i)) for i, name in enumerate(names))
        )

        def write_to_staging() -> None:
            sorted_df = with_columns(df, _table=table_index_expr).sortWithinPartitions(
                "_table", *sort_columns
            )
            first_column = columns[0]
            output_df = sorted_df.drop(*sort_columns).withColumnRenamed(
                first_column, _BYTE_ORDER_MARK + first_column
            )
            output_df.write.partitionBy("_table").option(
                "maxRecordsPerFile", _MAX_ROWS_PER_SHEET
            ).csv(
                folder.locate(staging_path),
                ignoreLeadingWhiteSpace=False,
                ignoreTrailingWhiteSpace=False,
                **_CSV_OPTIONS,
            )

        def publish_table(table_index: int) -> _TableEntry:
            staging_future.result()
            partition_path = f"{staging_path}/_table={table_index}"
            target_path = target_paths[table_index]
            if not folder.exists(partition_path):
                folder.create_text(
                    f"{partition_path}/empty.csv",
                    f"{_BYTE_ORDER_MARK}{','.join(columns)}\n",
                )
            self._deliver(partition_path, target_path)
            return _TableEntry(
                "csv", to_ddl(dict.fromkeys(columns, "string")), [target_path]
            )

        staging_future = self._pool.start(write_to_staging)
        for i, name in enumerate(names):
            self._start(name, partial(publish_table, i))

    def replace_page(self, name: str, html: str, beside: str | None = None) -> None:
        """Overwrite table ``name`` with an HTML page as its only row, published like a CSV table."""
        staging_path = _new_staging_path()
        target_path = self._browsed_path(name, beside)

        def write() -> _TableEntry:
            self._store.folder.create_text(f"{staging_path}/index.html", html)
            self._deliver(staging_path, target_path)
            return _TableEntry("text", "value string", [target_path])

        self._start(name, write)

    def replace_parts(
        self, name: str, df: DataFrame, by: str, partitions: Sequence[object]
    ) -> None:
        """Overwrite only the given ``partitions`` of column ``by``, such as countries or months."""

        def write() -> _TableEntry:
            new_entry = self._write(name, df, by)
            partition_paths = (
                f"{new_entry.paths[0]}/part={partition}" for partition in partitions
            )
            retained_paths = [
                path
                for path in self._paths(name)
                if not _is_in_partitions(path, partitions)
            ]
            return new_entry._replace(
                paths=[
                    *retained_paths,
                    *filter(self._store.folder.exists, partition_paths),
                ]
            )

        self._start(name, write)

    def share_parts(
        self,
        name: str,
        source_table: str,
        partitions: Sequence[object],
        columns: Sequence[str],
    ) -> None:
        """Expose ``partitions`` and ``columns`` of this revision's ``source_table`` as table ``name``."""

        def build_entry() -> _TableEntry:
            schema = dict(self.written(source_table).select(*columns).dtypes)
            paths = [
                path
                for path in self.writes[source_table].result().paths
                if _is_in_partitions(path, partitions)
            ]
            return _TableEntry("parquet", to_ddl(schema), paths)

        self._start(name, build_entry)

    def written(
        self, name: str, partitions: Sequence[object] | None = None
    ) -> DataFrame:
        """Wait for the pending write to table ``name`` and read it as it will be once committed."""
        table = self.writes[name].result()
        paths = [
            path
            for path in table.paths
            if partitions is None or _is_in_partitions(path, partitions)
        ]
        return self._store._fold(table._replace(paths=paths))

    def append(self, name: str, df: DataFrame) -> None:
        """Append ``df`` to the table."""
        self._start(name, lambda: self._add_layer(name, self._write(name, df)))

    def merge(
        self,
        name: str,
        df: DataFrame,
        keys: Sequence[str],
        outdated: DataFrame | None = None,
    ) -> None:
        """Upsert ``df`` by ``keys``. If given, ``outdated`` supplies the keys to delete instead."""

        def write() -> _TableEntry:
            new_entry = delete_entry = self._write(name, df)
            if outdated is not None and self._paths(name):
                delete_entry = self._write(name, outdated.select(*keys).distinct())
            deletes_by_layer = {new_entry.paths[0]: delete_entry.paths[0]}
            return self._add_layer(
                name, new_entry._replace(keys=list(keys), hides=deletes_by_layer)
            )

        self._start(name, write)

    def accumulate(
        self, name: str, df: DataFrame, keys: Sequence[str], /, **measures: Sql
    ) -> None:
        """Incrementally aggregate ``df`` into a table with one row per key.

        Each of ``measures`` aggregates the column of the same name and must be safe to reapply to
        its own partial results, like a sum or a maximum.
        """

        def write() -> _TableEntry:
            new_entry = self._write(name, summarize(df, keys, **measures))
            return self._add_layer(
                name, new_entry._replace(keys=list(keys), measures=measures)
            )

        self._start(name, write)

    def _add_layer(self, name: str, layer: _TableEntry) -> _TableEntry:
        """Return the table entry with ``layer`` added, compacting once there are too many layers.

        The oldest layer that is no larger than all later layers combined is merged with them.
        """
        existing = self._store.tables.get(name, layer._replace(paths=[]))
        if existing.keys and layer.keys and existing.keys != layer.keys:
            raise ValueError(
                f"table {name} is kept by {existing.keys}, not by {layer.keys}"
            )
        table = layer._replace(
            paths=existing.paths + layer.paths,
            keys=layer.keys or existing.keys,
            hides={**existing.hides, **layer.hides},
            measures=layer.measures or existing.measures,
        )
        if len(table.paths) <= _COMPACTION_LAYER_THRESHOLD:
            return table
        sizes = [self._store.folder.size(path) for path in table.paths]
        candidate_indexes = [
            index
            for index, size in enumerate(sizes[:-1])
            if size <= sum(sizes[index + 1 :])
        ]
        if not candidate_indexes:
            return table

        retained_paths = table.paths[: candidate_indexes[0]]
        paths_to_compact = table.paths[candidate_indexes[0] :]
        num_files = 1 + sum(sizes[candidate_indexes[0] :]) // _BYTES_PER_COMPACTED_FILE
        compacted_df = self._store._fold(
            table._replace(paths=paths_to_compact)
        ).coalesce(num_files)
        (compacted_path,) = self._write(name, compacted_df).paths
        deletes_by_layer = {
            path: table.hides[path] for path in retained_paths if path in table.hides
        }
        if retained_paths and table.hides:
            (deletes_by_layer[compacted_path],) = self._write(
                name, self._store._hidden_keys(table, paths_to_compact)
            ).paths
        return table._replace(
            paths=[*retained_paths, compacted_path], hides=deletes_by_layer
        )

    def _write(self, name: str, df: DataFrame, by: str | None = None) -> _TableEntry:
        path = self._new_path(name)
        writer = with_columns(df, part=by).write.partitionBy("part") if by else df.write
        writer.parquet(self._store.folder.locate(path))
        return _TableEntry("parquet", to_ddl(dict(df.dtypes)), [path])

    def _browsed_path(self, name: str, beside: str | None) -> str:
        """Return the publish path for ``name``: next to an unchanged sibling, else in this version."""
        parent, _, base_name = name.rpartition("/")
        sibling = f"{parent}/{beside}"
        if beside and sibling not in self.writes:
            if current_paths := self._paths(sibling) or self._paths(name):
                return f"{current_paths[0].rpartition('/')[0]}/{base_name}"
        return f"{self._edition}/{name}"

    def _deliver(self, staging_path: str, target_path: str) -> None:
        folder = self._store.folder
        if folder.exists(target_path):
            folder.put_in_place(
                target_path, f"{self._new_path(_ARCHIVE_DIR)}/{target_path}"
            )
        folder.put_in_place(staging_path, target_path)

    def _new_path(self, name: str) -> str:
        return f"{name}/{self._store.edition + 1:010}-{uuid.uuid4().hex[:8]}"

    def _paths(self, name: str) -> list[str]:
        return self._store.tables[name].paths if name in self._store else []

    def _start(self, name: str, write: Callable[[], _TableEntry]) -> None:
        if name in self.writes:
            raise ValueError(f"table {name} is already being changed")
        self.writes[name] = self._pool.start(write)
