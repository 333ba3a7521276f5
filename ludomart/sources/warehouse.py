"""Versioned table storage using the write-audit-publish pattern.

Overwriting a Parquet folder deletes the old data before the new data exists. Instead, every write
goes to a new folder, and a small manifest lists each table's current folders, whose files contain
exactly that table's rows. A job that fails before publishing has no effect on readers, and tables
published together are updated atomically. If two writers conflict, the later one fails. Files are
never deleted.
"""

import json
from collections.abc import Collection, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from hashlib import sha256
from itertools import accumulate
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, pmod, xxhash64

from ludomart.operators import sieve
from ludomart.operators.joins import unmatched_rows
from ludomart.operators.profile import row_count
from ludomart.operators.rows import union_all
from ludomart.runtime.hadoop import Folder, iter_file_sizes
from ludomart.runtime.scratch import new_scratch_path
from ludomart.runtime.session import (
    run_concurrently,
    unsorted_writes,
    get_write_options,
)
from ludomart.sources import sql_names

DEFAULT_BUCKETS = 8
# Inputs up to this total file size are rebalanced so that each bucket is written as one file.
SMALL_TABLE_BYTES = 2**20

_BUCKET_COLUMN = "key_bucket"
_MAX_OPEN_BUCKETS = 16


class ConcurrentWriteError(RuntimeError):
    """Raised when another job published first. Nothing was committed, so it is safe to retry."""


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot, made up of the data in `folders`.

    A bucketed table has one folder per value of the hash of `bucket_by` modulo `buckets`. A version
    that appends to or partially replaces another records the parent version's folders in `base`.
    """

    table: str
    column_types: dict[str, str]
    storage_format: str
    partition_by: list[str]
    folders: list[str]
    bucket_by: str | None = None
    buckets: int = 1
    base: list[str] | None = field(default=None, compare=False)

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"`{name}` {dtype}" for name, dtype in self.column_types.items()
        )

    @property
    def home(self) -> str:
        """The parent folder of all versions of the table."""
        return self.table.replace(".", "/")

    def bucket(self) -> Column:
        """Return an expression that computes each row's bucket ID."""
        return pmod(xxhash64(self.bucket_by), lit(self.buckets))


class Warehouse:
    """A collection of tables named `layer.table`, stored under `<root>/<layer>/<table>/`.

    Without a `root`, the warehouse is temporary and lasts as long as the application.
    `partition_by` maps tables to their partition columns. `bucket_by` maps tables to the column
    that is hashed into `buckets` buckets, so that a merge reads and writes only the affected ones.
    With a `name`, every table is also registered in the Spark catalog as `<name>_<layer>.<table>`.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        storage_format: str = "parquet",
        partition_by: Mapping[str, Sequence[str]] | None = None,
        bucket_by: Mapping[str, str] | None = None,
        buckets: int = DEFAULT_BUCKETS,
        name: str | None = None,
    ):
        self.spark = spark
        self.root = root or new_scratch_path(spark, "warehouse")
        self.storage_format = storage_format
        self.partition_by = partition_by or {}
        self.bucket_by = bucket_by or {}
        self.buckets = buckets
        self._name = name
        self._manifests = Folder(spark.sparkContext, f"{self.root}/manifests")
        self._last_seen: dict[str, Any] = {
            "number": 0,
            "name": None,
            "tables": {},
            "notes": {},
        }

    def versions(self) -> dict[str, TableVersion]:
        """Return the current version of every published table."""
        return {
            name: TableVersion(**entry)
            for name, entry in self._manifest()["tables"].items()
        }

    def note(self, name: str, default: Any = None) -> Any:
        """Return the latest metadata value published under `name`, or `default`."""
        return self._manifest()["notes"].get(name, default)

    def find(self, table: str) -> DataFrame | None:
        """Read a table, or return None if it has not been published."""
        version = self.versions().get(table)
        return None if version is None else self.load(version)

    def find_near(self, table: str, rows: DataFrame) -> DataFrame | None:
        """Like `find`, but read only the buckets that `rows` hash to."""
        version = self.versions().get(table)
        return None if version is None else self.load(self._part_near(version, rows))

    def read(self, table: str) -> DataFrame:
        """Read the current snapshot of a table. Later writes do not affect the result."""
        (version,) = self._current([table])
        return (
            self.spark.table(self._register(version))
            if self._name
            else self.load(version)
        )

    def read_all(self, tables: Collection[str]) -> dict[str, DataFrame]:
        """Read multiple tables from one consistent snapshot."""
        return {version.table: self.load(version) for version in self._current(tables)}

    def load(self, version: TableVersion) -> DataFrame:
        """Load a staged or published table version."""
        reader = self.spark.read.format(version.storage_format).schema(version.schema)
        paths = self._paths(version.folders)
        if not (version.partition_by and paths):
            return reader.load(paths)
        # Spark discovers partitions under one folder at a time and puts partition columns last.
        return union_all(map(reader.load, paths)).select(*version.column_types)

    def overwrite(self, table: str, rows: DataFrame, **notes: Any) -> DataFrame:
        """Overwrite a table and return its new contents."""
        version = self.stage(table, rows)
        self.publish(version, **notes)
        return self.load(version)

    def stage(self, table: str, rows: DataFrame) -> TableVersion:
        """Write a new version containing only `rows`, invisible to readers until published."""
        layout = self._layout(table, rows)
        return replace(layout, folders=self._write(layout, rows))

    def stage_all(self, tables: Mapping[str, DataFrame]) -> dict[str, TableVersion]:
        """Stage multiple tables concurrently."""
        tasks = [partial(self.stage, table, df) for table, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, *tasks), strict=True))

    def appended(self, staged: TableVersion) -> TableVersion:
        """Return a version that appends the staged rows to the table's current rows, if any."""
        current = self.versions().get(staged.table) or replace(staged, folders=[])
        _require_matching_schema(current, staged.column_types)
        if staged.storage_format != current.storage_format:
            raise ValueError(f"{current.table} is stored as {current.storage_format}")
        if replace(staged, folders=current.folders) != current:
            raise ValueError(f"{current.table} has other partitions or buckets")
        return replace(
            current, folders=current.folders + staged.folders, base=current.folders
        )

    def stage_upsert(
        self,
        table: str,
        rows: DataFrame,
        key: Sequence[str],
        removed: DataFrame | None = None,
    ) -> TableVersion:
        """Stage an upsert of `rows`, which must be unique on `key`.

        Keys in `removed` are deleted. Only buckets with upserted or deleted keys are rewritten.
        An unbucketed table is bucketed by the first key column as part of the upsert.
        """
        current = self.versions().get(table) or self._layout(table, rows)
        _require_matching_schema(current, dict(rows.dtypes))
        keys_df = union_all(df.select(*key) for df in (rows, removed) if df is not None)
        affected = self._part_near(current, keys_df)
        layout = current
        if not current.bucket_by:
            layout = replace(current, bucket_by=key[0], buckets=self.buckets)
        elif current.folders and not affected.folders and rows.isEmpty():
            return replace(current, base=current.folders)
        existing_df = self.load(affected)
        anti_join = sieve.unmatched if self._is_large(existing_df) else unmatched_rows
        merged_df = anti_join(existing_df, keys_df, key).unionByName(rows)
        unchanged_folders = sorted(set(current.folders) - set(affected.folders))
        new_folders = self._write(
            layout, merged_df, may_be_none=bool(unchanged_folders)
        )
        return replace(
            layout, folders=unchanged_folders + new_folders, base=current.folders
        )

    def compact(self, table: str) -> None:
        """Rewrite a table into a new folder, since accumulated appends make it slow to open."""
        (current,) = self._current([table])
        folders = self._write(current, self.load(current))
        self.publish(replace(current, folders=folders, base=current.folders))

    def publish(self, *versions: TableVersion, **notes: Any) -> None:
        """Atomically commit staged versions together with the metadata in `notes`."""
        latest = self._manifest()
        for version in versions:
            if version.base not in (
                None,
                latest["tables"].get(version.table, {}).get("folders", []),
            ):
                raise ConcurrentWriteError(
                    f"{version.table} has changed since it was read"
                )
        entries = {
            version.table: asdict(replace(version, base=None)) for version in versions
        }
        manifest = {
            "number": latest["number"] + 1,
            "name": self._name or latest["name"],
            "tables": latest["tables"] | entries,
            "notes": latest["notes"] | notes,
        }
        if not self._manifests.claim(
            _manifest_name(manifest["number"]), json.dumps(manifest)
        ):
            raise ConcurrentWriteError(f"another job is writing to {self.root}")
        for version in versions:
            if manifest["name"] or self.spark.catalog.tableExists(
                self.sql_name(version.table)
            ):
                self._register(version)

    def sql_name(self, table: str) -> str:
        """Return a table's catalog name. An unnamed warehouse derives the prefix from its root."""
        prefix = self._name or self._manifest()["name"]
        if not prefix:
            prefix = f"ludomart_{sha256(self._manifests.sql_literal().encode()).hexdigest()[:12]}"
        return f"{prefix}_{table}"

    def register(self, tables: Collection[str]) -> None:
        """Register tables in the Spark catalog. `publish` then keeps their entries up to date."""
        for version in self._current(tables):
            self._register(version)

    def detail(self, table: str) -> DataFrame:
        """Return one row with the current version's format, file count, size and row count."""
        (version,) = self._current([table])
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        files_df = reader.load(self._paths(version.folders)).select("length")
        return union_all([files_df, row_count(self.load(version))]).select(
            lit(unqualified_name(table)).alias("table_name"),
            lit(version.storage_format).alias("storage_format"),
            count("length").alias("file_count"),
            coalesce(F.sum("length"), lit(0)).alias("size_bytes"),
            F.max("row_count").alias("row_count"),
        )

    def unused_folders(self) -> list[str]:
        """List table folders that were superseded or never published, for cleanup."""
        unused = set()
        for version in self.versions().values():
            active_parents = {path.rpartition("/")[0] for path in version.folders}
            for parent in {version.home} | active_parents:
                unused |= (
                    set(self._subfolders(parent))
                    - active_parents
                    - set(version.folders)
                )
        return self._paths(sorted(unused))

    def _current(self, tables: Collection[str]) -> list[TableVersion]:
        versions = self.versions()
        if missing := [table for table in tables if table not in versions]:
            raise LookupError(f"not published in {self.root}: {', '.join(missing)}")
        return [versions[table] for table in tables]

    def _layout(self, table: str, rows: DataFrame) -> TableVersion:
        """Build a version with no data folders. Existing bucketing is preserved on a rebuild."""
        partition_by = list(self.partition_by.get(table, ()))
        layout = TableVersion(
            table, dict(rows.dtypes), self.storage_format, partition_by, []
        )
        if table in self.bucket_by:
            return replace(
                layout, bucket_by=self.bucket_by[table], buckets=self.buckets
            )
        current = self.versions().get(table, layout)
        return replace(layout, bucket_by=current.bucket_by, buckets=current.buckets)

    def _part_near(self, version: TableVersion, rows: DataFrame) -> TableVersion:
        if not any(f"/{_BUCKET_COLUMN}=" in folder for folder in version.folders):
            return version
        bucket_ids = rows.select(version.bucket()).distinct().collect()
        bucket_dirs = {f"{_BUCKET_COLUMN}={bucket_id}" for (bucket_id,) in bucket_ids}
        matched = [
            folder
            for folder in version.folders
            if folder.rpartition("/")[2] in bucket_dirs
        ]
        return replace(version, folders=matched)

    def _write(
        self, layout: TableVersion, rows: DataFrame, may_be_none: bool = False
    ) -> list[str]:
        folder = f"{layout.home}/{uuid4().hex}"
        partition_by = layout.partition_by
        if layout.bucket_by:
            rows = rows.withColumn(_BUCKET_COLUMN, layout.bucket())
            partition_by = [_BUCKET_COLUMN, *partition_by]
            if not self._is_large(rows):
                rows = rows.hint("rebalance", _BUCKET_COLUMN)
        unsorted_context = unsorted_writes(
            rows.sparkSession, min(layout.buckets, _MAX_OPEN_BUCKETS)
        )
        path = f"{self.root}/{folder}"
        file_format = layout.storage_format
        with unsorted_context if partition_by else nullcontext():
            rows.write.save(
                path,
                file_format,
                partitionBy=partition_by,
                **get_write_options(file_format),
            )
        bucket_folders = self._subfolders(folder) if layout.bucket_by else []
        return bucket_folders if bucket_folders or may_be_none else [folder]

    def _is_large(self, rows: DataFrame) -> bool:
        file_sizes = iter_file_sizes(self.spark.sparkContext, rows.inputFiles())
        return any(
            total_bytes > SMALL_TABLE_BYTES for total_bytes in accumulate(file_sizes)
        )

    def _subfolders(self, folder: str) -> list[str]:
        names = Folder(self.spark.sparkContext, f"{self.root}/{folder}").names()
        return sorted(f"{folder}/{name}" for name in names if name != "_SUCCESS")

    def _register(self, version: TableVersion) -> str:
        name = self.sql_name(version.table)
        file_format = version.storage_format
        sql_names.create_database(
            self.spark, name, f"{self.root}/{version.table.split('.')[0]}"
        )
        paths = self._paths(version.folders)
        if version.partition_by:
            sql_names.register_partitioned_view(
                self.spark, name, version.column_types, file_format, paths
            )
        else:
            path_glob = (
                f"{self.root}/{{{','.join(version.folders)}}}"
                if paths[1:]
                else paths[0]
            )
            sql_names.register_external_table(
                self.spark, name, version.schema, file_format, path_glob
            )
        return name

    def _paths(self, folders: list[str]) -> list[str]:
        return [f"{self.root}/{folder}" for folder in folders]

    def _manifest(self) -> dict[str, Any]:
        """Return the latest manifest.

        Manifest numbers are contiguous, so exponential search finds it without a directory listing.
        """
        manifest = self._last_seen
        number, step = manifest["number"], 1
        while step:
            if self._manifests.has(_manifest_name(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        if number > manifest["number"]:
            self._last_seen = manifest = json.loads(
                self._manifests.claimed(_manifest_name(number))
            )
        return manifest


def unqualified_name(table: str) -> str:
    """Return the table name without its layer prefix."""
    return table.rpartition(".")[2]


def _manifest_name(number: int) -> str:
    return f"{number:012}"


def _require_matching_schema(
    current: TableVersion, column_types: dict[str, str]
) -> None:
    if differences := sorted(current.column_types.items() ^ column_types.items()):
        raise ValueError(
            f"the new rows and {current.table} differ in the columns {differences}"
        )
