"""Warehouse storage and catalog registration for the ``staging`` and ``dwh`` schemas."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from playmart.operators.codes import EMPTY_CODEBOOK, Codebook
from playmart.operators.columns import conform_to_schema
from playmart.schemas import BIGINT, CORE_TABLES, SCHEMA_NAMES, TEXT, TableSpec, columns
from playmart.sources import layouts
from playmart.sources.catalog import Catalog
from playmart.sources.files import HadoopFileSystem, compressed_writer
from playmart.sources.scratch import create_scratch_folder
from playmart.sources.tables import (
    Commit,
    Repartitioner,
    FolderWriter,
    PartitionedTable,
    SnapshotTable,
    VersionedFolder,
    create_empty_df,
    partition_of,
    extract_version,
)

_LAST_KEY_FILE = "_last_key.json"
_LISTING_SCHEMA = columns(
    schema_name=TEXT, table_name=TEXT, column_names=TEXT, row_count=BIGINT
)


class MissingTable(LookupError):
    """Raised when a required table has not been created."""


@dataclass(frozen=True)
class StagedWrite:
    """Rows staged inside the warehouse that can be moved into a table without copying."""

    folder: str | None

    def read(self, spark: SparkSession, spec: TableSpec) -> DataFrame:
        if self.folder is None:
            return create_empty_df(spark, spec.schema)
        return spark.read.schema(spec.schema).parquet(self.folder)


class Warehouse:
    """Tables under ``location``, one folder each, registered as ``staging.*`` and ``dwh.*``.

    The files are the source of truth and the catalog only references them, so a new session can
    reopen the warehouse whether or not its catalog is persistent. ``prefix`` is prepended to both
    schema names so that several warehouses can share a catalog.
    """

    def __init__(self, spark: SparkSession, location: str, prefix: str = ""):
        self.spark = spark
        self.prefix = prefix
        self.catalog = Catalog(spark, prefix)
        self.files = HadoopFileSystem(spark, location)
        self.location = self.files.absolute(location)
        self._tables: dict[str, VersionedFolder] = {}

    # Schemas and tables

    def create_schemas(self) -> None:
        # Dropping a schema deletes its folder, so give each a new one that holds no table data.
        for schema in SCHEMA_NAMES:
            self.catalog.create_schema(
                schema, self._path(f"{schema}._catalog/{uuid.uuid4().hex}")
            )

    def drop_schemas(self) -> None:
        """Drop both schemas and all their tables, including those from earlier sessions.

        Files written by this instance are deleted. Older ones become ``retired_folders``.
        """
        self.detach()
        for table in self._all_tables():
            table.drop()

    def create_tables(self, specs: Iterable[TableSpec] = CORE_TABLES) -> None:
        """Create any missing tables as empty tables with their declared schemas."""
        for spec in specs:
            if not self.exists(spec):
                self.replace(spec, StagedWrite(None))

    def drop_tables(self, specs: Iterable[TableSpec] = CORE_TABLES) -> None:
        for spec in specs:
            self.catalog.drop_table(spec.name)
            if spec.partitioned_by and spec.key:
                self.catalog.drop_table(f"{spec.name}_versions")
            self._versions(spec).drop()

    def reset(self) -> None:
        """Drop everything and recreate the seven core tables with no rows."""
        self.drop_schemas()
        self.create_schemas()
        self.create_tables()

    def attach(self) -> None:
        """Register the current version of each stored table in the catalog for SQL queries."""
        self.create_schemas()
        for name in self._stored_names():
            commit = VersionedFolder(self.files, self._path(name)).current()
            if commit and "partitioned_by" in commit.note:
                self._register_partitions(name, commit)
            elif commit:
                self._register(name, commit)

    def detach(self) -> None:
        """Drop both schemas and their entries from the catalog, keeping warehouse table files."""
        for schema in SCHEMA_NAMES:
            self.catalog.drop_schema(schema)

    # Reading

    def exists(self, spec: TableSpec) -> bool:
        return self._versions(spec).current() is not None

    def note(self, spec: TableSpec) -> dict:
        """Return the commit metadata from the table's latest replacement."""
        return self._versions(spec).note()

    def version(self, spec: TableSpec) -> int:
        """Return the table version, which increases on replace but not on append."""
        return self._commit(spec).version

    def revision(self, spec: TableSpec) -> str | None:
        """Return a token that changes whenever the table's data changes."""
        return self._snapshot(spec).revision()

    def table(self, spec: TableSpec) -> DataFrame:
        """Read a table by its qualified name."""
        if spec.partitioned_by:
            return self.partitioned(spec).read()
        self._register(spec.name, self._commit(spec))
        return self.catalog.table(spec.name)

    def table_with_hidden(self, spec: TableSpec) -> DataFrame:
        """Read a table, including its hidden metadata columns."""
        reader = self.spark.read.schema(spec.stored_schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(self._snapshot(spec).folder(self._commit(spec)))

    def on_days_of(self, spec: TableSpec, rows: DataFrame) -> DataFrame:
        """Read the days present in ``rows`` from a table stored by day, with hidden columns.

        Files for other days are pruned. In a bucketed table, row groups are skipped instead.
        """
        commit = self._commit(spec)
        days = [
            day for (day,) in rows.select(layouts.day_number(spec)).distinct().collect()
        ]
        if "mounted" in commit.note:
            return self.table_with_hidden(spec).filter(
                layouts.is_in_days(layouts.day_number(spec), days)
            )
        write_folders = self._snapshot(spec).writes(commit)
        return layouts.read_days(self.spark, self.files, spec, write_folders, days)

    def last_key(self, spec: TableSpec) -> int | None:
        """Return the high-water mark of an auto-increment key, using per-write metadata."""
        write_folders = self._snapshot(spec).writes(self._commit(spec))
        key_files = [f"{folder}/{_LAST_KEY_FILE}" for folder in write_folders]
        if all(map(self.files.exists, key_files)):
            keys = [
                json.loads(self.files.read_text(key_file)) for key_file in key_files
            ]
        else:
            keys = [self.table_with_hidden(spec).agg(F.max(spec.key)).first()[0]]
        keys.append(self.note(spec).get("last_key"))
        return max((key for key in keys if key is not None), default=None)

    def buckets(self, spec: TableSpec) -> int | None:
        """Return the table's bucket count, or None if it is not bucketed."""
        return self.note(spec).get("buckets")

    def stream(self, spec: TableSpec) -> DataFrame:
        """Stream a table's existing rows and later inserts. Replacements are not picked up."""
        reader = self.spark.readStream.schema(spec.schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(self._snapshot(spec).folder(self._commit(spec)))

    def partitioned(self, spec: TableSpec) -> PartitionedTable:
        """Return a day- or shard-partitioned table. SQL sees changes after the next ``attach``."""
        path = self._path(spec.name)
        return self._tables.setdefault(
            path, PartitionedTable(self.spark, self.files, path, spec)
        )

    def sql(self, query: str, schema: str = "dwh") -> DataFrame:
        """Run Spark SQL, resolving unqualified table names against ``schema``."""
        self.attach()
        return self.catalog.sql(query, schema)

    def describe(self) -> DataFrame:
        """Return the column names and row count of each catalog table in the two schemas."""
        summary_dfs = [create_empty_df(self.spark, _LISTING_SCHEMA)]
        for schema in SCHEMA_NAMES:
            for table in self.catalog.table_names(schema):
                df = self.catalog.table(f"{schema}.{table}")
                labels = map(F.lit, (schema, table, ",".join(df.columns)))
                summary_dfs.append(df.agg(*labels, F.count("*")))
        return reduce(DataFrame.union, summary_dfs)

    def retired_folders(self) -> list[str]:
        """List folders from earlier runs that are no longer referenced, for a retention job."""
        return [folder for table in self._all_tables() for folder in table.retired()]

    def folders(self, spec: TableSpec) -> list[str]:
        """List the folders that contain exactly the table's current files."""
        if spec.partitioned_by:
            return [
                f"{self._path(spec.name)}/{name}"
                for name in self.partitioned(spec).folders()
            ]
        return [self._snapshot(spec).folder(self._commit(spec))]

    def leftovers(self, *specs: TableSpec) -> list[str]:
        """List the tables' retired and uncommitted folders. Only valid while no job is writing."""
        tables = map(self._versions, specs)
        return [
            folder
            for table in tables
            for folder in table.retired() + table.unfinished()
        ]

    def abandoned_drafts(self) -> list[str]:
        """List staged folders orphaned by killed loads. Only valid while no load is running."""
        staging_path = f"{self.location}/staging"
        return [
            f"{staging_path}/{name}"
            for name in self.files.names(staging_path, "_draft-")
        ]

    # Writing

    def replace(
        self,
        spec: TableSpec,
        rows: DataFrame | StagedWrite,
        *,
        buckets: int | None = None,
        note: dict | None = None,
        codes: Codebook = EMPTY_CODEBOOK,
    ) -> None:
        """Atomically overwrite the table with ``rows``.

        With ``buckets``, a table that declares ``placed_by`` is bucketed by that column.
        ``codes`` dictionary-encodes values to shrink the shuffle; the files store decoded values.
        """
        layout = _layout(spec, buckets)
        writer = self._writer(spec, rows, layout.get("buckets"), codes=codes)
        self._register(
            spec.name, self._snapshot(spec).replace(writer, (note or {}) | layout)
        )

    def rewrite(
        self,
        spec: TableSpec,
        rows: DataFrame,
        repartitioner: Repartitioner | None = None,
    ) -> None:
        """Overwrite a table with rows read from it, preserving its metadata.

        Keeps the commit metadata and bucketing, the key high-water mark (so keys are never
        reused) and the batch names (so replaying a batch is still a no-op).
        """
        table = self._snapshot(spec)
        commit = self._commit(spec)
        metadata = {
            name: value for name, value in commit.note.items() if name != "mounted"
        }
        writer = self._writer(spec, rows, metadata.get("buckets"), repartitioner)
        batches = [folder.rsplit("/", 1)[1] for folder in table.writes(commit)[1:]]
        metadata["batches"] = sorted({*metadata.get("batches", ()), *batches})
        if spec.counts_up:
            metadata["last_key"] = self.last_key(spec)
        self._register(spec.name, table.replace(writer, metadata))

    def mount(self, spec: TableSpec, path: str) -> None:
        """Register existing Parquet files in place as the table's read-only contents."""
        absolute_path = HadoopFileSystem(self.spark, path).absolute(path)
        self._register(
            spec.name, self._snapshot(spec).mount(absolute_path, _layout(spec))
        )

    def insert(
        self,
        spec: TableSpec,
        rows: DataFrame | StagedWrite,
        column_list: Sequence[str] | None = None,
        *,
        batch: str | None = None,
        codes: Codebook = EMPTY_CODEBOOK,
    ) -> None:
        """Atomically append ``rows``, cast to the table's schema.

        Columns are matched to ``column_list`` by position if it is given, otherwise by name.
        Passing a ``batch`` name makes the call idempotent.
        """
        self.create_tables([spec])
        if column_list is not None:
            rows = conform_to_schema(rows, spec.schema, column_list)
        commit = self._commit(spec)
        writer = self._writer(spec, rows, commit.note.get("buckets"), codes=codes)
        self._snapshot(spec).append(writer, batch)
        self._register(spec.name, commit)
        self.catalog.refresh(spec.name)

    @contextmanager
    def split(
        self, rows: DataFrame, condition: Column
    ) -> Iterator[tuple[StagedWrite, StagedWrite]]:
        """Split ``rows`` in one pass into two staged writes: ``condition`` matches and the rest."""
        with self.files.new_folder(
            f"{self.location}/staging/_draft-{uuid.uuid4().hex}"
        ) as path:
            tagged_df = rows.withColumn("side", F.when(condition, 0).otherwise(1))
            compressed_writer(tagged_df).partitionBy("side").parquet(path)
            folders = (f"{path}/side=0", f"{path}/side=1")
            yield tuple(
                StagedWrite(folder if self.files.exists(folder) else None)
                for folder in folders
            )

    def prune(self, *specs: TableSpec) -> None:
        """Delete versions this instance wrote and replaced, for the given tables (default: all)."""
        for table in list(
            map(self._versions, specs) if specs else self._tables.values()
        ):
            table.prune()

    # Internals

    def _path(self, name: str) -> str:
        return f"{self.location}/{name.replace('.', '/', 1)}"

    def _snapshot(self, spec: TableSpec) -> SnapshotTable:
        if spec.partitioned_by:
            raise ValueError(f"{spec.name} is partitioned; use Warehouse.partitioned")
        path = self._path(spec.name)
        return self._tables.setdefault(path, SnapshotTable(self.files, path))

    def _versions(self, spec: TableSpec) -> VersionedFolder:
        return self.partitioned(spec) if spec.partitioned_by else self._snapshot(spec)

    def _commit(self, spec: TableSpec) -> Commit:
        commit = self._versions(spec).current()
        if commit is None:
            raise MissingTable(f"{spec.name} does not exist in {self.location}")
        return commit

    def _stored_names(self) -> list[str]:
        return [
            f"{schema}.{table}"
            for schema in SCHEMA_NAMES
            for table in self.files.names(f"{self.location}/{schema}")
            if not table.startswith("_")
        ]

    def _all_tables(self) -> list[VersionedFolder]:
        paths = map(self._path, self._stored_names())
        return [
            self._tables.get(path) or VersionedFolder(self.files, path)
            for path in paths
        ]

    def _writer(
        self,
        spec: TableSpec,
        rows: DataFrame | StagedWrite,
        buckets: int | None,
        repartitioner: Repartitioner | None = None,
        codes: Codebook = EMPTY_CODEBOOK,
    ) -> FolderWriter:
        if isinstance(rows, StagedWrite):
            if rows.folder:
                return partial(self.files.rename, rows.folder)
            return (
                partial(self._note_last_key, None)
                if spec.counts_up
                else self.files.make_folder
            )
        missing_cols = [
            name for name in spec.hidden.fieldNames() if name not in rows.columns
        ]
        typed_df = conform_to_schema(
            rows.withColumns(dict.fromkeys(missing_cols, F.lit(None))),
            spec.stored_schema,
        )
        repartitioned_df = layouts.arranged(
            typed_df, spec, buckets, repartitioner, codes
        )
        return partial(self._write, repartitioned_df, spec, buckets)

    def _write(
        self, rows: DataFrame, spec: TableSpec, buckets: int | None, folder: str
    ) -> None:
        observation = Observation()
        if spec.counts_up:
            rows = rows.observe(observation, F.max(spec.key).alias("last"))
        if buckets:
            self._write_buckets(rows, spec, buckets, folder)
        else:
            compressed_writer(rows).parquet(
                folder, partitionBy=layouts.DAY_COLUMN if spec.filed_by else None
            )
        if spec.counts_up:
            self._note_last_key(observation.get["last"], folder)

    def _note_last_key(self, key: int | None, folder: str) -> None:
        self.files.write_text(f"{folder}/{_LAST_KEY_FILE}", json.dumps(key))

    def _write_buckets(
        self, rows: DataFrame, spec: TableSpec, buckets: int, folder: str
    ) -> None:
        # Spark only supports bucketed writes to catalog tables, so use a temporary one.
        self.create_schemas()
        temp_table = self.catalog.name_of(f"{spec.name}_{uuid.uuid4().hex}")
        writer = (
            compressed_writer(rows).format("parquet").bucketBy(buckets, spec.placed_by)
        )
        if spec.filed_by:
            writer = writer.sortBy(layouts.DAY_COLUMN)
        writer.option("path", folder).saveAsTable(temp_table)
        self.spark.sql(f"DROP TABLE {temp_table}")

    def _register(self, name: str, commit: Commit) -> None:
        layout, clustering = commit.note, ""
        if "buckets" in layout:
            clustering = (
                f"CLUSTERED BY ({layout['placed_by']}) INTO {layout['buckets']} BUCKETS"
            )
        if not self.catalog.has_schema(name.split(".")[0]):
            self.create_schemas()
        folder = SnapshotTable(self.files, self._path(name)).folder(commit)
        self.catalog.point(name, folder, layout["columns"], clustering)

    def _register_partitions(self, name: str, commit: Commit) -> None:
        # A day can have one folder per write, so the write version is also a partition column.
        path, layout = self._path(name), commit.note
        partition_paths = {
            (extract_version(folder), partition_of(folder)): f"{path}/{folder}"
            for folder in commit.folders
        }
        column_ddl = f"{layout['columns']}, written_in string"
        backing_table = f"{name}_versions" if layout.get("key") else name
        self.catalog.point_partitions(
            backing_table,
            path,
            column_ddl,
            ["written_in", layout["partitioned_by"]],
            partition_paths,
        )
        if key := layout.get("key"):
            self.catalog.create_view(
                name,
                f"""SELECT * EXCEPT (written_in, age) FROM (
                    SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY written_in DESC) AS age
                    FROM {self.catalog.name_of(backing_table)}) WHERE age = 1""",
            )


@contextmanager
def scratch_warehouse(spark: SparkSession) -> Iterator[Warehouse]:
    """Yield a new warehouse in scratch space, with a unique schema prefix.

    It is detached from the catalog on exit; DataFrames read from it remain usable.
    """
    prefix = f"scratch_{uuid.uuid4().hex[:12]}_"
    warehouse = Warehouse(spark, create_scratch_folder(spark, "warehouse"), prefix)
    try:
        yield warehouse
    finally:
        warehouse.detach()


def _layout(spec: TableSpec, buckets: int | None = None) -> dict:
    """Build the commit metadata that a later session needs to register the table."""
    bucketing = (
        {"buckets": buckets, "placed_by": spec.placed_by}
        if buckets and spec.placed_by
        else {}
    )
    return {"columns": spec.column_ddl} | bucketing
