"""Versioned Parquet tables with atomic commits, so an interrupted job cannot corrupt them.

Overwriting Parquet in place deletes the old rows before the new ones exist. Here every change
is an ordinary Spark write into a new folder, ``version=N``, followed by a small commit file
that lists the table's current folders. A version without a commit file is incomplete and is
ignored. Concurrent writes to the same table are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import asdict, dataclass, field
from itertools import takewhile
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from playmart.operators.columns import conform_to_schema
from playmart.schemas import TableSpec
from playmart.sources.files import HadoopFileSystem, OwnedFolder, compressed_writer

_COMMIT_FILE = "_commit.json"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
MAX_FOLDERS_PER_PARTITION = 16

FolderWriter = Callable[[str], None]
Partition = str | None
# Custom repartitioning applied before a write, in place of Spark's rebalance hint.
Repartitioner = Callable[[DataFrame], DataFrame]


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    null_columns = [
        F.lit(None).cast(column.dataType).alias(column.name) for column in schema
    ]
    return spark.range(0).select(*null_columns).filter(F.lit(False))


@dataclass(frozen=True)
class Commit:
    """A committed table version, with its data folders and writer-supplied metadata (``note``)."""

    version: int
    folders: list[str]
    note: dict = field(default_factory=dict)
    dropped: bool = False


class VersionedFolder:
    """Manages the numbered versions and commit history under a table path."""

    def __init__(self, files: HadoopFileSystem, path: str):
        self.files = files
        self.path = path
        self._written: dict[str, OwnedFolder] = {}

    def history(self) -> Iterator[Commit]:
        """Return the commits since the table was last created, newest first."""
        return takewhile(lambda commit: not commit.dropped, self._commits())

    def current(self) -> Commit | None:
        """Return the latest commit, or None if the table was never created or has been dropped."""
        return next(self.history(), None)

    def note(self) -> dict:
        current = self.current()
        return current.note if current else {}

    def drop(self) -> None:
        if self.current():
            self._publish(self.files.make_folder, lambda _name: [], {}, dropped=True)
        self.prune()

    def retired(self) -> list[str]:
        """List the folders that the table no longer references. They are safe to delete."""
        versions = self.files.names(self.path, "version=")
        return [f"{self.path}/{name}" for name in self._unread(versions)]

    def unfinished(self) -> list[str]:
        """List the folders of interrupted or in-progress writes since the last commit."""
        latest = _version_name(next((commit.version for commit in self._commits()), 0))
        uncommitted = [
            name for name in self.files.names(self.path, "version=") if name > latest
        ]
        return [
            f"{self.path}/{name}"
            for name in uncommitted + self.files.names(self.path, "pending-")
        ]

    def prune(self) -> None:
        """Delete unreferenced folders written by this instance, keeping those from earlier runs."""
        for name in self._unread(list(self._written)):
            version, _, partition = name.partition("/")
            if partition:
                self._written[version].remove_child(partition)
            else:
                self._written.pop(version).remove()

    def _unread(self, versions: list[str]) -> Iterator[str]:
        """Yield fully unreferenced ``versions``, and the unreferenced partitions of the rest."""
        latest = next(self._commits(), None) if versions else None
        if latest is None:
            return
        active = set(latest.folders)
        active_versions = {folder.split("/")[0] for folder in active}
        for version in versions:
            if version >= _version_name(latest.version) or version in active:
                continue
            if version not in active_versions:
                yield version
                continue
            children = (
                f"{version}/{name}"
                for name in self.files.names(f"{self.path}/{version}")
            )
            yield from (
                name for name in children if name.count("=") == 2 and name not in active
            )

    def _commits(self) -> Iterator[Commit]:
        for name in reversed(self.files.names(self.path, "version=")):
            commit_file = f"{self.path}/{name}/{_COMMIT_FILE}"
            if self.files.exists(commit_file):
                yield Commit(**json.loads(self.files.read_text(commit_file)))

    def _publish(
        self,
        write_fn: FolderWriter,
        get_active_folders: Callable[[str], list[str]],
        note: dict,
        dropped: bool = False,
    ) -> Commit:
        version_names = self.files.names(self.path, "version=")
        version = int(version_names[-1].split("=")[1]) + 1 if version_names else 1
        folder = self.files.new_folder(f"{self.path}/{_version_name(version)}")
        self._written[_version_name(version)] = folder
        write_fn(folder.path)
        commit = Commit(
            version, get_active_folders(_version_name(version)), note, dropped
        )
        self.files.write_text(
            f"{folder.path}/{_COMMIT_FILE}", json.dumps(asdict(commit))
        )
        return commit


class SnapshotTable(VersionedFolder):
    """A table stored in a single folder, which a catalog can use as the table location."""

    def replace(self, write_fn: FolderWriter, note: dict | None = None) -> Commit:
        """Overwrite the table with the files that ``write_fn`` writes to the given folder."""
        return self._publish(write_fn, lambda name: [name], note or {})

    def mount(self, path: str, note: dict) -> Commit:
        """Point the table at external files, which are never modified or deleted."""
        return self.replace(self.files.make_folder, note | {"mounted": path})

    def append(self, write_fn: FolderWriter, batch: str | None = None) -> None:
        """Append files as a new subfolder, published with a single rename.

        An already appended ``batch`` is skipped, so replays are idempotent. Batches whose folders
        have been compacted are tracked under ``batches`` in the commit metadata.
        """
        commit = self.current() or self.replace(self.files.make_folder)
        if "mounted" in commit.note:
            raise ValueError(
                f"{self.path} is mounted for reading only; replace it to add rows"
            )
        batch_name = f"batch-{quote(batch or uuid.uuid4().hex, safe='')}"
        target_path = f"{self.folder(commit)}/{batch_name}"
        if batch_name not in commit.note.get("batches", ()) and not self.files.exists(
            target_path
        ):
            with self.files.new_folder(
                f"{self.path}/pending-{uuid.uuid4().hex}"
            ) as pending_path:
                write_fn(pending_path)
                self.files.rename(pending_path, target_path)

    def folder(self, commit: Commit) -> str:
        return commit.note.get("mounted") or f"{self.path}/{commit.folders[0]}"

    def writes(self, commit: Commit) -> list[str]:
        """List the commit's base folder and the folder of each batch appended to it."""
        folder = self.folder(commit)
        return [
            folder,
            *(f"{folder}/{name}" for name in self.files.names(folder, "batch-")),
        ]

    def revision(self) -> str | None:
        """Return a token that changes on every overwrite or append."""
        current = self.current()
        return (
            current
            and f"{current.version}.{len(self.files.names(self.folder(current)))}"
        )


class PartitionedTable(VersionedFolder):
    """A table partitioned by day or shard, whose partitions can be updated independently.

    Partitions are identified by their value as a string, or by None for the null partition.
    """

    def __init__(
        self, spark: SparkSession, files: HadoopFileSystem, path: str, spec: TableSpec
    ):
        super().__init__(files, path)
        self.spark = spark
        self.spec = spec

    def folders(self) -> list[str]:
        current = self.current()
        return current.folders if current else []

    def partitions(self) -> set[Partition]:
        return {partition_of(folder) for folder in self.folders()}

    def count_by_partition(self, df: DataFrame) -> dict[Partition, int]:
        """Count the rows of ``df`` per table partition."""
        counts_df = df.groupBy(self.spec.partitioned_by).count()
        return dict(counts_df.select(counts_df[0].cast("string"), "count").collect())

    def partitions_in(self, df: DataFrame) -> set[Partition]:
        """Return the distinct partition values in ``df``."""
        return set(self.count_by_partition(df))

    def within(self, partitions: set[Partition], value: Column | None = None) -> Column:
        """Return whether ``value`` (the partition column by default) is in ``partitions``."""
        column = self.spec.schema[self.spec.partitioned_by]
        values = F.from_json(
            F.lit(json.dumps(sorted(partitions - {None}))), "array<string>"
        )
        value = F.col(column.name) if value is None else value
        is_listed = F.array_contains(values.cast(ArrayType(column.dataType)), value)
        return F.coalesce(is_listed, F.lit(None in partitions))

    def splintered(
        self, max_folders: int = MAX_FOLDERS_PER_PARTITION
    ) -> set[Partition]:
        """Return partitions fragmented across more than ``max_folders`` folders by small writes."""
        folder_counts = Counter(map(partition_of, self.folders()))
        return {
            partition
            for partition, count in folder_counts.items()
            if count > max_folders
        }

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the current rows. If ``partitions`` is given, others are pruned before listing."""
        df = self.read_with_superseded(partitions)
        return self.spec.current_rows(df) if self.spec.current_rows else df

    def read_with_superseded(
        self, partitions: Iterable[Partition] | None = None
    ) -> DataFrame:
        return self.read_folders(self._folders_of(partitions))

    def read_folders(self, folders: list[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, self.spec.schema)
        reader = self.spark.read.schema(self.spec.schema).option("basePath", self.path)
        df = reader.parquet(*[f"{self.path}/{folder}" for folder in folders])
        return df.select(*self.spec.column_names)

    def _folders_of(self, partitions: Iterable[Partition] | None) -> list[str]:
        if partitions is None:
            return self.folders()
        selected = set(partitions)
        return [folder for folder in self.folders() if partition_of(folder) in selected]

    def write(
        self,
        df: DataFrame,
        replacing: Iterable[Partition] = (),
        note: dict | None = None,
        repartitioner: Repartitioner | None = None,
    ) -> Commit:
        """Append ``df`` and overwrite the partitions in ``replacing`` in one atomic commit."""
        column = self.spec.partitioned_by
        overwritten = set(replacing)
        retained = [
            folder
            for folder in self.folders()
            if partition_of(folder) not in overwritten
        ]
        typed_df = conform_to_schema(df, self.spec.schema)
        # Rebalancing coalesces a small partition into one file and splits a skewed one into many.
        output_df = (
            repartitioner(typed_df)
            if repartitioner
            else typed_df.hint("rebalance", column)
        )
        writer = compressed_writer(output_df).partitionBy(column)

        def get_active_folders(version_name: str) -> list[str]:
            partition_folders = self.files.names(
                f"{self.path}/{version_name}", f"{column}="
            )
            return retained + [
                f"{version_name}/{subfolder}" for subfolder in partition_folders
            ]

        layout = {
            "columns": self.spec.column_ddl,
            "partitioned_by": column,
            "key": self.spec.key,
        }
        return self._publish(writer.parquet, get_active_folders, (note or {}) | layout)

    def rewrite(
        self,
        df: DataFrame,
        partitions: Iterable[Partition],
        repartitioner: Repartitioner | None = None,
    ) -> Commit:
        """Rewrite ``partitions`` from their own rows, keeping metadata. No rows count as added."""
        return self.write(df, partitions, self.note() | {"added": False}, repartitioner)


def partition_of(folder: str) -> Partition:
    """Extract the partition value from a partition folder's path."""
    value = folder.rsplit("=", 1)[1]
    return None if value == NULL_PARTITION else value


def extract_version(folder: str) -> str:
    """Extract the zero-padded version string from a partition folder's path."""
    return folder.split("/")[0].removeprefix("version=")


def get_added_folders(commit: Commit) -> list[str]:
    """Return the folders added by ``commit``, excluding those from earlier versions."""
    return [
        folder
        for folder in commit.folders
        if int(extract_version(folder)) == commit.version
    ]


def _version_name(version: int) -> str:
    return f"version={version:09d}"
