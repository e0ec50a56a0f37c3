"""File system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from urllib.parse import quote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

CODEC_SETTING = "spark.sql.parquet.compression.codec"


def compressed_writer(df: DataFrame) -> DataFrameWriter:
    """Return ``df.write`` with Zstandard compression, unless the session sets a Parquet codec.

    Spark's default, Snappy, only encodes repeats, so it barely shrinks IDs, timestamps and names.
    """
    return df.write.option(
        "compression", df.sparkSession.conf.get(CODEC_SETTING, "zstd")
    )


class HadoopFileSystem:
    """Wrapper around the Hadoop FileSystem for ``path``, using the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._gateway = spark.sparkContext._gateway
        self._hadoop = spark._jvm.org.apache.hadoop
        self._path = self._hadoop.fs.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._path(path).getFileSystem(self._settings)

    def absolute(self, path: str) -> str:
        """Return the fully qualified ``path``, so that it resolves the same way on every node."""
        return self._fs.makeQualified(self._path(path)).toString()

    def arrow_uri(self, path: str) -> str:
        """Return ``path`` as a PyArrow file system URI, for tasks that open files directly."""
        return quote(self.absolute(path), safe=":/@").replace("s3a://", "s3://", 1)

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def names(self, directory: str, prefix: str = "") -> list[str]:
        """Return sorted entry names starting with ``prefix``; empty if ``directory`` is missing."""
        if not self.exists(directory):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._path(directory))
        )
        return sorted(name for name in names if name.startswith(prefix))

    def in_groups(self, directory: str, max_files: int) -> Iterator[list[str]]:
        """Split a directory tree into batches of paths, each with at most ``max_files`` files."""
        batch, total = [], 0
        for path, file_count in self._subtrees(directory, max_files):
            if total + file_count > max_files:
                yield batch
                batch, total = [], 0
            batch.append(path)
            total += file_count
        if batch:
            yield batch

    def _subtrees(self, path: str, max_files: int) -> Iterator[tuple[str, int]]:
        file_count = self._fs.getContentSummary(self._path(path)).getFileCount()
        if file_count <= max_files:
            yield path, file_count
            return
        # Skip hidden and metadata entries, as Spark's readers do.
        for name in self.names(path):
            if not name.startswith((".", "_")):
                yield from self._subtrees(f"{path}/{name}", max_files)

    def parts(self, directory: str) -> list[str]:
        """Return the paths of the Spark part files in a directory, in partition order."""
        names = sorted(
            self.names(directory, "part-"), key=lambda name: int(name.split("-")[1])
        )
        return [f"{directory}/{name}" for name in names]

    def set_modified(self, path: str, epoch_ms: int) -> None:
        self._fs.setTimes(self._path(path), epoch_ms, -1)

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def make_empty_folder(self, path: str) -> None:
        """Create an output directory, failing if it exists and is not empty."""
        if self.names(path):
            raise FileExistsError(f"{path} is not empty")
        self.make_folder(path)

    def touch(self, path: str) -> None:
        """Create an empty file, failing if ``path`` already exists."""
        self._fs.create(self._path(path), False).close()

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, data: bytes) -> None:
        """Write a small new file atomically."""
        stream = self._fs.create(self._path(f"{path}.part"), False)
        try:
            stream.write(bytearray(data))
        finally:
            stream.close()
        self.rename(f"{path}.part", path)

    def concatenate(self, sources: list[str], target: str) -> None:
        """Concatenate ``sources`` in order into ``target``, which can be on any file system.

        Writes to a sibling temp directory and renames, so a failure leaves an existing file intact.
        """
        target_path = self._path(target)
        target_fs = target_path.getFileSystem(self._settings)
        if target_fs.isDirectory(target_path):
            raise IsADirectoryError(target)
        temp_dir = self._path(
            target_fs.makeQualified(target_path).getParent(), f".{uuid.uuid4().hex}"
        )
        with OwnedFolder(temp_dir.toString(), target_fs, self._path):
            temp_file = self._path(temp_dir, "draft")
            self._copy(sources, target_fs.create(temp_file, False))
            # Some file systems require an explicit OVERWRITE to rename onto an existing file.
            if not target_fs.rename(temp_file, target_path):
                overwrite = self._gateway.new_array(self._hadoop.fs.Options.Rename, 1)
                overwrite[0] = self._hadoop.fs.Options.Rename.OVERWRITE
                context = self._hadoop.fs.FileContext.getFileContext(
                    target_fs.getUri(), self._settings
                )
                context.rename(temp_file, target_path, overwrite)

    def _copy(self, sources: list[str], output) -> None:
        try:
            for source in sources:
                stream = self._fs.open(self._path(source))
                try:
                    self._hadoop.io.IOUtils.copyBytes(
                        stream, output, self._settings, False
                    )
                finally:
                    stream.close()
        finally:
            output.close()

    def rename(self, source: str, target: str) -> None:
        """Move a file or directory, failing if ``target`` already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        self._fs.mkdirs(self._path(target).getParent())
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def new_folder(self, path: str) -> OwnedFolder:
        """Claim a path that does not exist yet, for the caller to fill."""
        if self.exists(path):
            raise FileExistsError(path)
        return OwnedFolder(path, self._fs, self._path)


class OwnedFolder:
    """A directory created by the current run. The library never deletes any other directory."""

    def __init__(self, path: str, file_system, hadoop_path):
        self.path = path
        self._fs = file_system
        self._path = hadoop_path

    def remove(self) -> None:
        self._fs.delete(self._path(self.path), True)

    def remove_child(self, name: str) -> None:
        self._fs.delete(self._path(f"{self.path}/{name}"), True)

    def remove_at_exit(self) -> None:
        self._fs.mkdirs(self._path(self.path))
        self._fs.deleteOnExit(self._path(self.path))

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *_exc_info) -> None:
        self.remove()
