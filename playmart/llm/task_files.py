"""Write files in formats that Spark has no writer for, tolerating task failures and retries."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext


def task_file_name(file_index: int, suffix: str) -> str:
    """Return the name of the current task's n-th file. Names sort by partition, then file index."""
    return f"{TaskContext.get().partitionId():07d}-{file_index:07d}{suffix}"


@contextmanager
def create_file(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so a retried task safely overwrites it.

    A failed attempt leaves a hidden dot file, which readers ignore.
    """
    filesystem, folder = pyarrow.fs.FileSystem.from_uri(folder_uri)
    temp_path = f"{folder}/.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as output:
        yield output
    filesystem.move(temp_path, f"{folder}/{name}")
