"""Helpers for reading files on executors: distributing this package and opening URIs."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import SparkSession

from playmart.sources.files import HadoopFileSystem
from playmart.sources.scratch import create_scratch_folder

_shipped_to, _shipping = WeakSet(), Lock()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to executors, so it only needs to be installed on the driver."""
    package = Path(__file__).resolve().parents[1]
    with _shipping:
        # If the package is not a directory, it is a --py-files archive that Spark distributes.
        if spark.sparkContext in _shipped_to or not package.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for source in package.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package.parent).as_posix(), source.read_bytes()
                )
        zip_path = f"{create_scratch_folder(spark, 'code')}/{package.name}-tasks.zip"
        HadoopFileSystem(spark, zip_path).write_bytes(zip_path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path)
        _shipped_to.add(spark.sparkContext)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, path = pyarrow.fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    return fs.open_input_file(path)
