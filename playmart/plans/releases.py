"""Atomically publish a rebuilt star schema on storage that cannot rename folders.

Each build writes its five tables to a new, unpublished folder. A marker file then commits that
folder as the next release. Tables are never moved, copied or modified afterwards, so readers keep
a consistent snapshot for as long as they need it, and an interrupted build is never visible.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from playmart.operators.columns import conform_to_schema
from playmart.operators.sizing import estimate_bytes
from playmart.plans import star
from playmart.schemas import STAR_TABLES
from playmart.session import run_concurrently
from playmart.sources.files import HadoopFileSystem, compressed_writer
from playmart.sources.warehouse import MissingTable

_SPECS = {spec.table_name: spec for spec in STAR_TABLES}
_FINISHED_FILE = "_finished"


@dataclass(frozen=True)
class Release:
    """A published snapshot of the star schema."""

    spark: SparkSession
    number: int
    folder: str

    def tables(self) -> dict[str, DataFrame]:
        return {name: _read(self.spark, self.folder, name) for name in _SPECS}


def open_release(spark: SparkSession, location: str) -> Release:
    """Open the latest release under ``location``, a path or URI."""
    fs = HadoopFileSystem(spark, location)
    if not (release_no := _latest_release_number(fs, location)):
        raise MissingTable(f"nothing is published in {location}")
    marker = fs.names(f"{location}/published", f"{release_no:09d}-")[0]
    return Release(spark, release_no, f"{location}/builds/{marker.partition('-')[2]}")


class ReleaseBuild:
    """An attempt to build the next release from events and a catalog. Only one may run at a time.

    Args:
        resume: continue an interrupted build, reusing its finished tables. ``events`` and
            ``catalog`` must contain the same rows as in that build. The build starts from scratch
            if their input files differ, or if a release has been published since.
    """

    def __init__(
        self, location: str, events: DataFrame, catalog: DataFrame, resume: bool = False
    ):
        self._spark = events.sparkSession
        self._location = location
        self._files = HadoopFileSystem(self._spark, location)
        fingerprint = _build_fingerprint(
            _latest_release_number(self._files, location), events, catalog
        )
        prior_builds = (
            self._files.names(f"{location}/builds", fingerprint) if resume else []
        )
        self._name = (
            prior_builds[0] if prior_builds else f"{fingerprint}-{uuid.uuid4().hex}"
        )
        self._folder = f"{location}/builds/{self._name}"
        self._waiting: dict[str, Callable[[], DataFrame]] = {
            "songplays": partial(star.fact, events, catalog, by_session=True),
            "users": partial(star.users, events),
            "songs": partial(star.songs, catalog),
            "artists": partial(star.artists, catalog),
            "time": lambda: star.time(_read(self._spark, self._folder, "songplays")),
        }

    def write(self, *table_names: str) -> None:
        """Write the given tables sequentially, skipping those already written."""
        for name in table_names:
            if name in self._waiting:
                self._finish(name)
                del self._waiting[name]

    def publish(self) -> Release:
        """Write any remaining tables, then publish all five atomically."""
        chains = [("songplays", "time"), ("users",), ("songs",), ("artists",)]
        run_concurrently(
            self._spark, *[partial(self.write, *chain) for chain in chains]
        )
        release_no = _latest_release_number(self._files, self._location) + 1
        # The marker's data is all in its name, so it can't be partially written and needs no rename.
        self._files.touch(f"{self._location}/published/{release_no:09d}-{self._name}")
        return Release(self._spark, release_no, self._folder)

    def _finish(self, name: str) -> None:
        attempts = self._files.names(self._folder, name)
        if attempts and self._files.exists(
            f"{self._folder}/{attempts[-1]}/{_FINISHED_FILE}"
        ):
            return
        # Partial output from interrupted attempts is left in place; readers use the latest folder.
        path = (
            f"{self._folder}/{name}-{len(attempts):09d}"
            if attempts
            else f"{self._folder}/{name}"
        )
        compressed_writer(
            conform_to_schema(self._waiting[name](), _SPECS[name].schema)
        ).parquet(path)
        self._files.touch(f"{path}/{_FINISHED_FILE}")


def _build_fingerprint(latest_release: int, *inputs: DataFrame) -> str:
    """Return a fingerprint shared by builds with the same previous release and input files."""
    sources = [(sorted(df.inputFiles()), estimate_bytes(df)) for df in inputs]
    if not all(paths for paths, _size in sources):
        return uuid.uuid4().hex
    return hashlib.sha256(json.dumps([latest_release, sources]).encode()).hexdigest()[
        :32
    ]


def _latest_release_number(fs: HadoopFileSystem, location: str) -> int:
    return max(
        (int(name[:9]) for name in fs.names(f"{location}/published", "0")), default=0
    )


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    latest_attempt = max(
        HadoopFileSystem(spark, folder).names(folder, name), default=name
    )
    return spark.read.schema(_SPECS[name].schema).parquet(f"{folder}/{latest_attempt}")
