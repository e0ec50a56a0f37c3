"""Build and write the star schema from the staging tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart import schemas
from playmart.operators.codes import should_dictionary_encode
from playmart.operators.sizing import estimate_bytes
from playmart.plans import star
from playmart.schemas import BIGINT, INT, TEXT, TableSpec, columns
from playmart.session import run_concurrently
from playmart.sources.scratch import materialize, temporary_folder
from playmart.sources.tables import create_empty_df
from playmart.sources.warehouse import Warehouse

# Spark's default limit.
_MAX_BUCKETS = 100_000
_PROGRESS_SCHEMA = columns(table_name=TEXT, row_count=BIGINT, finished_in_run=INT)


class StarBuild:
    """A single run of the star schema build over the current staging tables.

    Each table is committed together with metadata recording the staging revisions and options it
    was built from. This metadata is the completion marker: it never exists for a partially
    written table, and it is invalidated as soon as staging is reloaded.

    Args:
        compat: reproduce the legacy warehouse's dimension quirks; see ``plans.star``.
        buckets: number of buckets for the fact and users tables, bucketed by user id.
    """

    def __init__(
        self, warehouse: Warehouse, compat: bool = False, buckets: int | None = None
    ):
        self.warehouse = warehouse
        self.buckets = buckets
        self.inputs = {
            "staging": [warehouse.revision(spec) for spec in schemas.STAGING_TABLES],
            "compat": compat,
            "buckets": buckets,
        }
        self._steps = _steps(warehouse, compat)
        self.run_no = max(self.finished().values(), default=0) + 1

    def finished(self) -> dict[str, int]:
        """Map each table completed for the current inputs to the run number that wrote it."""
        metadata = {
            spec.table_name: self.warehouse.note(spec) for spec in schemas.STAR_TABLES
        }
        return {
            name: m["run"]
            for name, m in metadata.items()
            if m.get("inputs") == self.inputs
        }

    def progress(self) -> DataFrame:
        """Return one row per finished table: table_name, row_count and finished_in_run."""
        finished = self.finished()
        stats = [
            self.warehouse.table(spec).agg(
                F.lit(spec.table_name), F.count("*"), F.lit(finished[spec.table_name])
            )
            for spec in schemas.STAR_TABLES
            if spec.table_name in finished
        ]
        return reduce(
            DataFrame.union,
            stats,
            create_empty_df(self.warehouse.spark, _PROGRESS_SCHEMA),
        )

    def write(self, *table_names: str) -> None:
        """Build and write the given tables sequentially."""
        for name in table_names:
            metadata = {"inputs": self.inputs, "run": self.run_no}
            self._steps[name](buckets=self.buckets, note=metadata)

    def run(self) -> None:
        """Rebuild all five tables concurrently; only ``time`` waits for the stored fact table."""
        chains = [("songplays", "time"), ("users",), ("songs",), ("artists",)]
        run_concurrently(
            self.warehouse.spark, *[partial(self.write, *chain) for chain in chains]
        )

    def resume(self) -> None:
        """Write the remaining tables in order, skipping those already finished."""
        finished = self.finished()
        self.write(*[name for name in self._steps if name not in finished])


def store_fact(
    warehouse: Warehouse, events: DataFrame, catalog: DataFrame, **options
) -> None:
    """Build and write the fact table, passing ``options`` to ``Warehouse.replace``.

    Plays are shuffled twice: to assign ids and to lay out the output files. A shared dictionary
    encoding reduces the size of both shuffles.
    """
    with _shared_sample(events) as sample:
        codebook = star.build_play_codebook(events, catalog, sample)
        plays = star.fact(events, catalog, codes=codebook, sample=sample)
    warehouse.replace(schemas.SONGPLAYS, plays, codes=codebook, **options)


def bucket_count(events: DataFrame) -> int:
    """Choose a bucket count: at least one per core, targeting about 256 MiB of events each."""
    cores = events.sparkSession.sparkContext.defaultParallelism
    return min(max(cores, estimate_bytes(events) // 2**28), _MAX_BUCKETS)


def is_compat(warehouse: Warehouse, spec: TableSpec) -> bool:
    """Whether a stored table was built in compatibility mode."""
    return warehouse.note(spec).get("inputs", {}).get("compat", False)


@contextmanager
def _shared_sample(events: DataFrame) -> Iterator[DataFrame | None]:
    """Materialize ``star.play_sample`` once for the three encoding dictionaries and skew detection.

    Yields None if the events will not be dictionary-encoded, as they are then sampled only once.
    """
    if should_dictionary_encode(events):
        with temporary_folder(events.sparkSession, "sample") as folder:
            yield materialize(star.play_sample(events), folder)
    else:
        yield None


def _steps(warehouse: Warehouse, compat: bool) -> dict[str, Callable[..., None]]:
    """Map each table name to a build-and-write step that takes ``Warehouse.replace`` options."""

    def write_table(spec: TableSpec, build: Callable[[], DataFrame], **options) -> None:
        warehouse.replace(spec, build(), **options)

    events = warehouse.table(schemas.STAGING_EVENTS)
    catalog = warehouse.table(schemas.STAGING_SONGS)
    build_time_dim = star.time_compat if compat else star.time
    dimensions = (
        [
            (schemas.USERS, partial(star.users_compat, events)),
            (schemas.SONGS_COMPAT, partial(star.songs_compat, catalog)),
            (schemas.ARTISTS_COMPAT, partial(star.artists_compat, catalog)),
        ]
        if compat
        else [
            (schemas.USERS, partial(star.users, events)),
            (schemas.SONGS, partial(star.songs, catalog)),
            (schemas.ARTISTS, partial(star.artists, catalog)),
        ]
    )
    dimensions.append(
        (schemas.TIME, lambda: build_time_dim(warehouse.table(schemas.SONGPLAYS)))
    )
    fact = {
        schemas.SONGPLAYS.table_name: partial(store_fact, warehouse, events, catalog)
    }
    return fact | {
        spec.table_name: partial(write_table, spec, build) for spec, build in dimensions
    }
