"""Run the warehouse's jobs from the command line."""

from __future__ import annotations

import argparse
import sys
import tomllib
from collections.abc import Callable, Sequence
from pathlib import Path

from playmart.incremental.refresh import apply_raw_batch
from playmart.maintenance.compaction import TARGET_FILE_BYTES, compact_table
from playmart.maintenance.erasure import erase_users
from playmart.maintenance.tables import UnfinishedBatch, get_stored_table_spec
from playmart.plans import etl
from playmart.plans.build import StarBuild
from playmart.plans.load import BadRecord
from playmart.plans.releases import ReleaseBuild
from playmart.plans.reports import ReportsFailed, export_reports
from playmart.quality.keys import foreign_key_report, primary_key_report
from playmart.schemas import STAGING_EVENTS, STAGING_SONGS, STAR_TABLES
from playmart.session import build_session
from playmart.sources.catalog import NameTaken
from playmart.sources.csv_files import export_csv_parts
from playmart.sources.json_records import read_lines, read_path_list
from playmart.sources.scratch import materialize
from playmart.sources.warehouse import MissingTable, Warehouse
from playmart.streaming.adverts import AdvertUpgrades
from playmart.streaming.counters import PaidPlaysHourly, TrendingTracks
from playmart.streaming.live_table import LiveTable
from playmart.streaming.spells import ListeningSpells
from playmart.streaming.star import LiveSongplays, LiveUsers, LogIngest

Options = argparse.Namespace


class BrokenKeys(RuntimeError):
    """The stored star schema has duplicate primary keys or orphaned foreign keys."""


class FilesRemain(RuntimeError):
    """Erased rows were removed from all tables but may remain in files from earlier runs."""


_HANDLED_ERRORS = (
    BadRecord,
    BrokenKeys,
    FilesRemain,
    MissingTable,
    NameTaken,
    ReportsFailed,
    UnfinishedBatch,
)


def reset(warehouse: Warehouse, _options: Options) -> None:
    """Drop both schemas and recreate the seven tables empty."""
    warehouse.reset()


def load(warehouse: Warehouse, options: Options) -> None:
    """Replace the staging tables from raw JSON."""
    etl.load_raw(warehouse, _build_raw_sources(warehouse, options), options.strict)


def build(warehouse: Warehouse, options: Options) -> None:
    """Build the star schema from the staging tables."""
    star_build = StarBuild(warehouse, options.compat, options.buckets)
    if options.resume:
        star_build.resume()
    else:
        star_build.run()
    star_build.progress().show()


def refresh(warehouse: Warehouse, options: Options) -> None:
    """Reload the staging tables, then rebuild the star schema."""
    etl.full_refresh(
        warehouse, _build_raw_sources(warehouse, options), **_refresh_options(options)
    )


def reports(warehouse: Warehouse, options: Options) -> None:
    """Write the two city reports as CSV files."""
    print(*export_reports(warehouse, options.out).values(), sep="\n")


def run(warehouse: Warehouse, options: Options) -> None:
    """Reset, load, build and write the reports."""
    sources = _build_raw_sources(warehouse, options)
    paths = etl.rebuild_and_report(
        warehouse, sources, options.out, **_refresh_options(options)
    )
    print(*paths.values(), sep="\n")


def publish(warehouse: Warehouse, options: Options) -> None:
    """Build the star schema from staging and publish it atomically as a new release."""
    staging_dfs = warehouse.table(STAGING_EVENTS), warehouse.table(STAGING_SONGS)
    print(
        ReleaseBuild(options.to, *staging_dfs, resume=options.resume).publish().folder
    )


def apply(warehouse: Warehouse, options: Options) -> None:
    """Incrementally load a batch of raw JSON into staging and the star schema."""
    apply_raw_batch(
        warehouse, options.name, _build_raw_sources(warehouse, options), options.strict
    )


def ingest(warehouse: Warehouse, options: Options) -> None:
    """Append the log files that land in a folder to the staging table."""
    job = LogIngest(warehouse, read_path_list(warehouse.spark, options.json_paths))
    stream = read_lines(warehouse.spark.readStream, options.log)
    job.start(stream, options.progress, options.interval).awaitTermination()


def follow(warehouse: Warehouse, options: Options) -> None:
    """Update a live table from the stream of events appended to staging."""
    job = _LIVE_TABLES[options.table](warehouse)
    stream = warehouse.stream(STAGING_EVENTS)
    job.start(stream, options.progress, options.interval).awaitTermination()


def erase(warehouse: Warehouse, options: Options) -> None:
    """Erase users from every table. If old folders may hold their data, list them and fail."""
    if folders := erase_users(warehouse, warehouse.spark.read.parquet(options.users)):
        print(*folders, sep="\n")
        raise FilesRemain(
            "the erasure is complete only once the listed folders are deleted"
        )


def compact(warehouse: Warehouse, options: Options) -> None:
    """Compact a table's small files and list the folders it no longer references."""
    spec = get_stored_table_spec(warehouse, options.stored)
    for folder in compact_table(warehouse, spec, options.target_bytes):
        print(folder)


def check(warehouse: Warehouse, _options: Options) -> None:
    """Validate the star schema; fail on duplicate primary keys or orphaned foreign keys."""
    star_tables = {spec.table_name: warehouse.table(spec) for spec in STAR_TABLES}
    pk_report = materialize(primary_key_report(star_tables))
    fk_report = materialize(foreign_key_report(star_tables, star_tables))
    pk_report.show()
    fk_report.show()
    if (
        pk_report.filter("duplicate_keys > 0").first()
        or fk_report.filter("orphans > 0").first()
    ):
        raise BrokenKeys("the star has repeated or orphaned keys")


def sql(warehouse: Warehouse, options: Options) -> None:
    """Run a Spark SQL query; unqualified table names resolve to the dwh schema."""
    result = warehouse.sql(options.query)
    if options.csv:
        export_csv_parts(result, options.csv)
    else:
        result.show(truncate=False)


def tables(warehouse: Warehouse, _options: Options) -> None:
    """List the tables with their columns and row counts."""
    warehouse.attach()
    warehouse.describe().show(1000, truncate=False)


def retired(warehouse: Warehouse, _options: Options) -> None:
    """List the folders of replaced and dropped table versions, which are safe to delete."""
    for folder in warehouse.retired_folders():
        print(folder)


_LIVE_TABLES: dict[str, Callable[[Warehouse], LiveTable]] = {
    "live_songplays": lambda warehouse: LiveSongplays(
        warehouse, warehouse.table(STAGING_SONGS)
    ),
    "live_users": LiveUsers,
    "paid_plays_hourly": lambda warehouse: PaidPlaysHourly(
        warehouse, warehouse.table(STAGING_SONGS)
    ),
    "trending": TrendingTracks,
    "listening_spells": ListeningSpells,
    "advert_upgrades": AdvertUpgrades,
}

_ARGUMENTS = {
    "--settings": {
        "help": "a TOML file with values for the other options, such as log = '/raw'"
    },
    "--warehouse": {"required": True, "help": "the folder that holds the warehouse"},
    "--prefix": {"default": "", "help": "goes before both schema names in the catalog"},
    "--master": {"help": "the Spark master; leave it out under spark-submit"},
    "--log": {
        "required": True,
        "help": "the folder of log files, one JSON object per line",
    },
    "--json-paths": {
        "required": True,
        "help": "the file that lists a JSON path per log column",
    },
    "--catalog": {
        "required": True,
        "help": "the folder of catalog files, one JSON object each",
    },
    "--multiline": {
        "action": "store_true",
        "help": "log objects may span lines or share one",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on a bad record instead of quarantining",
    },
    "--compat": {
        "action": "store_true",
        "help": "build dimensions as a legacy warehouse does",
    },
    "--buckets": {
        "type": int,
        "help": "place fact and users by user id in so many buckets",
    },
    "--resume": {
        "action": "store_true",
        "help": "skip the tables that a stopped build finished",
    },
    "--out": {"required": True, "help": "the folder for the CSV files"},
    "--to": {"required": True, "help": "the folder or URI that holds the releases"},
    "--name": {
        "required": True,
        "help": "names the delivery; reuse it only to run it again",
    },
    "--progress": {
        "required": True,
        "help": "the folder in which the stream saves its progress",
    },
    "--interval": {"help": "keep running, with a batch this often, such as '1 minute'"},
    "table": {
        "choices": _LIVE_TABLES,
        "help": "the table in the dwh schema to keep current",
    },
    "--users": {
        "required": True,
        "help": "Parquet files with the user_id of each user to erase",
    },
    "stored": {
        "metavar": "table",
        "help": "a stored table, such as staging.staging_events",
    },
    "--target-bytes": {
        "type": int,
        "default": TARGET_FILE_BYTES,
        "help": "the size of a merged file",
    },
    "query": {"help": "the SQL text"},
    "--csv": {
        "help": "write the whole result as part files into this new folder, not just its top"
    },
}

_COMMON_OPTIONS = ("--settings", "--warehouse", "--prefix", "--master")
_RAW_OPTIONS = ("--log", "--json-paths", "--catalog", "--multiline", "--strict")
_STAR_OPTIONS = ("--compat", "--buckets")

_COMMANDS: dict[Callable[[Warehouse, Options], None], tuple[str, ...]] = {
    reset: (),
    load: _RAW_OPTIONS,
    build: (*_STAR_OPTIONS, "--resume"),
    refresh: (*_RAW_OPTIONS, *_STAR_OPTIONS),
    reports: ("--out",),
    run: (*_RAW_OPTIONS, *_STAR_OPTIONS, "--out"),
    publish: ("--to", "--resume"),
    apply: ("--name", *_RAW_OPTIONS),
    ingest: ("--log", "--json-paths", "--progress", "--interval"),
    follow: ("table", "--progress", "--interval"),
    erase: ("--users",),
    compact: ("stored", "--target-bytes"),
    check: (),
    sql: ("query", "--csv"),
    tables: (),
    retired: (),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command; return 0 on success and 1 on a data or warehouse error."""
    options = _parse_options(argv)
    warehouse = Warehouse(
        build_session(options.master), options.warehouse, options.prefix
    )
    try:
        options.command(warehouse, options)
    except _HANDLED_ERRORS as error:
        print(f"playmart: {error}", file=sys.stderr)
        return 1
    return 0


def _parse_options(argv: Sequence[str] | None) -> Options:
    """Parse command-line options, using the settings file for defaults."""
    settings_parser = argparse.ArgumentParser("playmart", add_help=False)
    settings_parser.add_argument("--settings", type=Path)
    settings_path = settings_parser.parse_known_args(argv)[0].settings
    settings = tomllib.loads(settings_path.read_text()) if settings_path else {}
    if unknown_keys := [name for name in settings if f"--{name}" not in _ARGUMENTS]:
        settings_parser.error(f"unknown settings: {', '.join(unknown_keys)}")

    parser = argparse.ArgumentParser("playmart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arg_names in _COMMANDS.items():
        summary = command.__doc__
        subparser = subparsers.add_parser(
            command.__name__, help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        for name in (*_COMMON_OPTIONS, *arg_names):
            key = name.removeprefix("--")
            overrides = (
                {"default": settings[key], "required": False} if key in settings else {}
            )
            subparser.add_argument(name, **_ARGUMENTS[name] | overrides)
    return parser.parse_args(argv)


def _build_raw_sources(warehouse: Warehouse, options: Options) -> etl.RawSources:
    json_paths = read_path_list(warehouse.spark, options.json_paths)
    return etl.RawSources(options.log, json_paths, options.catalog, options.multiline)


def _refresh_options(options: Options) -> dict:
    return {
        "strict": options.strict,
        "compat": options.compat,
        "buckets": options.buckets,
    }
