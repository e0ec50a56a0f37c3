"""End-to-end ETL tests, from raw files to reports. Bad records are deliberately corrupted."""

import json
from itertools import count

import pytest

from playmart import StarBuild, full_refresh, load_raw, schemas
from playmart.cli import main
from playmart.plans.load import BadRecord, replace_staging_tables
from playmart.sources.dataset import Dataset
from tests.helpers import (
    data_files,
    reopen_warehouse,
    collect_sorted,
    settings,
    stop_at_rename,
)
from tests.made_up import MONDAY_MS, event, to_log_line, make_song, write_raw

LINES = [
    to_log_line(event(user, MONDAY_MS + (user or 0))) for user in (1, 2, 2, None)
] + [""]
BODIES = [json.dumps(make_song(), indent=2), json.dumps(make_song("S2", "Beta")), ""]


def collect_tables(warehouse, specs=schemas.CORE_TABLES):
    return {spec.name: collect_sorted(warehouse.table(spec)) for spec in specs}


def count_table_rows(warehouse):
    return [len(rows) for rows in collect_tables(warehouse).values()]


def test_full_refresh_is_idempotent(warehouse, tmp_path):
    sources = write_raw(tmp_path, LINES, BODIES)
    full_refresh(warehouse, sources, strict=True)
    initial_tables = collect_tables(warehouse)
    assert count_table_rows(warehouse) == [4, 2, 3, 2, 2, 1, 3]
    full_refresh(reopen_warehouse(warehouse), sources)
    assert collect_tables(warehouse) == initial_tables


def test_full_refresh_recovers_from_interruption_at_any_step(warehouse, tmp_path):
    sources = write_raw(tmp_path, LINES, BODIES)
    for step in count(1, 2):
        with stop_at_rename(step) as interrupted:
            full_refresh(reopen_warehouse(warehouse), sources)
        if not interrupted:
            break
    assert step > 7
    assert count_table_rows(warehouse) == [4, 2, 3, 2, 2, 1, 3]


def test_bad_records_are_quarantined_with_raw_text(warehouse, tmp_path):
    load_raw(
        warehouse, write_raw(tmp_path, ["oops", *LINES], ['{"year": "old"}', *BODIES])
    )
    assert warehouse.table(schemas.STAGING_EVENTS).count() == 4
    ((log_path, *log_error),) = collect_sorted(warehouse.table(schemas.REJECTED_EVENTS))
    ((song_path, *song_error),) = collect_sorted(
        warehouse.table(schemas.REJECTED_SONGS)
    )
    assert log_path.endswith("log/2025/01/0.json") and song_path.endswith("A/B/0.json")
    assert log_error == ["not_an_object", None, "oops"]
    assert song_error == ["bad_value", "year", '{"year": "old"}']


def test_strict_load_writes_nothing_if_either_source_has_bad_record(
    warehouse, tmp_path
):
    load_raw(warehouse, write_raw(tmp_path / "first", LINES[:1], BODIES[:1]))
    files_before = data_files(warehouse.location)
    corrupt_sources = write_raw(
        tmp_path / "second", LINES, ['{"year": "old"}', *BODIES]
    )
    with pytest.raises(BadRecord, match="bad_value in column year"):
        load_raw(warehouse, corrupt_sources, strict=True)
    assert data_files(warehouse.location) == files_before
    assert warehouse.table(schemas.STAGING_EVENTS).count() == 1


@pytest.fixture
def staged(spark, warehouse, awkward_dir):
    data = Dataset(spark, awkward_dir)
    replace_staging_tables(warehouse, data.events, data.songs)
    return warehouse


def test_resumed_build_matches_uninterrupted_build(staged):
    with stop_at_rename(4) as interrupted:
        StarBuild(staged).resume()
    assert "/songs/" in interrupted[0]
    table_dirs = [f"{staged.location}/dwh/{name}" for name in ("songplays", "users")]
    files_before = list(map(data_files, table_dirs))

    second_build = StarBuild(reopen_warehouse(staged))
    assert second_build.finished() == {"songplays": 1, "users": 1}
    second_build.resume()
    assert second_build.finished() == {
        "songplays": 1,
        "users": 1,
        "songs": 2,
        "artists": 2,
        "time": 2,
    }
    assert list(map(data_files, table_dirs)) == files_before

    resumed_tables = collect_tables(staged, schemas.STAR_TABLES)
    StarBuild(staged).run()
    assert collect_tables(staged, schemas.STAR_TABLES) == resumed_tables


def test_changed_staging_data_or_options_invalidate_finished_tables(staged):
    StarBuild(staged).run()
    assert len(StarBuild(staged).finished()) == 5
    assert StarBuild(staged, compat=True).finished() == {}
    staged.insert(schemas.STAGING_SONGS, staged.table(schemas.STAGING_SONGS))
    assert StarBuild(staged).finished() == {}


def test_compatibility_mode_changes_the_dimensions_but_not_the_fact(staged):
    StarBuild(staged).run()
    default_tables = collect_tables(staged, schemas.STAR_TABLES)
    StarBuild(staged, compat=True, buckets=3).run()
    compat_tables = collect_tables(staged, schemas.STAR_TABLES)
    assert [
        name for name in compat_tables if compat_tables[name] == default_tables[name]
    ] == ["dwh.songplays"]
    assert staged.table(schemas.ARTISTS).schema == schemas.ARTISTS_COMPAT.schema


@pytest.fixture
def command(spark, warehouse):
    """Return a CLI runner that restores the test session's time zone, which the CLI overrides."""

    def run(*args):
        time_zone_key = "spark.sql.session.timeZone"
        with settings(spark, {time_zone_key: spark.conf.get(time_zone_key)}):
            common_args = [
                "--warehouse",
                warehouse.location,
                "--prefix",
                warehouse.prefix,
            ]
            return main([*map(str, args), *common_args])

    return run


def make_raw_source_args(output_dir, lines, bodies):
    write_raw(output_dir, lines, bodies)
    log_args = ["--log", output_dir / "log", "--json-paths", output_dir / "paths.json"]
    return [*log_args, "--catalog", output_dir / "catalog"]


def test_cli_builds_reports_from_raw_files(command, tmp_path, capsys):
    assert (
        command(
            "run",
            *make_raw_source_args(tmp_path, LINES, BODIES),
            "--out",
            tmp_path / "out",
        )
        == 0
    )
    report = tmp_path / "out/paid_plays_by_city.csv"
    assert report.read_text() == 'city,listener_count\n"A, X",3\n'
    assert command("check") == 0

    batch_args = make_raw_source_args(
        tmp_path / "more", [to_log_line(event(5)), "oops"], []
    )
    assert command("apply", "--name", "tuesday", *batch_args) == 0
    query = "SELECT count(*) AS n FROM songplays JOIN users USING (user_id)"
    assert command("sql", query, "--csv", tmp_path / "n") == 0
    assert [part.read_text() for part in (tmp_path / "n").glob("part-*")] == ["n\n3\n"]
    assert (
        command("sql", "SELECT id FROM range(0, 4, 1, 2)", "--csv", tmp_path / "ids")
        == 0
    )
    parts = sorted((tmp_path / "ids").glob("part-*"))
    assert [part.read_text() for part in parts] == ["id\n0\n1\n", "id\n2\n3\n"]
    assert command("tables") == command("retired") == 0
    assert "rejected_events" in capsys.readouterr().out


def test_cli_returns_nonzero_exit_code_on_error(command, tmp_path, capsys):
    source_args = make_raw_source_args(tmp_path, ["oops", *LINES], BODIES)
    assert command("build") == 1
    assert command("load", *source_args, "--strict") == 1
    assert command("load", *source_args) == command("build", "--compat") == 0
    assert command("check") == 1
    errors = capsys.readouterr().err
    assert "does not exist" in errors and "oops" in errors and "repeated" in errors


def test_cli_reads_options_from_settings_file_unless_overridden(
    command, warehouse, tmp_path
):
    sources = write_raw(tmp_path, LINES, BODIES)
    options = {
        "log": sources.log_folder,
        "json-paths": tmp_path / "paths.json",
        "out": "unused",
    }
    options |= {"progress": tmp_path / "progress", "warehouse": tmp_path / "overridden"}
    settings_file = tmp_path / "settings.toml"
    settings_file.write_text(
        "".join(f"{name} = '{value}'\n" for name, value in options.items())
    )
    assert command("ingest", "--settings", settings_file) == 0
    assert warehouse.table(schemas.STAGING_EVENTS).count() == 4
    settings_file.write_text("wherehouse = 'x'")
    with pytest.raises(SystemExit):
        command("reset", "--settings", settings_file)


def test_streaming_table_reflects_newly_ingested_events(command, warehouse, tmp_path):
    follow_args = ["follow", "paid_plays_hourly", "--progress", tmp_path / "followed"]
    query = "SELECT city, listener_count FROM paid_plays_hourly"
    assert (
        command("load", *make_raw_source_args(tmp_path, LINES, BODIES))
        == command(*follow_args)
        == 0
    )
    assert collect_sorted(warehouse.sql(query)) == [("A, X", 3)]
    log_args = make_raw_source_args(
        tmp_path / "more", [to_log_line(event(5)), *LINES], []
    )[:4]
    assert (
        command("ingest", *log_args, "--progress", tmp_path / "ingested")
        == command(*follow_args)
        == 0
    )
    assert collect_sorted(warehouse.sql(query)) == [("A, X", 4)]
