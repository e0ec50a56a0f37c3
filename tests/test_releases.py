from unittest import mock

import pytest

from playmart import cli
from playmart.plans import load, star
from playmart.plans.queries import star_publish_release
from playmart.plans.releases import ReleaseBuild, open_release
from playmart.sources.dataset import Dataset
from playmart.sources.files import HadoopFileSystem
from playmart.sources.warehouse import MissingTable
from tests.helpers import (
    SimulatedCrash,
    data_files,
    collect_sorted,
    count_rows_read,
    stop_at_rename,
)
from tests.made_up import event, make_events_df, make_song, make_songs_df, write_dataset


def make_staging_dfs(spark, data_dir, *user_ids):
    data_dir.mkdir(exist_ok=True)
    events = [event(user, user) for user in user_ids]
    dataset = Dataset(
        spark,
        write_dataset(data_dir, staging_events=events, staging_songs=[make_song()]),
    )
    return dataset.events, dataset.songs


def collect_tables(release):
    return {name: collect_sorted(table) for name, table in release.tables().items()}


def test_publish_moves_no_files_and_leaves_open_release_unchanged(spark, tmp_path):
    def make_build(num_users):
        events = make_events_df(spark, [event(user, user) for user in range(num_users)])
        return ReleaseBuild(
            tmp_path.as_uri(), events, make_songs_df(spark, [make_song()])
        )

    def get_row_counts(release):
        return [table.count() for table in release.tables().values()]

    with pytest.raises(MissingTable):
        open_release(spark, tmp_path.as_uri())
    first_release = make_build(1).publish()
    second_build = make_build(2)
    second_build.write("songplays", "users", "songs", "artists", "time")
    assert open_release(spark, tmp_path.as_uri()) == first_release

    files_before = data_files(tmp_path)
    with stop_at_rename(1) as interrupted:
        second_build.publish()
    assert not interrupted and data_files(tmp_path) == files_before
    assert get_row_counts(first_release) == [1] * 5
    assert get_row_counts(open_release(spark, tmp_path.as_uri())) == [2, 2, 1, 1, 2]


def test_fact_table_is_built_once_per_release_despite_interruption(spark, tmp_path):
    data_dir = write_dataset(
        tmp_path, staging_events=[event()], staging_songs=[make_song()]
    )
    with mock.patch.object(star, "fact", wraps=star.fact) as fact_spy:
        star_publish_release(spark, data_dir)
    assert fact_spy.call_count == 2


def test_resumed_build_does_not_rescan_events_for_completed_tables(spark, tmp_path):
    inputs = make_staging_dfs(spark, tmp_path / "data", *[1] * 500)
    location = tmp_path.as_uri()
    partial_build = ReleaseBuild(location, *inputs)
    assert (
        count_rows_read(spark, lambda: partial_build.write("songplays", "users"))
        >= 1000
    )
    assert (
        0
        < count_rows_read(spark, ReleaseBuild(location, *inputs, resume=True).publish)
        < 500
    )


def test_resume_after_partial_write_produces_identical_tables(
    spark, tmp_path, awkward_dir
):
    dataset = Dataset(spark, awkward_dir)
    location = tmp_path.as_uri()
    expected = collect_tables(
        ReleaseBuild(location, dataset.events, dataset.songs).publish()
    )
    partial_build = ReleaseBuild(location, dataset.events, dataset.songs)
    partial_build.write("users")
    committed_files = data_files(tmp_path)
    with mock.patch.object(
        HadoopFileSystem, "touch", side_effect=SimulatedCrash
    ), pytest.raises(SimulatedCrash):
        partial_build.write("songplays")
    for path in data_files(tmp_path).keys() - committed_files.keys():
        # Deliberately corrupt the file to simulate a truncated write.
        (tmp_path / path).write_bytes(b"PAR1")

    files_after_crash = data_files(tmp_path)
    ReleaseBuild(location, dataset.events, dataset.songs, resume=True).publish()
    assert collect_tables(open_release(spark, location)) == expected
    assert files_after_crash.items() <= data_files(tmp_path).items()


def test_resumes_only_incomplete_build_with_same_input_files(spark, tmp_path):
    def writes_users(inputs, resume=True):
        files_before = data_files(tmp_path)
        ReleaseBuild(tmp_path.as_uri(), *inputs, resume=resume).write("users")
        return data_files(tmp_path) != files_before

    monday = make_staging_dfs(spark, tmp_path / "monday", 1)
    tuesday = make_staging_dfs(spark, tmp_path / "tuesday", 2)
    in_memory = make_events_df(spark, [event()]), monday[1]
    assert writes_users(monday) and not writes_users(monday)
    assert writes_users(monday, resume=False)
    assert writes_users(tuesday)
    assert writes_users(make_staging_dfs(spark, tmp_path / "tuesday", 2, 3, 4))
    assert writes_users(in_memory) and writes_users(in_memory)
    ReleaseBuild(tmp_path.as_uri(), *monday, resume=True).publish()
    assert writes_users(monday)


def test_publish_command_supports_resume_flag(spark, warehouse, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _master: spark)
    load.replace_staging_tables(
        warehouse, *make_staging_dfs(spark, tmp_path / "data", 1, 2)
    )
    location = (tmp_path / "releases").as_uri()
    cli_args = [
        "--warehouse",
        warehouse.location,
        "--prefix",
        warehouse.prefix,
        "--to",
        location,
    ]
    with mock.patch.object(star, "time", side_effect=SimulatedCrash), pytest.raises(
        SimulatedCrash
    ):
        cli.main(["publish", *cli_args])
    with mock.patch.object(star, "fact", side_effect=AssertionError):
        assert cli.main(["publish", "--resume", *cli_args]) == 0
    assert open_release(spark, location).tables()["time"].count() == 2
