"""Test checks, reports and streams on small synthetic datasets with hand-computed results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from playmart.analytics import queries as analytics
from playmart.plans import queries as plans
from playmart.quality import keys
from playmart.quality import queries as quality
from tests.helpers import collect_sorted
from tests.made_up import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    MONDAY,
    MONDAY_MS,
    event,
    make_song,
    write_dataset,
)

WEEK_1 = date(2024, 12, 30)
WEEK_2 = date(2025, 1, 6)
BETA = {"song": "Beta", "artist": "Bo", "length": 100.0}
IN_OSLO = {"artist_latitude": 59.9, "artist_longitude": -0.1}


def time_at(minutes: int) -> datetime:
    return MONDAY + timedelta(minutes=minutes)


def make_request(user_id, minutes, **overrides):
    gender = {1: "F", 2: "M"}.get(user_id)
    return event(user_id, MONDAY_MS + minutes * MINUTE_MS, gender=gender) | overrides


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write a dataset with four plays of Ann's S1 and two of Bo's S2, by users 1, 2 and a guest."""
    week_minutes = 7 * 24 * 60
    catalog = [make_song(year=1994, **IN_OSLO)] * 2 + [make_song(year=1995, **IN_OSLO)]
    catalog += [make_song("S2", "Beta", "A2", "Bo", 100.0, year=0)]
    catalog += [make_song(id_, "Gamma", "A2", "Bob", 50.0) for id_ in ("S3", "S4")]
    events = [
        *[make_request(1, 0, iteminsession=0, registration=Decimal(MONDAY_MS - DAY_MS))]
        * 2,
        make_request(1, 5, iteminsession=1, **BETA),
        make_request(1, 70, iteminsession=4),
        make_request(1, 75, iteminsession=6, page="Advert"),
        make_request(
            2,
            10,
            level="free",
            location="B, Y",
            registration=Decimal(MONDAY_MS - HOUR_MS),
        ),
        make_request(
            2, week_minutes, level="free", sessionid=11, lastname="New", **BETA
        ),
        make_request(None, week_minutes),
    ]
    batch = [
        make_request(1, 0),
        make_request(3, 1),
        make_request(3, 1, song="Delta"),
        make_request(None, 5),
    ]
    # Two of these lines are deliberately corrupted.
    lines = [
        '{"ts": 0, "x": {"a": 1, "a": 2}}',
        " ",
        "{cut",
        '{"ts": "soon", "x": null}',
    ]
    lines += [f'{{"ts": {MONDAY_MS}, "x": [], "": true}}']
    files = {"b.json": (0, lines), "a.json": (1, lines), "c.json": (2, lines[:1])}
    return write_dataset(
        tmp_path_factory.mktemp("by_hand"),
        staging_songs=catalog,
        staging_events=events,
        incoming_songs=[make_song("S9", "Delta", "A9"), make_song("S8", "Other", None)],
        incoming_events=batch,
        log_lines=[
            {
                "file_path": path,
                "line_no": line_no,
                "arrived_at": time_at(minute),
                "line": line,
            }
            for path, (minute, file_lines) in files.items()
            for line_no, line in enumerate(file_lines, start=1)
        ],
    )


def test_plays_by_weekday_and_hour(spark, data_dir):
    actual = collect_sorted(analytics.plays_by_weekday_hour(spark, data_dir))
    assert len(actual) == 168
    assert [row for row in actual if any(row[2:])] == [(1, 0, 5, 3, 2), (1, 1, 1, 1, 1)]


def test_listening_cube_counts_distinct_listeners_per_subtotal(spark, data_dir):
    actual_df = analytics.listening_cube(spark, data_dir).filter(
        "rolled_up IN (0, 6, 7)"
    )
    assert collect_sorted(actual_df) == [
        (0, "free", "M", 1990, 1, 1),
        (0, "free", "M", None, 1, 1),
        (0, "paid", "F", 1990, 2, 1),
        (0, "paid", "F", None, 1, 1),
        (0, "paid", None, 1990, 1, 0),
        (6, None, None, 1990, 4, 2),
        (6, None, None, None, 2, 2),
        (7, None, None, None, 6, 2),
    ]


def test_staging_column_profile(spark, data_dir):
    profile = {
        row[1]: row[2:]
        for row in collect_sorted(quality.staging_column_profile(spark, data_dir))
    }
    assert len(profile) == 28
    assert profile["userid"] == (8, 1, 0, 2, 5)
    assert profile["method"] == (8, 8, 0, 0, 0)
    assert profile["title"] == (6, 0, 0, 3, 3)


def test_reports_null_and_duplicate_primary_keys(spark):
    fact_df = spark.createDataFrame(
        [(n,) for n in (0, 1, 1, 1, None, None)], "songplay_id bigint"
    )
    assert collect_sorted(keys.primary_key_report({"songplays": fact_df})) == [
        ("songplays", 6, 2, 1)
    ]


def test_counts_plays_with_out_of_range_timestamps(spark, tmp_path):
    timestamps = [MONDAY_MS * 10**6, MONDAY_MS * 10**6 + 1000, 2**63 - 1]
    events = [event(1, ts) for ts in timestamps * 2] + [
        event(1, timestamps[1], sessionid=2, location="B")
    ]
    data_dir = write_dataset(
        tmp_path, staging_events=events, staging_songs=[make_song()]
    )
    assert collect_sorted(plans.report_paid_plays_by_city(spark, data_dir)) == [
        ("A, X", 3),
        ("B", 1),
    ]
    assert collect_sorted(analytics.song_skip_rates(spark, data_dir))[0][2:4] == (2, 1)
    assert collect_sorted(analytics.shared_account_detection(spark, data_dir)) == [
        (1, 2, 2, 2)
    ]
