"""Boundary tests for listening reports and match checks, with hand-computed expected values."""

from datetime import date, datetime

import pytest

from playmart.analytics import engagement, sequences, sessions, sketches
from playmart.quality import matching
from tests.helpers import collect_sorted
from tests.made_up import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    event,
    make_events_df,
    make_song,
    make_songs_df,
)


def test_skip_requires_play_interrupted_within_30_seconds(spark):
    starts_and_lengths = [(0, 100.0), (10, 100.0), (40, 20.0), (65, 100.0)]
    rows = [
        event(1, second * 1000, length=length) for second, length in starts_and_lengths
    ]
    ((*skip_stats, avg_completion),) = collect_sorted(
        sequences.skip_rates(make_events_df(spark, rows * 2))
    )
    assert skip_stats == ["Ann", "Alpha", 3, 1, 1 / 3]
    assert avg_completion == pytest.approx((0.1 + 0.3 + 1) / 3)


def test_peak_concurrency_handles_back_to_back_and_multi_hour_plays(spark):
    minutes_and_lengths = [(0, 600.9), (10, 600.0), (15, 6300.0)]
    rows = [
        event(1, minute * MINUTE_MS, length=length)
        for minute, length in minutes_and_lengths
    ]
    assert collect_sorted(sessions.peak_concurrency(make_events_df(spark, rows))) == [
        (datetime(1970, 1, 1, 0), 3, 2, datetime(1970, 1, 1, 0, 15)),
        (datetime(1970, 1, 1, 1), 0, 1, datetime(1970, 1, 1, 1)),
    ]


def test_shared_accounts_detects_inclusive_session_overlap_across_cities(spark):
    spans = {
        1: ("Oslo", 0, 5),
        2: (" OSLO", 1, 2),
        3: ("Rome", 5, 6),
        4: ("Kyiv", 7, 7),
    }
    rows = [
        event(1, hour * HOUR_MS, sessionid=session, location=city)
        for session, (city, *hours) in spans.items()
        for hour in hours
    ]
    rows.append(event(2, HOUR_MS, location="Lima"))
    assert collect_sorted(sessions.shared_accounts(make_events_df(spark, rows))) == [
        (1, 4, 2, 2)
    ]


def test_rolling_active_users_expire_after_7_and_28_days(spark):
    rows = [event(1, 0)] + [event(2, day * DAY_MS) for day in (6, 7, 27, 28)]
    counts = collect_sorted(
        engagement.rolling_active_users(make_events_df(spark, rows))
    )
    assert [row[1:4] for row in counts] == [
        (1, 1, 1),
        (1, 2, 2),
        (1, 1, 2),
        (1, 1, 2),
        (1, 1, 1),
    ]


def test_funnel_steps_require_strictly_increasing_timestamps(spark):
    rows = [event(user, 0, level="free") for user in (1, 2)]
    rows += [event(1, 0, page="Upgrade"), event(2, 2 * HOUR_MS, page="Upgrade")]
    rows += [event(2, HOUR_MS, page="SubmitUpgrade"), event(2, 3 * HOUR_MS)]
    assert collect_sorted(engagement.upgrade_funnel(make_events_df(spark, rows))) == [
        (1, "free_play", 2, None, None),
        (2, "upgrade_page", 1, 0.5, 2.0),
        (3, "upgrade_submit", 0, 0.0, None),
        (4, "paid_play", 0, None, None),
    ]


def test_longest_streak_breaks_ties_by_earliest_start(spark):
    rows = [event(1, day * DAY_MS) for day in (0, 2, 3, 9, 10)]
    streaks = collect_sorted(engagement.listening_streaks(make_events_df(spark, rows)))
    assert streaks == [(1, 5, 3, 2, date(1970, 1, 3), 5)]


@pytest.mark.parametrize(
    "report",
    [
        engagement.listening_streaks,
        engagement.rolling_active_users,
        engagement.upgrade_funnel,
        sequences.skip_rates,
        sessions.peak_concurrency,
        sessions.session_summaries,
        sketches.session_quantiles,
    ],
)
def test_reports_handle_extreme_timestamps(spark, report):
    rows = [event(1, ts, level="free") for ts in (-(2**63), 0, 1, 2**63 - 1)]
    assert report(make_events_df(spark, rows)).collect()


def test_unmatched_tracks_get_most_specific_reason(spark):
    overrides_by_reason = {
        "missing_field": {"length": None},
        "duration_differs": {"length": 1.0},
        "spelling_differs": {"song": " ALPHA", "length": 1.0},
        "unknown_song": {"song": "Omega", "artist": "ANN"},
        "unknown_artist": {"artist": "Zed"},
    }
    events_df = make_events_df(
        spark,
        [event(), *[event(**overrides) for overrides in overrides_by_reason.values()]],
    )
    actual = matching.unmatched_reasons(
        events_df, make_songs_df(spark, [make_song()])
    ).collect()
    assert sorted(row.reason for row in actual) == sorted(overrides_by_reason)
    assert all(
        overrides_by_reason[row.reason].items() <= row.asDict().items()
        for row in actual
    )


def test_fuzzy_match_uses_inclusive_tolerance_and_breaks_ties_by_smallest_id(spark):
    durations = {"S2": 98.0, "S1": 102.0, "S0": 102.001}
    catalog_df = make_songs_df(
        spark, [make_song(id_, duration=length) for id_, length in durations.items()]
    )
    events_df = make_events_df(spark, [event(song="alpha ", length=100.0)] * 3)
    actual = collect_sorted(matching.find_fuzzy_matches(events_df, catalog_df))
    assert actual == [("alpha ", "Ann", 100.0, "S1", 2.0, 2, 3)]


def test_reconciliation_accounts_for_every_row(spark):
    catalog_df = make_songs_df(spark, [make_song(), make_song(), make_song("S2")])
    events_df = make_events_df(
        spark, [event(), event(), event(page=None), event(song="Omega")]
    )
    actual = collect_sorted(matching.daily_reconciliation(events_df, catalog_df))
    assert actual == [(date(2024, 12, 30), 4, 1, 1, 4, 4, 2)]
