"""Tests for the ML models: held-out accuracy, data leakage and edge-case inputs."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from playmart.functions.times import datetime_to_ms
from playmart.graph.communities import build_artist_edges, louvain_communities
from playmart.learning import queries
from playmart.learning.embeddings import nearest_songs, song_embeddings
from playmart.learning.forecast import (
    HOURS_PER_WEEK,
    forecast_from_history,
    forecast_week,
)
from playmart.learning.propensity import build_feature_snapshots
from playmart.learning.recommend import recommend_artists
from playmart.learning.release_year import predict_release_years
from playmart.learning.segments import DAY_PARTS, listener_segments
from playmart.plans.sql import SONGPLAYS
from tests.helpers import assert_same_rows, collect_sorted, run_sql, settings, to_tuples
from tests.made_up import (
    HOUR_MS,
    event,
    make_events_df,
    make_play,
    make_plays_df,
    make_clustered_plays,
)

CUTOFF_MS = datetime_to_ms(queries.CUTOFF)
FORTNIGHT_MS = 14 * 24 * HOUR_MS


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def copy_dataset_before(cutoff_ms, data_dir, output_dir):
    events = pq.read_table(f"{data_dir}/staging_events.parquet")
    pq.write_table(
        events.filter(pc.field("ts") < cutoff_ms), output_dir / "staging_events.parquet"
    )
    return str(output_dir)


def artists_by_user(data_dir, cutoff_operator):
    sql = f"""
        SELECT user_id, list(DISTINCT artist_id) FROM ({SONGPLAYS})
        WHERE user_id IS NOT NULL AND artist_id IS NOT NULL
          AND start_time {cutoff_operator} TIMESTAMP '{queries.CUTOFF}'
        GROUP BY user_id"""
    return {user: set(artists) for user, artists in to_tuples(run_sql(sql, data_dir))}


def collect_recommendations(spark, data_dir):
    recommendations = defaultdict(list)
    for user, rank, artist, score in collect_sorted(
        queries.recommend_artists(spark, data_dir)
    ):
        recommendations[user].append((rank, artist, score))
    return recommendations


def test_recommends_up_to_ten_unplayed_artists_per_user(spark, data_dir):
    history = artists_by_user(data_dir, "<")
    recommendations = collect_recommendations(spark, data_dir)
    all_artists = set().union(*history.values())
    assert recommendations.keys() <= history.keys()
    for user, played in history.items():
        ranks, artists, scores = (
            [row[i] for row in recommendations[user]] for i in range(3)
        )
        assert ranks == list(range(1, min(10, len(all_artists - played)) + 1))
        assert len(set(artists) & (all_artists - played)) == len(artists)
        assert scores == sorted(scores, reverse=True) and all(
            0 < s <= 1 for s in scores
        )


def test_recommendations_outperform_popularity_baseline(spark, large_dir):
    train = artists_by_user(large_dir, "<")
    held_out = artists_by_user(large_dir, ">=")
    listener_counts = Counter(
        artist for artists in train.values() for artist in artists
    )
    popular = sorted(
        listener_counts, key=lambda artist: (-listener_counts[artist], artist)
    )
    recommendations = collect_recommendations(spark, large_dir)
    hits = 0
    baseline_hits = 0
    for user in train.keys() & held_out.keys():
        hits += any(artist in held_out[user] for _, artist, _ in recommendations[user])
        baseline_hits += bool(
            held_out[user] & set([a for a in popular if a not in train[user]][:10])
        )
    assert hits > 1.2 * baseline_hits


def test_recommendations_match_brute_force_scoring(spark):
    rows = [*make_clustered_plays(seed=2), make_play(500, 1, 0, "Hermit")]
    plays = make_plays_df(spark, rows)
    interactions = {(row["user_id"], row["artist_id"]) for row in rows}
    community = {"Hermit": "Hermit"} | dict(
        louvain_communities(build_artist_edges(plays)).collect()
    )
    listener_counts = Counter(artist for _, artist in interactions)
    community_counts = Counter(community[artist] for _, artist in interactions)
    expected = []
    for user in {user for user, _ in interactions}:
        user_counts = Counter(
            community[artist] for listener, artist in interactions if listener == user
        )
        scores = [
            (
                user_counts[community[a]] * n / community_counts[community[a]]
                + 5 * n / len(interactions)
            )
            / (user_counts.total() + 5)
            for a, n in listener_counts.items()
            if (user, a) not in interactions
        ]
        expected += [
            (user, *ranked)
            for ranked in enumerate(sorted(scores, reverse=True)[:10], 1)
        ]
    assert_same_rows(
        collect_sorted(recommend_artists(plays).drop("artist_id")), expected
    )


OUTCOMES = f"""
    SELECT userid, first(level ORDER BY ts DESC, level) FILTER (recent) AS level,
           count(*) FILTER (soon AND page = 'NextSong') = 0 AS lapsed,
           count(*) FILTER (soon AND page = 'SubmitUpgrade') > 0 AS upgraded
    FROM (SELECT *, ts - {CUTOFF_MS} BETWEEN 0 AND {FORTNIGHT_MS - 1} AS soon,
                 page = 'NextSong' AND {CUTOFF_MS} - ts BETWEEN 1 AND {2 * FORTNIGHT_MS} AS recent
          FROM staging_events WHERE userid IS NOT NULL)
    GROUP BY userid HAVING bool_or(recent)"""

# Model name -> (prediction query, SQL for the expected users and labels, minimum ROC AUC).
PROPENSITIES = {
    "lapse": (
        queries.predict_listener_lapse,
        f"SELECT userid, lapsed FROM ({OUTCOMES})",
        0.72,
    ),
    "upgrade": (
        queries.predict_upgrade,
        f"SELECT userid, upgraded FROM ({OUTCOMES}) WHERE level = 'free'",
        0.63,
    ),
}


@pytest.mark.parametrize("model", PROPENSITIES)
def test_propensity_model_scores_eligible_users(spark, data_dir, model):
    query, labels_sql, _ = PROPENSITIES[model]
    predictions = collect_sorted(query(spark, data_dir))
    assert_same_rows(
        [row[:2] for row in predictions], to_tuples(run_sql(labels_sql, data_dir))
    )
    assert all(0 <= row[2] <= 1 for row in predictions)


@pytest.mark.parametrize("model", PROPENSITIES)
def test_propensity_model_meets_min_auc_without_leakage(
    spark, large_dir, tmp_path, model
):
    query, _, min_auc = PROPENSITIES[model]
    _, labels, probabilities = map(
        np.array, zip(*collect_sorted(query(spark, large_dir)))
    )
    assert (probabilities[labels][:, None] > probabilities[~labels]).mean() >= min_auc
    assert probabilities.mean() == pytest.approx(labels.mean(), abs=0.06)
    pre_cutoff_rows = collect_sorted(
        query(spark, copy_dataset_before(CUTOFF_MS, large_dir, tmp_path))
    )
    assert [row[2] for row in pre_cutoff_rows] == list(probabilities)


def test_segments_are_converged_kmeans_clusters(spark, data_dir):
    users = queries.listener_segments(spark, data_dir).toArrow().to_pandas()
    share_exprs = ", ".join(
        f"avg((hour(epoch_ms(ts)) // 6 = {part})::INT)" for part in range(4)
    )
    expected_sql = f"""
        SELECT userid, {share_exprs}
        FROM (SELECT DISTINCT userid, ts FROM staging_events WHERE page = 'NextSong')
        WHERE userid IS NOT NULL AND ts IS NOT NULL GROUP BY userid"""
    actual = list(users[["user_id", *DAY_PARTS]].itertuples(index=False, name=None))
    assert_same_rows(actual, to_tuples(run_sql(expected_sql, data_dir)))
    if users.empty:
        return
    points = users[list(DAY_PARTS)]
    assigned_dist = np.linalg.norm(
        points - points.groupby(users.segment).transform("mean"), axis=1
    )
    centroids = points.groupby(users.segment).mean().to_numpy()
    nearest_dist = np.linalg.norm(points.to_numpy()[:, None] - centroids, axis=2).min(
        axis=1
    )
    baseline_residuals = points - points.groupby(points.idxmax(axis=1)).transform(
        "mean"
    )
    assert users.distance.to_numpy() == pytest.approx(assigned_dist)
    assert (assigned_dist <= nearest_dist + 1e-12).mean() >= 0.99
    assert (assigned_dist**2).sum() <= (baseline_residuals**2).sum().sum() + 1e-9


def make_night_listener_events(spark):
    rows = [
        event(user, hour * HOUR_MS + n)
        for user in range(12)
        for hour, play_count in ((0, 10), (6 * (user % 4), 4 + user % 3))
        for n in range(play_count)
    ]
    return make_events_df(spark, rows)


def test_finds_four_segments_when_all_users_peak_at_night(spark):
    segments = defaultdict(set)
    for row in listener_segments(make_night_listener_events(spark)).collect():
        segments[row.segment].add(row.user_id % 4)
    assert sorted(map(sorted, segments.values())) == [[0], [1], [2], [3]]


def test_segmentation_raises_when_not_converged(spark):
    with pytest.raises(RuntimeError, match="did not settle"):
        listener_segments(make_night_listener_events(spark), max_iterations=1)


def test_training_snapshots_allow_long_lookback_and_reject_labels_past_cutoff(spark):
    events = make_events_df(spark, [event(1, CUTOFF_MS - 10 * FORTNIGHT_MS)])
    snapshots = build_feature_snapshots(events, queries.CUTOFF, training_days=[14, 130])
    assert collect_sorted(snapshots.select("user_id", "snapshot", "lapsed")) == [
        (1, -130, True)
    ]
    with pytest.raises(ValueError, match="at least 14 days"):
        build_feature_snapshots(events, queries.CUTOFF, training_days=[13])


def hourly_plays(data_dir):
    sql = f"""
        SELECT floor((ts - {datetime_to_ms(queries.FORECAST_START)}) / {HOUR_MS})::BIGINT AS hour,
               count(DISTINCT (userid, sessionid, ts))
        FROM staging_events WHERE page = 'NextSong' GROUP BY hour"""
    return Counter(dict(to_tuples(run_sql(sql, data_dir))))


def test_forecast_covers_every_hour_of_the_week(spark, data_dir):
    hours, actual, forecast = zip(
        *collect_sorted(queries.forecast_hourly_plays(spark, data_dir))
    )
    plays = hourly_plays(data_dir)
    assert hours[0] == queries.FORECAST_START and len(set(hours)) == HOURS_PER_WEEK
    assert list(actual) == [plays[hour] for hour in range(HOURS_PER_WEEK)]
    assert all(math.isfinite(value) and value >= 0 for value in forecast)


def test_forecast_outperforms_seasonal_naive_without_leakage(
    spark, large_dir, tmp_path
):
    _, actual, forecast = zip(
        *collect_sorted(queries.forecast_hourly_plays(spark, large_dir))
    )
    plays = hourly_plays(large_dir)
    naive_forecast = [plays[hour - HOURS_PER_WEEK] for hour in range(HOURS_PER_WEEK)]
    error, naive_error = np.abs(np.subtract([forecast, naive_forecast], actual)).sum(
        axis=1
    )
    assert error < 0.9 * naive_error
    history_dir = copy_dataset_before(
        datetime_to_ms(queries.FORECAST_START), large_dir, tmp_path
    )
    assert (
        tuple(
            row[2]
            for row in collect_sorted(queries.forecast_hourly_plays(spark, history_dir))
        )
        == forecast
    )


def make_history_df(spark, series):
    rows = [(int(i) - len(series), round(series[i])) for i in np.flatnonzero(series)]
    return spark.createDataFrame(rows, "hour bigint, plays bigint")


def test_forecast_captures_trend_and_weekly_seasonality_and_ignores_outliers(spark):
    hours = np.arange(53 * HOURS_PER_WEEK)
    seasonality = (2 + np.sin(hours * math.tau / 24)) * np.where(
        hours // 24 % 7 == 6, 0.5, 1
    )
    series = 1e5 * seasonality * (1 + hours / 4000) * (hours > 43.4 * HOURS_PER_WEEK)
    series[[100, 42 * HOURS_PER_WEEK]] = 3
    forecast = forecast_from_history(
        make_history_df(spark, series[:-HOURS_PER_WEEK]), epoch_hour=0
    )
    assert forecast == pytest.approx(series[-HOURS_PER_WEEK:], rel=0.04)


def test_forecast_uses_history_of_any_age(spark):
    two_years_ago = (
        datetime_to_ms(queries.FORECAST_START) - 104 * HOURS_PER_WEEK * HOUR_MS
    )
    rows = [
        event(1, two_years_ago + hour * HOUR_MS) for hour in range(2 * HOURS_PER_WEEK)
    ]
    rows.append(event(1, -(2**63)))
    forecast = forecast_week(make_events_df(spark, rows), queries.FORECAST_START)
    assert [row[2] for row in collect_sorted(forecast)] == pytest.approx(
        [1] * HOURS_PER_WEEK
    )


def test_release_year_model_outperforms_median_baseline(spark, sample_dir):
    songs = queries.predict_release_year(spark, sample_dir).toArrow().to_pandas()
    assert songs.song_id.is_unique and songs.predicted_year.between(1900, 2100).all()
    mae = (songs.predicted_year - songs.known_year).abs().mean()
    assert mae < 0.5 * (songs.known_year.median() - songs.known_year).abs().mean()


def predict_years(spark, artist_years):
    rows = [(f"S{n}", artist, year) for n, (artist, year) in enumerate(artist_years)]
    songs = spark.createDataFrame(rows, "song_id string, artist_id string, year int")
    return [row[2] for row in collect_sorted(predict_release_years(songs))]


@pytest.mark.parametrize("artist", ["A", "Newcomer", None])
def test_release_year_prediction_has_no_target_leakage(spark, artist):
    others = [("A", 1980), ("A", 0), ("B", 2010), (None, 1950)]
    predictions = {
        predict_years(spark, [(artist, year), *others])[0]
        for year in (1900, 2100, 0, None)
    }
    assert len(predictions) == 1


def test_single_song_with_known_year_gets_fallback_prediction(spark):
    assert predict_years(spark, [("A", 1950)]) == [2000.0]
    assert predict_years(spark, [("A", 0)]) == [None]


def test_embeddings_rank_next_song_above_random_song_in_held_out_sessions(spark):
    embeddings = song_embeddings(
        make_plays_df(spark, make_clustered_plays(seed=3))
    ).collect()
    vectors = {row.song_id: np.array(row.embedding) for row in embeddings}
    held_out = [
        row["song_id"]
        for row in make_clustered_plays(seed=4)
        if row["song_id"] in vectors
    ]
    negative_samples = random.Random(0).sample(held_out, len(held_out))
    ranked_correctly = [
        vectors[song] @ vectors[next_song] > vectors[song] @ vectors[negative]
        for song, next_song, negative in zip(held_out, held_out[1:], negative_samples)
        if song[0] == next_song[0] != negative[0] and song != next_song
    ]
    assert np.mean(ranked_correctly) > 0.85


def test_embeddings_are_unit_vectors_of_equal_dimension(spark, data_dir):
    embeddings = queries.song_embeddings(spark, data_dir).collect()
    assert len({row.song_id for row in embeddings}) == len(embeddings)
    assert len({len(row.embedding) for row in embeddings}) <= 1
    assert all(
        np.linalg.norm(row.embedding) == pytest.approx(1, abs=1e-5)
        for row in embeddings
    )


def test_embeddings_cover_all_played_songs_and_are_independent_of_partitioning(spark):
    isolated_plays = [
        make_play(900, 1, 0, "a1", "a1-lone"),
        make_play(901, 1, 0, "Hermit", "hermit-lone"),
    ]
    rows = [*make_clustered_plays(seed=3), *isolated_plays]
    runs = []
    for partitions in ("8", "3"):
        with settings(spark, {"spark.sql.shuffle.partitions": partitions}):
            runs.append(collect_sorted(song_embeddings(make_plays_df(spark, rows))))
    assert np.allclose(*[[row[2] for row in run] for run in runs], atol=1e-3)
    vectors = {song: np.array(vector) for song, _, vector in runs[0]}
    assert vectors.keys() == {row["song_id"] for row in rows}
    assert [song for song, contexts, _ in runs[0] if not contexts] == [
        "a1-lone",
        "hermit-lone",
    ]
    artist_vector = vectors["a1-0"] + vectors["a1-1"]
    assert vectors["a1-lone"] == pytest.approx(
        artist_vector / np.linalg.norm(artist_vector), abs=1e-5
    )


def test_nearest_songs_are_ordered_by_similarity(spark):
    vectors = {
        "seed": [1.0, 0.0],
        "far": [-1.0, 0.0],
        "near": [0.8, 0.6],
        "mid": [0.0, 1.0],
    }
    songs = spark.createDataFrame(
        vectors.items(), "song_id string, embedding array<float>"
    )
    assert [row.song_id for row in nearest_songs(songs, "seed", 2).collect()] == [
        "near",
        "mid",
    ]
    assert nearest_songs(songs, "unknown").collect() == []
