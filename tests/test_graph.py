"""Compare graph jobs with brute-force results on graph structures absent from the sample data."""

import random
from collections import defaultdict
from itertools import combinations, permutations

import pytest

from playmart.graph import queries
from playmart.graph.audiences import (
    build_audiences,
    minhash_candidates,
    similar_audiences,
)
from playmart.graph.communities import detect_artist_communities, louvain_communities
from playmart.graph.flow import flow_rank
from playmart.graph.identity import identity_clusters
from playmart.graph.related import related_artists
from playmart.plans.queries import staged_songplays
from playmart.plans.sql import SONGPLAYS
from playmart.sources.dataset import Dataset
from tests.helpers import assert_same_rows, collect_sorted, run_sql, to_tuples
from tests.made_up import (
    make_play,
    make_plays_df,
    make_clustered_plays,
    make_song,
    make_songs_df,
)


def make_artist_groups(seed, sizes, artists):
    """Return random sets of artist IDs of at most the given sizes, skewed toward low IDs."""
    rng = random.Random(seed)
    weights = [1 / (rank + 5) for rank in range(artists)]
    return [
        {f"A{a}" for a in rng.choices(range(artists), weights, k=size)}
        for size in sizes
    ]


def groups_by_artist(groups):
    group_ids = defaultdict(set)
    for group_id, artists in enumerate(groups):
        for artist in artists:
            group_ids[artist].add(group_id)
    return group_ids


@pytest.mark.parametrize("giants", [[], [900], [900, 900, 300], [60] * 12, [30] * 90])
def test_related_artists_are_exact_with_skewed_sessions(spark, monkeypatch, giants):
    monkeypatch.setattr("playmart.graph.related._MASKS_PER_BLOCK", 3)
    monkeypatch.setattr("playmart.graph.related._ARTISTS_PER_BLOCK", 20)
    sessions = make_artist_groups(
        len(giants), [1, 2, 3, 5, 8] * 30 + giants, artists=150
    )
    rows = [
        make_play(n % 3, n // 3, 0, artist)
        for n, ids in enumerate(sessions)
        for artist in ids
    ]
    rows += [make_play(None, 1, 0, "A1"), make_play(1, 1, 0, None), *rows[:20]]
    artist_sessions = groups_by_artist(sessions)
    expected = []
    for a, ids_a in artist_sessions.items():
        overlaps = [
            (len(ids_a & ids_b), len(ids_a | ids_b), b)
            for b, ids_b in artist_sessions.items()
            if b != a
        ]
        ranked = sorted(
            (-shared, -shared / union, b)
            for shared, union, b in overlaps
            if shared >= 2
        )
        expected += [
            (a, b, -n, -j, rank) for rank, (n, j, b) in enumerate(ranked[:4], start=1)
        ]
    actual_df = related_artists(
        make_plays_df(spark, rows), size=4, long_session=10, most_giants=70
    )
    assert_same_rows(collect_sorted(actual_df), expected)


@pytest.mark.parametrize("threshold", [0.1, 0.3, 0.5, 1.0])
def test_similar_audiences_finds_all_pairs_meeting_threshold(spark, threshold):
    users = make_artist_groups(4, [2, 5, 9, 14, 25] * 8 + [2000] * 2, artists=80)
    users = [artists | {"Twin"} if "A9" in artists else artists for artists in users]
    rows = [
        make_play(user, 1, 0, artist)
        for user, artists in enumerate(users)
        for artist in artists
    ]
    listeners = {
        a: user_ids
        for a, user_ids in groups_by_artist(users).items()
        if len(user_ids) >= 5
    }
    scored_pairs = [
        (
            a,
            b,
            len(listeners[a] & listeners[b]),
            len(listeners[a] & listeners[b]) / len(listeners[a] | listeners[b]),
        )
        for a, b in combinations(sorted(listeners), 2)
    ]
    expected = [pair for pair in scored_pairs if pair[3] >= threshold]
    assert expected
    actual_df = similar_audiences(
        make_plays_df(spark, rows), threshold, min_listeners=5
    )
    assert_same_rows(collect_sorted(actual_df), expected)


def test_minhash_candidates_grow_sublinearly_with_audience_size(
    spark, sample_dir, large_dir
):
    candidates_per_row = []
    for data_dir in (sample_dir, large_dir):
        audiences_df = build_audiences(staged_songplays(Dataset(spark, data_dir)), 10)
        candidates_per_row.append(
            minhash_candidates(audiences_df, 0.3, 10, 3, 0.01).count()
            / audiences_df.count()
        )
    assert candidates_per_row[1] < candidates_per_row[0]


def test_user_who_played_every_artist_generates_no_candidates(spark):
    rows = [
        make_play(user and 10 * n + user, 1, 0, f"A{n}")
        for n in range(300)
        for user in range(10)
    ]
    assert minhash_candidates(
        build_audiences(make_plays_df(spark, rows), 10), 0.3, 10, 3, 0.01
    ).isEmpty()


def test_louvain_iterates_until_chain_converges_to_one_community(spark):
    # Each node's heavier edge leads to its predecessor, so labels propagate one hop per iteration.
    chain = [(f"n{n:02d}", f"n{n + 1:02d}", 100 - n) for n in range(15)]
    edges = chain + [(target, source, weight) for source, target, weight in chain]
    edges_df = spark.createDataFrame(
        edges, "source string, target string, weight bigint"
    )
    actual_df = louvain_communities(edges_df, resolution=0.001, tolerance=0)
    assert actual_df.select("community").distinct().count() == 1


def test_identity_clusters_handle_long_chains_and_widely_shared_names(spark):
    chain = [
        (f"C{n:03d}", f"link {n + offset}") for n in range(300) for offset in (0, 1)
    ]
    same_name = [(f"V{n:03d}", " VARIOUS" if n % 2 else "various ") for n in range(500)]
    isolated = [("L1", ""), ("L2", " "), ("L3", None), ("L4", None), (None, "various")]
    rows = [
        make_song(artist_id=id_, artist_name=name)
        for id_, name in chain + same_name + isolated
    ]
    expected = {(id_, "C000", 300) for id_, _ in chain} | {
        (id_, "V000", 500) for id_, _ in same_name
    }
    expected |= {(id_, id_, 1) for id_, _ in isolated if id_}
    assert collect_sorted(identity_clusters(make_songs_df(spark, rows))) == sorted(
        expected
    )


def test_flow_rank_redistributes_dangling_node_scores(spark):
    sessions = ["AB", "AB", "AC", "BC", "CBD", "EA", "FF"]
    rows = [
        make_play(1, n, pos, artist)
        for n, s in enumerate(sessions)
        for pos, artist in enumerate(s)
    ]
    transitions = [
        pair for s in sessions for pair in zip(s, s[1:]) if pair[0] != pair[1]
    ]
    scores = dict.fromkeys("ABCDE", 0.2)
    for _ in range(7):
        contributions = dict.fromkeys(scores, 0.0)
        for artist, score in scores.items():
            targets = [dst for src, dst in transitions if src == artist] or list(scores)
            for target in targets:
                contributions[target] += score / len(targets)
        scores = {
            artist: 0.03 + 0.85 * total for artist, total in contributions.items()
        }
    expected = [
        (a, sum(dst == a for _, dst in transitions), score)
        for a, score in scores.items()
    ]
    assert_same_rows(
        collect_sorted(flow_rank(make_plays_df(spark, rows), iterations=7)), expected
    )


def test_detects_planted_communities_despite_hub_artist(spark):
    rows = [*make_clustered_plays(seed=1), make_play(1, "solo", 0, "Hermit")]
    members = defaultdict(set)
    for row in detect_artist_communities(make_plays_df(spark, rows)).collect():
        members[row.community_id, row.community_size].add(row.artist_id)
    assert all((min(ids), len(ids)) == label for label, ids in members.items())
    id_prefixes = sorted(
        sorted({id_[0] for id_ in ids - {"Star"}}) for ids in members.values()
    )
    assert id_prefixes == [["H"], ["a"], ["b"], ["c"], ["d"]]


def test_louvain_aggregation_merges_communities_when_local_moves_cannot(spark):
    # Three cliques, each made of three node pairs with heavy edges within pairs and light between.
    edges = [
        (f"{clique}{a}", f"{clique}{b}", 5 if a // 2 == b // 2 else 1)
        for clique in "xyz"
        for a, b in permutations(range(6), 2)
    ]
    edges_df = spark.createDataFrame(
        edges, "source string, target string, weight bigint"
    )
    assert (
        louvain_communities(edges_df, levels=1).select("community").distinct().count()
        == 9
    )
    actual = {
        (node[0], community)
        for node, community in louvain_communities(edges_df).collect()
    }
    assert len(actual) == len({community for _, community in actual}) == 3


def test_sample_communities_exceed_modularity_threshold(spark, sample_dir):
    community_by_artist = {
        row[0]: row[1]
        for row in queries.artist_communities(spark, sample_dir).collect()
    }
    sessions_sql = f"""
        SELECT list(DISTINCT artist_id) FROM ({SONGPLAYS})
        WHERE artist_id IS NOT NULL AND user_id IS NOT NULL GROUP BY user_id, session_id"""
    pairs = [
        p
        for (ids,) in to_tuples(run_sql(sessions_sql, sample_dir))
        for p in combinations(ids, 2)
    ]
    labels = [community_by_artist[artist] for pair in pairs for artist in pair]
    internal_fraction = sum(
        community_by_artist[a] == community_by_artist[b] for a, b in pairs
    ) / len(pairs)
    random_baseline = sum(
        (labels.count(label) / len(labels)) ** 2 for label in set(labels)
    )
    assert internal_fraction - random_baseline > 0.25


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_every_played_artist_is_in_exactly_one_community(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    played_artists_sql = (
        f"SELECT DISTINCT artist_id FROM ({SONGPLAYS}) WHERE artist_id IS NOT NULL"
    )
    actual = collect_sorted(
        queries.artist_communities(spark, data_dir).select("artist_id")
    )
    assert_same_rows(actual, to_tuples(run_sql(played_artists_sql, data_dir)))
