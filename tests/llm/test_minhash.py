import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from playmart.llm.components import find_connected_components
from playmart.llm.minhash import (
    NUM_BINS,
    ShingleSets,
    choose_rows_per_band,
    drop_near_duplicates,
    find_near_duplicate_groups,
    compute_sketches,
)
from playmart.llm.tasks import map_batches
from playmart.sources.scratch import create_scratch_folder
from tests.helpers import NO_BROADCASTS, collect_sorted, settings
from tests.llm.made_up import (
    documents,
    apply_random_edits,
    make_df,
    prose,
    random_words,
)
from tests.llm.oracles import reference_connected_components


def make_shingles(text, size):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[n : n + size])
        for n in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_deduplicate(texts, size):
    shingle_sets = [make_shingles(text, size) for text in texts]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (m, n) for (m, a), (n, b) in pairs if a and 100 * len(a & b) >= 80 * len(a | b)
    ]
    component_ids = reference_connected_components(len(texts), edges)
    return [
        (n, len(shingle_sets[n]), component_id, n == component_id)
        for n, component_id in enumerate(component_ids)
    ]


def make_near_duplicate_corpus():
    """Build texts with pairs above and below the threshold, an edit chain and a shared prefix."""
    texts = [apply_random_edits(random_words(0, 100), n, n % 9) for n in range(150)] + [
        random_words(1, 40)
    ] * 30
    texts += [
        apply_random_edits(random_words(n // 4, 50), n, n % 6) for n in range(8, 120)
    ]
    texts += [
        random_words(200, 60) + random_words(n, 3 + n % 25) for n in range(201, 280)
    ]
    texts.append(random_words(300, 120))
    for step in range(40):
        texts.append(apply_random_edits(texts[-1], step, 2))
    texts = [" ".join(text) for text in texts]
    texts += [None, "", " \n", "one", "ONE\t", "É", "é", "a b a"]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize(("size", "block_bytes"), [(2, 2**19), (2, 4000), (5, 4000)])
def test_groups_match_brute_force_regardless_of_bucket_splits(spark, size, block_bytes):
    texts = make_near_duplicate_corpus()
    with settings(
        spark, NO_BROADCASTS | {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}
    ):
        groups_df = find_near_duplicate_groups(
            documents(spark, texts), shingle_words=size, block_bytes=block_bytes
        )
    assert collect_sorted(groups_df) == brute_force_deduplicate(texts, size)


@pytest.mark.parametrize("length", [9, 90, 2700])
def test_sketches_estimate_jaccard_similarity_and_collide_at_threshold(length):
    shift, num_pairs = length // 9, 300
    texts = [
        " ".join(f"{pair}-{word}" for word in range(start, start + length))
        for pair in range(num_pairs)
        for start in (0, shift)
    ]
    sketches = compute_sketches(ShingleSets.of(pa.array(texts), 1))
    bin_matches = sketches[::2] == sketches[1::2]
    assert bin_matches.mean() == pytest.approx(0.8, abs=0.006)
    assert bin_matches.mean(axis=1).std() < 1.3 * np.sqrt(0.8 * 0.2 / NUM_BINS)
    assert (
        bin_matches.reshape(num_pairs, -1, choose_rows_per_band(0.8))
        .all(axis=2)
        .any(axis=1)
        .all()
    )


def test_threshold_is_exact_and_long_texts_are_not_truncated(spark):
    words = [f"w{n}" for n in range(400_000)]
    texts = [
        "a b c d e",
        "a b c d",
        "a b c",
        words,
        words[:320_000],
        words[:200_000] + ["x"] * 99,
    ]
    texts = [text if isinstance(text, str) else " ".join(text) for text in texts]
    groups_df = find_near_duplicate_groups(documents(spark, texts), shingle_words=1)
    assert [row[2] for row in collect_sorted(groups_df)] == [0, 0, 2, 3, 3, 5]


def test_deduplication_preserves_extra_columns_and_rows_with_null_ids(spark):
    rows = [
        (2, prose(1)),
        (2, prose(1)),
        (3, prose(1) + " more"),
        (None, prose(1)),
        (4, None),
    ]
    conflicting_columns = dict.fromkeys(
        ["id", "kept", "component_id", "digest", "group"], F.lit("x")
    )
    docs_df = make_df(spark, rows, "doc_id bigint, text string").withColumns(
        conflicting_columns
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [row[0] for row in collect_sorted(deduplicated_df)] == [2, 2, 4, None]


def test_empty_input_returns_no_groups(spark):
    groups_df = find_near_duplicate_groups(documents(spark, []))
    assert (
        groups_df.columns == ["doc_id", "n_shingles", "component_id", "kept"]
        and groups_df.isEmpty()
    )


@pytest.mark.parametrize("task_links", [0, 1000])
def test_single_task_and_distributed_components_match_reference(spark, task_links):
    rng = random.Random(1)
    edges = [rng.sample(range(60), 2) for _ in range(45)]
    component_ids = reference_connected_components(60, edges)
    edges_df = make_df(spark, edges, "source bigint, target bigint")
    components_df = find_connected_components(
        edges_df, create_scratch_folder(spark, "test"), task_links
    )
    assert collect_sorted(components_df) == [
        (n, component_ids[n]) for n in sorted(set(sum(edges, [])))
    ]


def test_small_graph_is_reduced_in_parallel_and_merged_across_partitions(
    spark, monkeypatch
):
    partition_counts = []

    def spy_map_batches(df, *args):
        partition_counts.append(df.rdd.getNumPartitions())
        return map_batches(df, *args)

    monkeypatch.setattr("playmart.llm.components.map_batches", spy_map_batches)
    chain_df = make_df(
        spark, [(n, n + 1) for n in range(40)], "source bigint, target bigint"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        components_df = find_connected_components(
            chain_df, create_scratch_folder(spark, "test")
        )
    assert (
        collect_sorted(components_df) == [(n, 0) for n in range(41)]
        and min(partition_counts) > 1
    )


def test_small_graph_task_count_is_bounded_regardless_of_shuffle_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    shuffle_conf = NO_BROADCASTS | {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": str(3 * parallelism),
    }
    edges_df = spark.range(0, 1000, 2).selectExpr("id AS source", "id + 1 AS target")
    with settings(spark, shuffle_conf):
        components_df = find_connected_components(
            edges_df, create_scratch_folder(spark, "test")
        )
    assert len(components_df.inputFiles()) <= parallelism
    assert collect_sorted(components_df) == [(n, n - n % 2) for n in range(1000)]
