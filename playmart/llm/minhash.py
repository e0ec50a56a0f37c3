"""Detect near-duplicate documents using one-permutation MinHash with optimal densification.

1. Sketch each text in a single pass and map exact duplicates to the copy with the smallest id.
2. Hash sketch bands into LSH buckets. Within each bucket, connect documents with similar sketches
   using star graphs of candidate edges, which takes fewer edges than the bucket has members.
3. Shuffle only the candidates' texts. Within each candidate cluster, verify edges against the full
   shingle sets, again using star graphs, and return the connected components.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.arrays import (
    to_binary_array,
    offsets_from_lengths,
    count_pairs,
    flatten_bytes,
    mix64,
    parent_indices,
    concat_ranges,
)
from playmart.llm.stars import connect_within_groups
from playmart.llm.tasks import add_computed_columns, sanitize_text
from playmart.llm.words import ASCII_SPACES, split_words
from playmart.operators.joins import lookup_join, replicate_if_small
from playmart.sources.scratch import materialize, temporary_folder

NUM_BINS = 384
# Maximum probability that two documents exactly at the threshold share no LSH bucket.
MAX_FALSE_NEGATIVE_RATE = 2e-4
# Reject a pair only if its sketch similarity is over this many standard errors below the threshold.
_SKETCH_MARGIN = 6
_EMPTY_BIN = np.iinfo(np.uint64).max


def find_near_duplicate_groups(
    documents: DataFrame,
    *,
    id: str = "doc_id",
    text: str = "text",
    shingle_words: int = 5,
    min_percent: int = 80,
    block_bytes: int = 2**19,
) -> DataFrame:
    """Group near-duplicates, returning each document's id, n_shingles, component_id and kept flag.

    Each document is represented by its distinct shingles of ``shingle_words`` words, split on ASCII
    whitespace with A-Z lowercased. A shorter text forms a single shingle. Two documents are linked
    if their Jaccard similarity is at least ``min_percent`` percent. component_id is the smallest id
    in the connected component, and that document is marked as kept. There are no false positives.
    A pair exactly at the threshold is missed with probability ``MAX_FALSE_NEGATIVE_RATE``, and more
    similar pairs are missed far less often.

    Null, empty or blank texts have no shingles and never match. Ids must be integers. Rows with a
    null id are dropped, and rows that share an id are deduplicated by keeping the text with the
    smallest SHA-256. Other columns are not read.

    Args:
        block_bytes: block size in bytes for comparing a bucket's sketches or a cluster's texts.
    """
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError("shingle_words must be positive and min_percent from 1 to 100")
    texts = documents.select(
        F.col(id).cast("bigint").alias("id"), sanitize_text(text).alias("text")
    )
    texts = texts.filter("id IS NOT NULL")
    with temporary_folder(documents.sparkSession, "minhash") as scratch_dir:
        sketches = _sketch_documents(texts, shingle_words, scratch_dir)
        representatives = sketches.filter("id = first_id AND n_shingles > 0")
        candidates = connect_within_groups(
            _assign_lsh_buckets(representatives, min_percent / 100),
            representatives.select("id", F.col("sketch").alias("payload")),
            partial(_compare_sketches, min_percent / 100),
            block_bytes,
            scratch_dir,
        )
        candidate_texts = materialize(
            _candidate_texts(texts, candidates, representatives, scratch_dir),
            scratch_dir,
        )
        components = connect_within_groups(
            candidate_texts.select("group", "id", "weight"),
            candidate_texts.select("id", "payload"),
            partial(_compare_sets, shingle_words, min_percent),
            block_bytes,
            scratch_dir,
        )
        labelled = lookup_join(
            sketches, components.toDF("first_id", "component"), "first_id"
        )
        component = F.coalesce("component", "first_id")
        return materialize(
            labelled.select(
                F.col("id").alias(id),
                "n_shingles",
                component.alias("component_id"),
                (component == F.col("id")).alias("kept"),
            )
        )


def drop_near_duplicates(
    documents: DataFrame, *, id: str = "doc_id", **options
) -> DataFrame:
    """Drop near-duplicate documents, keeping the rows with the smallest id in each group unchanged.

    Rows with a null id are kept. ``options`` are passed to ``find_near_duplicate_groups``.
    """
    duplicates = (
        find_near_duplicate_groups(documents, id=id, **options)
        .filter("NOT kept")
        .select(id)
    )
    return documents.join(
        replicate_if_small(duplicates), documents[id] == duplicates[id], "left_anti"
    )


def choose_rows_per_band(threshold: float) -> int:
    """Return the largest band size that meets ``MAX_FALSE_NEGATIVE_RATE``, or 1 if none does."""
    valid_sizes = (
        r
        for r in range(1, NUM_BINS + 1)
        if (1 - threshold**r) ** (NUM_BINS // r) <= MAX_FALSE_NEGATIVE_RATE
    )
    return max(valid_sizes, default=1)


@dataclass(frozen=True)
class ShingleSets:
    """Exact shingle sets for a batch of texts.

    Attributes:
        vocabulary: the distinct words.
        shingles: one row of word codes per distinct shingle, padded with -1 for short texts.
        members, bounds: text ``i`` has the shingles ``members[bounds[i]:bounds[i + 1]]``.
    """

    vocabulary: pa.Array
    shingles: np.ndarray
    members: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, size: int) -> ShingleSets:
        words = split_words(texts, ASCII_SPACES)
        shingle_counts = np.minimum(
            words.counts, np.maximum(words.counts - size + 1, 1)
        )
        starts = words.bounds[:-1] + size * np.arange(len(texts))
        padded = np.full(len(words.codes) + size * len(texts), -1, np.int32)
        padded[concat_ranges(starts, words.counts)] = words.codes
        windows = np.lib.stride_tricks.sliding_window_view(padded, size)[
            concat_ranges(starts, shingle_counts)
        ]

        encoded = to_binary_array(
            windows.ravel(), 4 * size * np.arange(len(windows) + 1)
        ).dictionary_encode()
        shingles = np.frombuffer(
            flatten_bytes(encoded.dictionary)[0], np.int32
        ).reshape(-1, size)
        text_indices, members, _ = count_pairs(
            parent_indices(offsets_from_lengths(shingle_counts)),
            encoded.indices.to_numpy(),
        )
        bounds = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        return cls(words.vocabulary, shingles, members, bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each shingle in ``members``, based only on its words."""
        words = [*self.vocabulary.to_pylist(), b""]
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        hashes = np.zeros(len(self.shingles), np.uint64)
        for codes in self.shingles.T:
            hashes = mix64(hashes + word_hashes[codes])
        return hashes[self.members]


def compute_sketches(sets: ShingleSets) -> np.ndarray:
    """Compute a MinHash sketch of ``NUM_BINS`` bytes for each set.

    The fraction of matching bins between two sketches estimates the sets' Jaccard similarity.
    Each shingle is hashed once to select a bin, and each bin keeps its minimum hash (Li, Owen and
    Zhang, 2012). An empty bin copies the first non-empty bin in its own random probe order, which
    is the minimum-variance densification (Shrivastava, 2017).
    """
    hashes, bins = sets.hashes(), np.arange(NUM_BINS)
    min_hashes = np.full((len(sets.bounds) - 1, NUM_BINS), _EMPTY_BIN, np.uint64)
    flat_indices = parent_indices(sets.bounds) * NUM_BINS + (
        (hashes >> 32) * NUM_BINS >> 32
    ).astype(np.int64)
    np.minimum.at(min_hashes.ravel(), flat_indices, hashes)
    probe_order, probe_rank = _probe_orders()
    for row in np.flatnonzero(np.diff(sets.bounds)):
        sketch = min_hashes[row]
        sketch[:] = sketch[
            probe_order[bins, probe_rank[sketch != _EMPTY_BIN].min(axis=0)]
        ]
    # Mix in the bin index so that bins densified from the same value collide independently.
    return (mix64(min_hashes + bins.astype(np.uint64)) >> 56).astype(np.uint8)


@cache
def _probe_orders() -> tuple[np.ndarray, np.ndarray]:
    """Return ``probe_order[bin, rank]`` and its inverse, ``probe_rank[probed_bin, bin]``.

    Each bin probes itself first.
    """
    sort_keys = mix64(np.arange(1, NUM_BINS * NUM_BINS + 1, dtype=np.uint64)).reshape(
        NUM_BINS, NUM_BINS
    )
    np.fill_diagonal(sort_keys, 0)
    probe_order = np.argsort(sort_keys, axis=1)
    return probe_order, np.ascontiguousarray(
        np.argsort(probe_order, axis=1).T, np.int16
    )


def _sketch_documents(
    texts: DataFrame, shingle_words: int, scratch_dir: str
) -> DataFrame:
    """Return each id's digest, n_shingles, sketch and first_id (smallest id with the same text)."""
    schema = "digest binary, n_shingles bigint, sketch binary"
    sketches = add_computed_columns(
        texts, [F.col("text")], partial(_sketch_texts, shingle_words), schema
    )
    deduplicated = sketches.groupBy("id").agg(
        F.min(F.struct("digest", "n_shingles", "sketch"))
    )
    sketches = materialize(
        deduplicated.toDF("id", "found").select("id", "found.*"), scratch_dir
    )
    digest_groups = (
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
    )
    joined = lookup_join(
        sketches, digest_groups.filter("copies > 1").drop("copies"), "digest"
    )
    return materialize(
        joined.withColumn("first_id", F.coalesce("first_id", "id")), scratch_dir
    )


def _sketch_texts(shingle_words: int, texts: pa.Array) -> dict:
    sets = ShingleSets.of(texts, shingle_words)
    return {
        "digest": [hashlib.sha256(text.as_buffer()).digest() for text in texts],
        "n_shingles": np.diff(sets.bounds),
        "sketch": to_binary_array(
            compute_sketches(sets).ravel(), NUM_BINS * np.arange(len(texts) + 1)
        ),
    }


def _assign_lsh_buckets(sketches: DataFrame, threshold: float) -> DataFrame:
    rows_per_band = choose_rows_per_band(threshold)
    banded = sketches.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(NUM_BINS // rows_per_band - 1)))
    )
    bucket = F.xxhash64(
        "band", F.substring("sketch", F.col("band") * rows_per_band + 1, rows_per_band)
    )
    return banded.select(bucket.alias("group"), "id", F.lit(NUM_BINS).alias("weight"))


def _candidate_texts(
    texts: DataFrame, candidates: DataFrame, sketches: DataFrame, scratch_dir: str
) -> DataFrame:
    """Return (group, id, weight, payload) with each candidate's cluster, id, byte size and text."""
    candidate_digests = materialize(
        candidates.join(sketches.select("id", "digest"), "id"), scratch_dir
    )
    joined = texts.join(replicate_if_small(candidate_digests), "id")
    # Use startswith because an equality would become a join key and rehash every text.
    joined = joined.filter(F.startswith(F.unhex(F.sha2("text", 256)), "digest"))
    return joined.dropDuplicates(["id"]).select(
        F.col("component").alias("group"),
        "id",
        F.octet_length("text").alias("weight"),
        F.col("text").alias("payload"),
    )


def _compare_sketches(threshold: float, payloads: pa.Array) -> Callable:
    sketches = np.frombuffer(flatten_bytes(payloads)[0], np.uint8).reshape(-1, NUM_BINS)
    min_matches = NUM_BINS * threshold - _SKETCH_MARGIN * math.sqrt(
        NUM_BINS * threshold * (1 - threshold)
    )
    return (
        lambda hub, others: (sketches[others] == sketches[hub]).sum(
            axis=1, dtype=np.int16
        )
        >= min_matches
    )


def _compare_sets(shingle_words: int, min_percent: int, texts: pa.Array) -> Callable:
    sets = ShingleSets.of(texts, shingle_words)
    sizes = np.diff(sets.bounds)
    in_hub = np.zeros(len(sets.shingles), bool)

    def is_similar(hub: int, others: np.ndarray) -> np.ndarray:
        hub_shingles = sets.members[sets.bounds[hub] : sets.bounds[hub + 1]]
        in_hub[hub_shingles] = True
        is_shared = in_hub[
            sets.members[concat_ranges(sets.bounds[others], sizes[others])]
        ]
        in_hub[hub_shingles] = False
        num_shared = np.add.reduceat(
            is_shared, offsets_from_lengths(sizes[others])[:-1], dtype=np.int64
        )
        return 100 * num_shared >= min_percent * (
            sizes[hub] + sizes[others] - num_shared
        )

    return is_similar
