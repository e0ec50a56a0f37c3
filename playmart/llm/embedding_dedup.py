"""Near-duplicate detection for embeddings, using Euclidean p-stable LSH (Datar et al., 2004).

Unit vectors with high cosine similarity are close together, so a quantized Gaussian projection
tends to map them to the same cell. Several projections form a bucket key, and multiple hash tables
improve recall. Only ids are replicated across tables; vectors are joined back only for buckets
with more than one member. Candidates are verified with exact cosine similarity, and tasks emit a
count and one edge per vector instead of all pairs. Large buckets are split into blocks, and each
pair of blocks is compared as one tile.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.arrays import flatten_lists, to_list_array, parent_indices
from playmart.llm.components import find_roots, find_connected_components
from playmart.llm.tasks import add_computed_columns, map_tiles
from playmart.operators.joins import lookup_join
from playmart.operators.pairs import with_group_size
from playmart.sources.scratch import materialize, temporary_folder

# Cell width, as a multiple of the distance between two vectors at the similarity threshold.
_CELL_WIDTH = 4
# Operands are quantized to this scale so dot products are exact and cells match across machines.
_QUANTIZATION_SCALE = 2**16
_ROWS_PER_MATMUL = 192


def embedding_duplicate_groups(
    embeddings: DataFrame,
    *,
    id: str = "vec_id",
    vector: str = "embedding",
    label: str | None = "label",
    min_cosine: float = 0.93,
    projections: int = 12,
    miss_chance: float = 1e-3,
    block_rows: int = 512,
) -> DataFrame:
    """Cluster near-duplicates and return each vector's id, n_links, component_id and kept flag.

    Two vectors with the same dimension and ``label`` are linked if their double-precision cosine
    similarity is at least ``min_cosine``. n_links is a vector's degree, component_id is the minimum
    id in its connected component, and kept marks the vector with that id. There are no false
    positive links.

    A vector is never linked if it is null, empty or zero, contains a null or non-finite value, or
    has a null label. Ids must be integers. Rows with a null id are dropped, and duplicate ids are
    resolved to the minimum (label, vector). Other columns are not read.

    Args:
        label: the column that must match within a pair, or None to compare all vectors.
        projections: projections per hash table. Each extra one halves random collisions and needs
            25% more tables, so increase it with the number of vectors per label.
        miss_chance: the allowed false negative rate at the threshold; determines the table count.
        block_rows: the approximate maximum number of vectors per block of a bucket.
    """
    hashing = PStableLsh.tuned(min_cosine, projections, miss_chance)
    label_col = F.col(label) if label else F.lit(0)
    value = F.struct(label_col.alias("label"), F.col(vector).alias("vector"))
    vectors = embeddings.select(
        F.col(id).cast("bigint").alias("id"), value.alias("value")
    )
    vectors = (
        vectors.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(F.min("value").alias("value"))
    )
    is_valid = (
        F.col("label").isNotNull()
        & F.forall("vector", lambda x: F.abs(x) < math.inf)
        & F.exists("vector", lambda x: x != 0)
    )
    with temporary_folder(embeddings.sparkSession, "embeddings") as folder:
        vectors = materialize(vectors.select("id", "value.*"), folder)
        grouped = vectors.filter(is_valid).groupBy("label", "vector")
        unique_vectors = grouped.agg(
            F.min("id").alias("id"), F.count("*").alias("copies")
        )
        unique_vectors = materialize(unique_vectors, folder)

        tiles = _assign_tiles(unique_vectors, hashing, block_rows, folder).join(
            unique_vectors.drop("label"), "id"
        )
        find_duplicates = partial(_find_duplicates_in_tiles, hashing, min_cosine)
        schema = "source bigint, target bigint, links bigint"
        edges = materialize(
            map_tiles(tiles, ["id"], find_duplicates, schema, _ROWS_PER_MATMUL), folder
        )
        degrees = edges.groupBy(F.col("source").alias("id")).agg(
            F.sum("links").alias("links")
        )
        clustered = unique_vectors.join(
            degrees.join(find_connected_components(edges, folder), "id"), "id", "left"
        )
        component_lookup = clustered.select(
            "label",
            "vector",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
            F.coalesce("component", "id").alias("component"),
        )
        component = F.coalesce("component", "id")
        return materialize(
            lookup_join(
                vectors, component_lookup.filter("links > 0"), ["label", "vector"]
            ).select(
                F.col("id").alias(id),
                F.coalesce("links", F.lit(0)).alias("n_links"),
                component.alias("component_id"),
                (component == F.col("id")).alias("kept"),
            )
        )


@dataclass(frozen=True)
class PStableLsh:
    """LSH tables of random projections, each quantized into cells of size ``width``."""

    tables: int
    projections: int
    width: float

    @classmethod
    def tuned(
        cls, min_cosine: float, projections: int, miss_chance: float
    ) -> PStableLsh:
        """Use the fewest tables whose miss rate at ``min_cosine`` is at most ``miss_chance``."""
        if not 0 < min_cosine < 1 or not 0 < miss_chance < 1:
            raise ValueError("min_cosine and miss_chance must lie between 0 and 1")
        boundary_prob = (
            math.sqrt(2 / math.pi) * (1 - math.exp(-(_CELL_WIDTH**2) / 2)) / _CELL_WIDTH
        )
        collision_prob = math.erf(_CELL_WIDTH / math.sqrt(2)) - boundary_prob
        num_tables = math.ceil(
            math.log(miss_chance) / math.log1p(-(collision_prob**projections))
        )
        return cls(num_tables, projections, _CELL_WIDTH * math.sqrt(2 - 2 * min_cosine))

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's bucket key per table. Trailing zeros do not affect the keys."""
        shifts, multipliers, directions = _sample_hash_parameters(
            self.tables * self.projections, unit_vectors.shape[1]
        )
        projected = (
            np.rint(unit_vectors * _QUANTIZATION_SCALE)
            @ directions
            / (_QUANTIZATION_SCALE**2 * self.width)
        )
        cells = np.floor(projected + shifts).astype(np.int64)
        return (
            (cells * multipliers)
            .reshape(len(unit_vectors), self.tables, self.projections)
            .sum(axis=2)
        )


@lru_cache(maxsize=4)
def _sample_hash_parameters(
    projections: int, dimensions: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rng = np.random.RandomState(0)
    return (
        rng.uniform(size=projections),
        rng.randint(2**62, size=projections, dtype=np.int64),
        np.rint(rng.standard_normal((dimensions, projections)) * _QUANTIZATION_SCALE),
    )


def _unit_vectors(vectors: pa.Array) -> np.ndarray:
    """Return a matrix with one L2-normalized vector per row, zero-padding shorter vectors."""
    values, offsets = flatten_lists(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(vectors), lengths.max()))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    # Rescale first so that squaring extreme values does not overflow or underflow a double.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _bucket_keys(hashing: PStableLsh, vectors: pa.Array) -> dict:
    keys = hashing.keys(_unit_vectors(vectors))
    return {
        "keys": to_list_array(
            keys.ravel(), hashing.tables * np.arange(len(vectors) + 1)
        )
    }


def _assign_tiles(
    vectors: DataFrame, hashing: PStableLsh, block_rows: int, folder: str
) -> DataFrame:
    """Return (tile, id, table, side, weight); ``side`` is -1 when a block is paired with itself."""
    compute = partial(_bucket_keys, hashing)
    hashed = add_computed_columns(
        vectors, [F.col("vector")], compute, "keys array<bigint>", 2**16
    )
    blocking_key = F.xxhash64("label", F.size("vector")).alias("space")
    hashed = materialize(hashed.select("id", blocking_key, "keys"), folder)
    bucket_members = hashed.select(
        "id", "space", F.posexplode("keys").alias("table", "key")
    ).select("id", "table", F.xxhash64("space", "table", "key").alias("bucket"))
    candidates = with_group_size(bucket_members, ["bucket"]).filter("group_size > 1")
    num_blocks = F.ceil(F.col("group_size") / block_rows)
    block = F.pmod(F.xxhash64("id"), num_blocks)
    other_block = F.col("other")
    return candidates.withColumn(
        "other", F.explode(F.sequence(F.lit(0), num_blocks - 1))
    ).select(
        F.xxhash64(
            "bucket", F.least(block, other_block), F.greatest(block, other_block)
        ).alias("tile"),
        "id",
        "table",
        F.when(block == other_block, -1).otherwise(block).alias("side"),
        F.lit(1).alias("weight"),
    )


def _find_duplicates_in_tiles(
    hashing: PStableLsh, min_cosine: float, rows: pa.RecordBatch, bounds: np.ndarray
) -> dict:
    ids, table, side, copies = (
        rows[name].to_numpy() for name in ("id", "table", "side", "copies")
    )
    unit_vectors = _unit_vectors(rows["vector"])
    tile = parent_indices(bounds)
    is_candidate = (tile[:, None] == tile) & ((side[:, None] != side) | (side < 0))
    left, right = np.nonzero(
        np.triu(is_candidate & (unit_vectors @ unit_vectors.T >= min_cosine), 1)
    )

    # A pair can collide in many hash tables, so count it only in the first.
    if len(left):
        keys = hashing.keys(unit_vectors)
        is_earlier = np.arange(hashing.tables) < table[:, None]
        for start in range(0, hashing.tables, 8):
            chunk = slice(start, start + 8)
            already_counted = (
                (keys[left, chunk] == keys[right, chunk]) & is_earlier[left, chunk]
            ).any(axis=1)
            left = left[~already_counted]
            right = right[~already_counted]
            if not len(left):
                break

    degrees = np.bincount(left, copies[right], len(ids)) + np.bincount(
        right, copies[left], len(ids)
    )
    matched_rows = np.flatnonzero(degrees)
    return {
        "source": ids[matched_rows],
        "target": ids[find_roots(len(ids), left, right)[matched_rows]],
        "links": degrees[matched_rows].astype(np.int64),
    }
