"""Connect similar members within groups using star graphs, without enumerating all pairs.

Each hub is compared with the members outside its component and gets one edge to each component
that contains a match. A group of n members therefore yields fewer than n edges, and a group of
near-duplicates costs n comparisons. A member that does not match one hub is still compared with the
next, so the components are the same as for an all-pairs comparison within each group.

Groups that exceed the block size are hash-partitioned into blocks. A few members are replicated to
every block to connect the per-block stars. Only members that remain outside the group's largest
component are then compared with the other blocks, in batches of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.components import find_connected_components
from playmart.llm.tasks import SLICE_BYTES, map_tiles
from playmart.operators.joins import lookup_join
from playmart.operators.ranking import top_per_key
from playmart.sources.scratch import materialize_observing

# Takes a batch of payloads and returns a predicate that flags the rows similar to a hub row.
Comparison = Callable[[pa.Array], Callable[[int, np.ndarray], np.ndarray]]

_NUM_SHARED_HUBS = 3


def connect_within_groups(
    members: DataFrame,
    payloads: DataFrame,
    comparison: Comparison,
    block_bytes: int,
    scratch_dir: str,
) -> DataFrame:
    """Return (id, component) for each member that is similar to another in one of its groups.

    Args:
        members: (group, id, weight) rows, where weight is the payload size in bytes.
        payloads: (id, payload) rows that provide the input to ``comparison``.
        block_bytes: target block size in bytes; a task compares at most two blocks at a time.
        scratch_dir: directory for intermediate and final results.
    """

    def build_star_edges(tiles: DataFrame) -> DataFrame:
        order = [F.desc("is_visitor"), "id"]
        connect = partial(_connect_tiles, comparison)
        with_payloads = tiles.join(payloads, "id")
        return map_tiles(
            with_payloads, order, connect, "source bigint, target bigint", SLICE_BYTES
        )

    with_block_counts, metrics = materialize_observing(
        _with_block_counts(members, block_bytes),
        scratch_dir,
        split=F.count_if(F.col("blocks") > 1),
    )
    singletons = with_block_counts.withColumn("component", F.col("id"))
    single_batch = F.array(F.lit(0))
    initial_tiles = _assign_tiles(
        singletons, _hashed_block_ids("blocks"), single_batch, False
    )
    if metrics["split"]:
        other_blocks = F.array_except(
            _all_block_ids("blocks"), _hashed_block_ids("blocks")
        )
        initial_tiles = initial_tiles.union(
            _assign_tiles(
                _sample_shared_hubs(singletons), other_blocks, single_batch, False
            )
        )
    components = find_connected_components(build_star_edges(initial_tiles), scratch_dir)
    if not metrics["split"]:
        return components

    unresolved, metrics = materialize_observing(
        _find_unresolved_members(
            with_block_counts.filter("blocks > 1"), components, block_bytes
        ),
        scratch_dir,
        rows=F.count("*"),
    )
    if not metrics["rows"]:
        return components
    block_rows = _assign_tiles(
        unresolved, _hashed_block_ids("blocks"), _all_block_ids("parties"), False
    )
    probe_rows = _assign_tiles(
        unresolved.filter("is_stray"),
        _all_block_ids("blocks"),
        _hashed_block_ids("parties"),
        True,
    )
    return find_connected_components(
        build_star_edges(block_rows.union(probe_rows)).union(components), scratch_dir
    )


def _with_block_counts(members: DataFrame, block_bytes: int) -> DataFrame:
    """Add the number of blocks each member's group needs, dropping single-member groups.

    Groups with identical membership, which are common among near-duplicates, are deduplicated.
    """
    groups = members.groupBy("group").agg(
        F.count("*").alias("size"),
        F.sum("weight").alias("total"),
        F.bit_xor(F.xxhash64("id")).alias("membership"),
    )
    num_blocks = F.least(
        F.ceil(F.col("total") / block_bytes), F.ceil(F.col("size") / 2)
    )
    by_membership = groups.filter("size > 1").groupBy("size", "total", "membership")
    distinct_groups = by_membership.agg(F.min("group").alias("group")).select(
        "group", num_blocks.alias("blocks")
    )
    return lookup_join(members, distinct_groups, "group", "inner")


def _sample_shared_hubs(members: DataFrame) -> DataFrame:
    """Sample a few members of each multi-block group deterministically by hash."""
    order = [F.xxhash64("group", "id")]
    return top_per_key(
        members.filter("blocks > 1"), ["group"], order, _NUM_SHARED_HUBS, "draw"
    )


def _find_unresolved_members(
    members: DataFrame, components: DataFrame, block_bytes: int
) -> DataFrame:
    """Return the members of groups that still have multiple components.

    ``is_stray`` flags the members outside their group's largest component.
    """
    members = members.join(components, "id", "left")
    members = members.withColumn("component", F.coalesce("component", "id"))
    component_sizes = members.groupBy("group", "component").agg(
        F.sum("weight").alias("weight"), F.count("*").alias("size")
    )
    largest = F.max(F.struct("weight", "component", "size"))
    batches_by_weight = F.ceil((F.sum("weight") - largest["weight"]) / block_bytes)
    groups = component_sizes.groupBy("group").agg(
        largest["component"].alias("largest"),
        F.least(batches_by_weight, F.sum("size") - largest["size"]).alias("parties"),
    )
    joined = lookup_join(members, groups.filter("parties > 0"), "group", "inner")
    return joined.withColumn("is_stray", F.col("component") != F.col("largest"))


def _all_block_ids(count_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(count_col) - 1)


def _hashed_block_ids(count_col: str) -> Column:
    return F.array(F.pmod(F.xxhash64("id"), F.col(count_col)))


def _assign_tiles(
    members: DataFrame, block_ids: Column, batch_ids: Column, is_probe: bool
) -> DataFrame:
    replicated = members.withColumn("block", F.explode(block_ids)).withColumn(
        "party", F.explode(batch_ids)
    )
    tile = F.xxhash64("group", "block", "party").alias("tile")
    return replicated.select(
        tile, "id", "weight", "component", F.lit(is_probe).alias("is_visitor")
    )


def _connect_tiles(
    comparison: Comparison, rows: pa.RecordBatch, bounds: np.ndarray
) -> dict:
    """Return the edges that connect components with similar members within each tile.

    If a tile has probe rows (``is_visitor``), they are the hubs. Otherwise each member is in turn.
    """
    is_similar = comparison(rows["payload"])
    component_ids = rows["component"].to_numpy().copy()
    is_probe = rows["is_visitor"].to_numpy(zero_copy_only=False)
    sources, targets = [], []
    for start, stop in pairwise(bounds.tolist()):
        labels = component_ids[start:stop]
        num_probes = np.count_nonzero(is_probe[start:stop])
        for hub in range(num_probes or len(labels) - 1):
            first = max(hub + 1, num_probes)
            unconnected = first + (labels[first:] != labels[hub]).nonzero()[0]
            if not len(unconnected) and not num_probes:
                break
            for matched_label in set(
                labels[
                    unconnected[is_similar(start + hub, start + unconnected)]
                ].tolist()
            ):
                sources.append(labels[hub])
                targets.append(matched_label)
                labels[labels == matched_label] = labels[hub]
    return {
        "source": np.array(sources, np.int64),
        "target": np.array(targets, np.int64),
    }
