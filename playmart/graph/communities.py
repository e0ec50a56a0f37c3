"""Community detection on the artist graph, as a proxy for the genres the catalog lacks."""

from __future__ import annotations

import math
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.analytics import sequences
from playmart.functions.numbers import ratio
from playmart.operators.joins import lookup_join
from playmart.plans.star import drop_null_rows
from playmart.sources.scratch import (
    materialize,
    materialize_observing,
    temporary_folder,
)

# Modularity is at most 1, so requiring a minimum gain guarantees termination.
_MIN_MODULARITY_GAIN = 1e-4


def build_artist_edges(plays: DataFrame) -> DataFrame:
    """Build edges between consecutively played artists, materialized for repeated reads."""
    return materialize(sequences.build_adjacency_edges(plays, "artist_id"))


def louvain_communities(
    edges: DataFrame,
    resolution: float = 1.0,
    tolerance: float = 0.05,
    levels: float = math.inf,
) -> DataFrame:
    """Return (node, community) for a symmetric weighted graph, using the Louvain method.

    Each node moves to the community where its edge weight most exceeds the expected weight.
    Unlike plain label propagation, this stops hub nodes from pulling the whole graph into one
    community. If merging communities would then improve modularity, they become the nodes of
    the next level.

    Args:
        resolution: higher values give smaller communities.
        tolerance: a level ends when at most this fraction of its nodes would still move, or when
            two consecutive iterations fail to improve modularity.
        levels: maximum number of levels. Earlier levels have finer communities.
    """
    with temporary_folder(edges.sparkSession, "communities") as folder:
        degrees = edges.groupBy(F.col("source").alias("node")).agg(
            F.sum("weight").alias("degree")
        )
        nodes, node_metrics = materialize_observing(
            degrees.withColumn("community", F.col("node")),
            folder,
            nodes=F.count("*"),
            volume=F.sum("degree"),
        )
        scaled_resolution = resolution / (node_metrics["volume"] or 1)
        sources = nodes.selectExpr("node AS source", "degree")
        out_edges = materialize(
            lookup_join(edges.filter("source <> target"), sources, "source"), folder
        )
        nodes = _optimize_modularity(
            out_edges, nodes, scaled_resolution, tolerance, folder
        )

        labels = nodes.select("node", "community")
        has_gain = F.expr("source <> target") & (
            F.col("weight") > scaled_resolution * F.col("volumes")
        )
        contracted = _contract_graph(edges, nodes)
        contracted, edge_metrics = materialize_observing(
            contracted, folder, gaining=F.count_if(has_gain)
        )
        has_merged = (
            nodes.select("community").distinct().count() < node_metrics["nodes"]
        )
        if edge_metrics["gaining"] and has_merged and levels > 1:
            coarse_edges = contracted.drop("volumes")
            merged = louvain_communities(
                coarse_edges, resolution, tolerance, levels - 1
            )
            labels = lookup_join(
                labels, merged.toDF("community", "merged"), "community"
            ).drop("community")
        return materialize(labels.toDF("node", "community"))


def _optimize_modularity(
    edges: DataFrame,
    nodes: DataFrame,
    scaled_resolution: float,
    tolerance: float,
    folder: str,
) -> DataFrame:
    """Move nodes until convergence, or return the best assignment if modularity stops improving."""
    best_nodes = nodes
    best_modularity = -math.inf
    best_iteration = 0
    for iteration in count():
        # Every other iteration only allows moves to larger communities, to prevent oscillation.
        updated_nodes, metrics = materialize_observing(
            _move_nodes(edges, nodes, scaled_resolution, uphill=iteration % 2 == 0),
            folder,
            restless=F.zeroifnull(F.avg(F.col("restless").cast("int"))),
            modularity=F.round(ratio(F.sum("surplus"), F.sum("degree")), 9),
        )
        if metrics["restless"] <= tolerance:
            return updated_nodes
        if metrics["modularity"] >= best_modularity + _MIN_MODULARITY_GAIN:
            best_nodes = nodes
            best_modularity = metrics["modularity"]
            best_iteration = iteration
        elif iteration >= best_iteration + 2:
            return best_nodes
        nodes = updated_nodes


def _with_volumes(nodes: DataFrame) -> DataFrame:
    """Return each node with its community and that community's volume (total degree)."""
    volumes = nodes.groupBy("community").agg(F.sum("degree").alias("volume"))
    return lookup_join(nodes.select("node", "community"), volumes, "community")


def _contract_graph(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Sum edge weights between and within communities, with the product of their ``volumes``."""
    labels = _with_volumes(nodes)
    labeled_edges = lookup_join(
        edges, labels.toDF("source", "here", "here_volume"), "source"
    )
    labeled_edges = lookup_join(
        labeled_edges, labels.toDF("target", "there", "there_volume"), "target"
    )
    volume_product = F.col("here_volume").cast("double") * F.col("there_volume")
    contracted = labeled_edges.groupBy("here", "there").agg(
        F.sum("weight"), F.max(volume_product)
    )
    return contracted.toDF("source", "target", "weight", "volumes")


def _move_nodes(
    edges: DataFrame, nodes: DataFrame, scaled_resolution: float, uphill: bool
) -> DataFrame:
    """Reassign all nodes to their best communities in one synchronous update.

    ``restless`` flags nodes that had a better community, even if ``uphill`` blocked the move.
    ``surplus`` is the node's unnormalized contribution to modularity before the move.
    """
    labels = _with_volumes(nodes).withColumnRenamed("node", "target")
    # A zero-weight self-loop makes each node's current community a candidate.
    self_loops = nodes.selectExpr(
        "node AS source", "node AS target", "0L AS weight", "degree"
    )
    candidates = (
        lookup_join(edges.unionByName(self_loops), labels, "target")
        .groupBy(F.col("source").alias("node"), "degree", "community", "volume")
        .agg(F.sum("weight").alias("pull"), F.expr("every(source <> target) AS moved"))
    )
    is_move = F.col("moved")
    candidate = F.struct("volume", "community", "moved")
    other_volume = F.col("volume") - F.when(is_move, 0).otherwise(F.col("degree"))
    loss = scaled_resolution * F.col("degree") * other_volume - F.col("pull")
    best = F.min(F.struct(loss, is_move, candidate.alias("option")))["option"]
    selected = F.greatest(best, F.max(F.when(~is_move, candidate))) if uphill else best
    return candidates.groupBy("node", "degree").agg(
        selected["community"].alias("community"),
        best["moved"].alias("restless"),
        F.max(F.when(~is_move, -loss)).alias("surplus"),
    )


def detect_artist_communities(plays: DataFrame, **options) -> DataFrame:
    """Assign each played artist to a community, passing ``options`` to ``louvain_communities``.

    A community's id is its smallest artist id. ``inside_share`` is the fraction of the artist's
    edge weight that stays within the community. An artist with no edges is a singleton community.
    """
    edges = build_artist_edges(plays)
    labels = louvain_communities(edges, **options)
    communities = labels.groupBy("community").agg(
        F.min("node").alias("smallest"), F.count("*").alias("size")
    )
    labeled_edges = lookup_join(edges, labels.toDF("source", "here"), "source")
    labeled_edges = lookup_join(labeled_edges, labels.toDF("target", "there"), "target")
    internal_weight = F.sum(
        F.when(F.col("here") == F.col("there"), F.col("weight")).otherwise(0)
    )
    shares = labeled_edges.groupBy("source", "here").agg(
        ratio(internal_weight, F.sum("weight"))
    )
    members = shares.toDF("artist_id", "community", "inside_share")
    artists = drop_null_rows(plays, "artist_id").select("artist_id").distinct()
    return artists.join(
        lookup_join(members, communities, "community"), "artist_id", "left"
    ).select(
        "artist_id",
        F.coalesce("smallest", "artist_id").alias("community_id"),
        F.coalesce("size", F.lit(1)).alias("community_size"),
        "inside_share",
    )
