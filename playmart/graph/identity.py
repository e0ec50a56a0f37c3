"""Artist entity resolution: cluster ids that are transitively linked by shared names."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.text import fold
from playmart.operators.joins import lookup_join
from playmart.operators.sizing import choose_task_count
from playmart.plans.star import artist_records
from playmart.sources.scratch import (
    materialize,
    materialize_observing,
    temporary_folder,
)


def connected_components(
    links: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Return (node, component) for the nodes connected by undirected (source, target) ``links``.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020): each node maps to the node with
    the lowest hash among itself and its neighbours, and the edges are relabelled. The graph
    shrinks by a constant factor per step, so even a path of length n takes about log n steps.
    A component's id is an arbitrary one of its nodes.

    Each step's output is coalesced according to the remaining edge count, so steps get cheaper as
    the graph shrinks. Callers that know the edge count can set the initial ``num_partitions``.
    """
    spark = links.sparkSession
    with temporary_folder(spark, "components") as folder:
        both_directions = F.stack(F.lit(2), "source", "target", "target", "source")
        edges, mappings = links.select(both_directions.alias("source", "target")), []
        for step in count():
            edges = edges.filter("source <> target").distinct()
            edges = edges.coalesce(num_partitions) if num_partitions else edges
            edges, metrics = materialize_observing(edges, folder, edges=F.count("*"))
            if mappings and not metrics["edges"]:
                break
            num_partitions = choose_task_count(spark, metrics["edges"])
            mapping = materialize(
                _min_neighbours(edges, step).coalesce(num_partitions), folder
            )
            mappings.append((mapping, num_partitions))
            edges = _relabel_nodes(
                _relabel_nodes(edges, "source", mapping), "target", mapping
            )

        # Compose the mappings in reverse order, since the later ones are smaller.
        components, _ = mappings.pop()
        for earlier_mapping, num_partitions in reversed(mappings):
            composed = _relabel_nodes(earlier_mapping, "component", components)
            components = materialize(composed.coalesce(num_partitions), folder)
        return materialize(components)


def _min_neighbours(edges: DataFrame, step: int) -> DataFrame:
    # The first step skips hashing, so a star centred on its smallest node contracts in one step.
    hashes = {
        name: F.xxhash64(F.lit(step), name) if step else F.lit(0)
        for name in edges.columns
    }
    endpoints = [
        F.struct(hashed.alias("draw"), F.col(name).alias("node"))
        for name, hashed in hashes.items()
    ]
    by_node = edges.groupBy(F.col("source").alias("node"))
    return by_node.agg(F.min(F.least(*endpoints))["node"].alias("component"))


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its label in ``mapping``, if it has one."""
    joined = lookup_join(df, mapping.toDF(column, "_merged"), column)
    return joined.withColumn(column, F.coalesce("_merged", column)).drop("_merged")


def identity_clusters(catalog: DataFrame) -> DataFrame:
    """Return each artist id with its cluster's id (the smallest member id) and size.

    Names are trimmed and compared case-insensitively. Each id is linked only to the smallest id
    for each of its names, which gives the same components as linking all pairs.
    """
    artists = artist_records(catalog).select("artist_id", fold("name").alias("name"))
    names = artists.filter(F.col("name") != "").distinct()
    min_ids = names.groupBy("name").agg(F.min("artist_id").alias("target"))
    links = lookup_join(names, min_ids, "name").select(
        F.col("artist_id").alias("source"), "target"
    )

    components = connected_components(links).toDF("artist_id", "component")
    clusters = components.groupBy("component").agg(
        F.min("artist_id").alias("smallest"), F.count("*").alias("size")
    )
    members = lookup_join(components, clusters, "component")
    return (
        artists.select("artist_id")
        .distinct()
        .join(members, "artist_id", "left")
        .select(
            "artist_id",
            F.coalesce("smallest", "artist_id").alias("cluster_id"),
            F.coalesce("size", F.lit(1)).alias("cluster_size"),
        )
    )
