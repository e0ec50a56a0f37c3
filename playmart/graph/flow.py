"""PageRank over listeners' artist-to-artist transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.analytics.sequences import count_transitions
from playmart.operators.joins import lookup_join
from playmart.operators.sizing import can_broadcast
from playmart.sources.scratch import (
    materialize,
    materialize_observing,
    temporary_folder,
)

# Iterations per Spark plan before the lineage is truncated. They reuse one shuffle of the edges.
_ITERATIONS_PER_PLAN = 5


def flow_rank(
    plays: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank for every artist that appears in a transition. Scores sum to 1.

    Each iteration distributes the fraction ``damping`` of an artist's score to its successors,
    or uniformly if it has none (a dangling node). The remainder is also distributed uniformly.
    """
    with temporary_folder(plays.sparkSession, "flow") as folder:
        transitions = materialize(count_transitions(plays, "artist_id"), folder)
        endpoints = F.expr(
            "stack(2, target, moves, 0L, source, 0L, moves) AS (artist_id, into, out)"
        )
        by_artist = transitions.select(endpoints).groupBy("artist_id")
        artists, metrics = materialize_observing(
            by_artist.agg(
                F.sum("into").alias("moves_in"), F.sum("out").alias("moves_out")
            ),
            folder,
            size=F.count("*"),
            dead_ends=F.count_if(F.col("moves_out") == 0),
        )
        num_nodes = max(metrics["size"], 1)
        dangling_weight = damping * metrics["dead_ends"] / num_nodes
        edges = materialize(
            _build_transition_edges(
                transitions, artists, num_nodes, dangling_weight, damping
            ),
            folder,
        )

        scores = artists.select(
            F.col("artist_id").alias("source"), F.lit(1 / num_nodes).alias("score")
        )
        join_strategy = "broadcast" if can_broadcast(scores) else "merge"
        scores = scores.union(
            _teleport_node(plays, (1 - damping + dangling_weight) / num_nodes)
        )
        for iteration in range(1, iterations + 1):
            scored_edges = lookup_join(
                edges, scores.hint(join_strategy), "source", "inner"
            )
            new_scores = scored_edges.groupBy("target").agg(
                F.sum(F.col("score") * F.col("weight"))
            )
            scores = new_scores.toDF("source", "score")
            if iteration % _ITERATIONS_PER_PLAN == 0 and iteration < iterations:
                scores = materialize(scores, folder)
        scored_artists = artists.join(scores.toDF("artist_id", "score"), "artist_id")
        return materialize(scored_artists.select("artist_id", "moves_in", "score"))


def _build_transition_edges(
    transitions: DataFrame,
    artists: DataFrame,
    num_nodes: int,
    dangling_weight: float,
    damping: float,
) -> DataFrame:
    """Express one iteration as weighted (source, target) edges, avoiding a global aggregation.

    A virtual teleport node with a null id holds the uniform score that every artist receives.
    It is computed one iteration ahead from the undamped part of every score, the contributions
    to dangling nodes, and its own contribution to dangling nodes, ``dangling_weight``.
    """
    sources = artists.selectExpr("artist_id AS source", "moves_out")
    targets = artists.selectExpr("artist_id AS target", "moves_out = 0 AS dead_end")
    weight = (damping * F.col("moves") / F.col("moves_out")).alias("weight")
    edges = lookup_join(lookup_join(transitions, sources, "source"), targets, "target")
    teleport_id = F.lit(None).cast("string")
    return (
        edges.select("source", "target", weight)
        .union(
            edges.filter("dead_end").select(
                "source", teleport_id, weight * damping / num_nodes
            )
        )
        .union(
            artists.select("artist_id", teleport_id, F.lit((1 - damping) / num_nodes))
        )
        .union(artists.select(teleport_id, "artist_id", F.lit(1.0)))
        .union(_teleport_node(transitions, dangling_weight).select(teleport_id, "*"))
    )


def _teleport_node(df: DataFrame, value: float) -> DataFrame:
    one_row = df.sparkSession.range(1, numPartitions=1)
    return one_row.select(
        F.lit(None).cast("string").alias("node"), F.lit(value).alias("value")
    )
