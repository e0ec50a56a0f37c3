"""Connected components of an edge list, each labelled with its minimum id."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.graph.identity import connected_components
from playmart.llm.tasks import map_batches
from playmart.operators.joins import lookup_join
from playmart.operators.sizing import choose_task_count
from playmart.sources.scratch import materialize, materialize_observing

MAX_EDGES_PER_TASK = 2**20


def find_connected_components(
    edges: DataFrame, folder: str, task_links: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return (id, component) for ids joined by (source, target) edges, materialized in ``folder``.

    Each task first reduces its edges, about ``task_links`` at a time, to star graphs with the same
    connectivity. These are then contracted across the cluster in a logarithmic number of rounds.
    """
    edges = edges.select("source", "target").filter("source <> target")
    edges, metrics = materialize_observing(edges, folder, links=F.count("*"))
    num_tasks = choose_task_count(edges.sparkSession, metrics["links"])
    edges = edges.coalesce(num_tasks).distinct().coalesce(num_tasks)
    star_edges = map_batches(
        edges,
        partial(_reduce_partition_edges, task_links),
        "source bigint, target bigint",
    )
    components = connected_components(star_edges, num_tasks).toDF("id", "name")
    min_ids = components.groupBy("name").agg(F.min("id").alias("component"))
    return materialize(
        lookup_join(components, min_ids, "name").drop("name").coalesce(num_tasks),
        folder,
    )


def find_roots(num_nodes: int, sources: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """For each node in ``0 .. num_nodes - 1``, return the smallest node in its component."""
    parent = np.arange(num_nodes)
    while len(sources):
        np.minimum.at(
            parent, np.maximum(sources, targets), np.minimum(sources, targets)
        )
        while (parent != (grandparent := parent[parent])).any():
            parent = grandparent
        sources = parent[sources]
        targets = parent[targets]
        roots_differ = sources != targets
        sources = sources[roots_differ]
        targets = targets[roots_differ]
    return parent


def _reduce_partition_edges(
    task_links: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    edge_batches, num_buffered = [], 0
    for batch in batches:
        edge_batches.append(
            np.stack([batch["source"].to_numpy(), batch["target"].to_numpy()])
        )
        num_buffered += len(batch)
        if num_buffered > task_links:
            yield _to_star_edges(edge_batches)
            edge_batches, num_buffered = [], 0
    if num_buffered:
        yield _to_star_edges(edge_batches)


def _to_star_edges(edge_batches: list[np.ndarray]) -> dict:
    ids, nodes = np.unique(np.hstack(edge_batches), return_inverse=True)
    return {"source": ids, "target": ids[find_roots(len(ids), *nodes.reshape(2, -1))]}
