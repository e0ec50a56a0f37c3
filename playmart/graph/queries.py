"""Query entry points that run the artist graph jobs on an input data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.graph import audiences, communities, flow, identity, related
from playmart.plans.queries import staged_songplays
from playmart.sources.dataset import Dataset


def related_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's top ten related artists by session co-occurrence."""
    return related.related_artists(staged_songplays(Dataset(spark, data_dir)))


def approx_similar_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find artist pairs whose audiences largely overlap."""
    return audiences.approx_similar_audience_pairs(
        staged_songplays(Dataset(spark, data_dir))
    )


def artist_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster catalog artist ids that are transitively linked by shared names."""
    return identity.identity_clusters(Dataset(spark, data_dir).songs)


def artist_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score artists by PageRank over artist-to-artist transitions."""
    return flow.flow_rank(staged_songplays(Dataset(spark, data_dir)))


def artist_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of artists that are played in the same sessions."""
    return communities.detect_artist_communities(
        staged_songplays(Dataset(spark, data_dir))
    )
