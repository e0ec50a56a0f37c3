"""Song embeddings, where songs played in similar contexts have similar vectors."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from playmart.analytics.sequences import (
    SESSION_KEYS,
    symmetrize_edges,
    build_adjacency_edges,
)
from playmart.operators.joins import lookup_join
from playmart.operators.numbering import with_dense_ids
from playmart.operators.ranking import asc_nulls_last, first_per_key
from playmart.plans.star import drop_null_rows
from playmart.schemas import BIGINT, TEXT, columns
from playmart.sources.scratch import (
    materialize,
    materialize_observing,
    temporary_folder,
)
from playmart.sources.tables import create_empty_df

EMBEDDINGS = columns(song_id=TEXT, contexts=BIGINT, embedding=ArrayType(FloatType()))

# Total weight of observed pairs relative to unobserved pairs, independent of catalog size.
_CONFIDENCE_WEIGHT = 0.25
_REG_PARAM = 0.1


def song_embeddings(
    plays: DataFrame,
    dimensions: int = 16,
    iterations: int = 5,
    seed: int = 0,
    num_blocks: int = 8,
) -> DataFrame:
    """Return (song_id, contexts, embedding) for every song played at least once.

    Factorizes the co-occurrence matrix of consecutively played songs with implicit ALS.
    Word2vec learns similar embeddings but holds all vectors on one machine, whereas ALS
    distributes them across the cluster. Vectors are L2-normalized, so their dot product is the
    cosine similarity. ``contexts`` counts the adjacent plays a vector was trained on. Songs with
    none fall back to their artist's mean vector, then to the global mean.

    Args:
        num_blocks: number of ALS blocks to parallelize over; allow one per 50,000 songs. Like
            ``seed``, it affects the random initialization and therefore the vectors.
    """
    with temporary_folder(plays.sparkSession, "embeddings") as temp_dir:
        # Duplicates don't affect the result; dropping them here keeps other columns out of shuffles.
        deduped = plays.select(
            *SESSION_KEYS, "start_time", "song_id", "artist_id"
        ).distinct()
        plays = materialize(
            deduped.sortWithinPartitions(F.xxhash64("song_id")), temp_dir
        )
        song_artists = drop_null_rows(plays, "song_id").select("song_id", "artist_id")
        songs = first_per_key(song_artists, ["song_id"], asc_nulls_last("artist_id"))
        embeddings = _factorize(plays, dimensions, iterations, seed, num_blocks)
        songs = materialize(songs.join(embeddings, "song_id", "left"), temp_dir)

        mean = F.array(
            *[F.avg(F.col("embedding")[i]) for i in range(dimensions)]
        ).alias("mean")
        embedded = drop_null_rows(songs, "embedding")
        global_mean = [value or 1e-9 for value in embedded.agg(mean).first().mean]
        artist_means = (
            drop_null_rows(embedded, "artist_id").groupBy("artist_id").agg(mean)
        )
        missing = lookup_join(
            songs.filter("embedding IS NULL"), artist_means, "artist_id"
        )
        imputed = missing.select(
            "song_id", F.lit(0), _l2_normalize(F.coalesce("mean", F.lit(global_mean)))
        )
        return materialize(embedded.drop("artist_id").union(imputed))


def _factorize(
    plays: DataFrame, dimensions: int, iterations: int, seed: int, num_blocks: int
) -> DataFrame:
    """Train ALS embeddings for songs played immediately before or after another song."""
    spark = plays.sparkSession
    with temporary_folder(spark, "factors") as temp_dir:
        # The matrix is symmetric, so keep only one triangle until song IDs are mapped to integers.
        edges = build_adjacency_edges(
            plays, "song_id", mirrored=False, has_repeats=False
        )
        # Clustering equal IDs improves compression in the files and in downstream shuffles.
        edges = edges.sortWithinPartitions(F.xxhash64("source"))
        pairs, matrix_stats = materialize_observing(
            edges, temp_dir, cells=2 * F.count("*")
        )
        if not matrix_stats["cells"]:
            return create_empty_df(spark, EMBEDDINGS)
        contexts = (
            symmetrize_edges(pairs)
            .groupBy("source")
            .sum("weight")
            .toDF("song_id", "contexts")
        )
        indexed = with_dense_ids(contexts, "id")
        songs, song_stats = materialize_observing(indexed, temp_dir, songs=F.count("*"))

        cells = lookup_join(
            pairs, songs.selectExpr("song_id AS source", "id AS user"), "source"
        )
        cells = lookup_join(
            cells, songs.selectExpr("song_id AS target", "id AS item"), "target"
        )
        cells = symmetrize_edges(
            cells.selectExpr("user AS source", "item AS target", "weight")
        )
        confidence = max(
            _CONFIDENCE_WEIGHT * song_stats["songs"] ** 2 / matrix_stats["cells"], 1.0
        )
        model = ALS(
            rank=dimensions,
            maxIter=iterations,
            implicitPrefs=True,
            alpha=confidence,
            regParam=_REG_PARAM * confidence,
            numUserBlocks=num_blocks,
            numItemBlocks=num_blocks,
            seed=seed,
        ).fit(
            cells.select("source", "target", F.log1p("weight")).toDF(
                "user", "item", "rating"
            )
        )

        # Each song has a user factor and an item factor; their sum is better than either alone.
        factors = model.userFactors.toDF("id", "row").join(model.itemFactors, "id")
        summed = F.zip_with(
            _l2_normalize(F.col("row")),
            _l2_normalize(F.col("features")),
            lambda x, y: x + y,
        )
        vectors = songs.join(factors, "id").withColumn("summed", summed)
        embedding = _l2_normalize(F.col("summed")).alias("embedding")
        return materialize(vectors.select("song_id", "contexts", embedding))


def nearest_songs(embeddings: DataFrame, song_id: str, top_k: int = 10) -> DataFrame:
    """Return the ``top_k`` songs nearest to ``song_id``, by descending cosine similarity."""
    query_vector = (
        embeddings.filter(F.col("song_id") == song_id).select("embedding").scalar()
    )
    candidates = embeddings.filter(F.col("song_id") != song_id).withColumn(
        "seed", query_vector
    )
    scored = candidates.select(
        "song_id", dot("embedding", "seed").alias("similarity")
    ).dropna()
    return scored.orderBy(F.desc("similarity"), "song_id").limit(top_k)


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two vectors, equal to cosine similarity for unit vectors."""
    return F.aggregate(
        F.zip_with(left, right, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x
    )


def _l2_normalize(vector: Column) -> Column:
    norm = F.greatest(F.sqrt(dot(vector, vector)), F.lit(1e-30))
    norms = F.array_repeat(norm, F.size(vector))
    return F.zip_with(
        vector, norms, lambda value, divisor: (value / divisor).cast("float")
    )
