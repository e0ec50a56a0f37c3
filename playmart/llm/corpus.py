"""Helpers for the directory of Parquet tables read by the built-in corpus jobs and the pipeline.

The directory contains ``documents`` (doc_id, text, ...), ``labels`` (doc_id, toxic), ``benchmark``
(item_id, text), ``embeddings`` (vec_id, embedding, label) and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.toxicity import ToxicityModel, train_toxicity_model

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout set reserved for model evaluation."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def train_toxicity_on_corpus(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train on non-holdout documents. Negative labels are only used to estimate the class prior."""
    documents = read_table(spark, data_dir, "documents").filter(~is_held_out())
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    is_toxic = F.col("toxic") == 1
    prior = labels.agg(F.avg(is_toxic.cast("int"))).first()[0] or 0.0
    return train_toxicity_model(documents, labels.filter(is_toxic), prior)
