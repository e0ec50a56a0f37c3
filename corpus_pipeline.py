"""From raw documents to token ids: filter toxicity, deduplicate, decontaminate, encode.

    spark-submit corpus_pipeline.py --data TABLES --out TOKENS

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's output. ``sf_dir``
is the directory containing the ``documents``, ``labels`` and ``benchmark`` Parquet tables. The
first three stages preserve all input columns, regardless of name. Empty input yields empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.byte_bpe import ByteBpe
from playmart.llm.corpus import BYTE_VOCABULARY, train_toxicity_on_corpus, read_table
from playmart.llm.decontamination import decontaminate
from playmart.llm.encoder import tokenizer_file
from playmart.llm.minhash import drop_near_duplicates
from playmart.llm.toxicity import drop_toxic
from playmart.session import build_session
from playmart.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.3 or higher. Null text is scored as empty."""
    return drop_toxic(docs, train_toxicity_on_corpus(spark, sf_dir), threshold=0.3)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping the smallest id per cluster.

    Documents with no words or a null id are not clustered and are always retained.
    """
    return drop_near_duplicates(docs, shingle_words=5, min_percent=80)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap and strip matching text from the rest.

    ``n_chars`` is updated when text is removed. Documents with no match, including those with
    null text, are unchanged.
    """
    length_col = "n_chars" if "n_chars" in docs.columns else None
    return decontaminate(
        docs, read_table(spark, sf_dir, "benchmark"), length=length_col
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and return doc_id, n_tokens, token_ids and a round-trip check flag.

    Null or empty text produces no tokens.
    """
    tokenizer = ByteBpe(spark, tokenizer_file(BYTE_VOCABULARY))
    decoded = tokenizer.round_trip(docs.select("doc_id", "text"))
    round_trip = F.col("decoded_bytes") == F.coalesce("text", F.lit("")).cast("binary")
    return decoded.select(
        "doc_id", "n_tokens", "token_ids", round_trip.alias("round_trip")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("minhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_text),
    ("byte_level_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--data", required=True, help="the folder of Parquet tables")
    parser.add_argument("--out", required=True, help="a new folder for the token ids")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
