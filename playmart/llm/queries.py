"""Predefined jobs that take ``(spark, data_dir)`` and run one operator each; see ``corpus``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.byte_bpe import ByteBpe
from playmart.llm.corpus import (
    BYTE_VOCABULARY,
    WORD_VOCABULARY,
    is_held_out,
    train_toxicity_on_corpus,
    read_table,
)
from playmart.llm.decontamination import find_contamination
from playmart.llm.embedding_dedup import embedding_duplicate_groups
from playmart.llm.encoder import tokenizer_file
from playmart.llm.html_extraction import extract_main_text, train_block_classifier
from playmart.llm.licenses import scan_licenses
from playmart.llm.minhash import find_near_duplicate_groups
from playmart.llm.token_counts import count_tokens
from playmart.llm.token_files import read_token_files, write_token_files
from playmart.llm.toxicity import score_toxicity
from playmart.sources.scratch import create_scratch_folder


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, train_block_classifier(pages))
    return extracted.select("page_id", "url", "text", "n_chars")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and duplicate group (same label, cosine at least 0.93)."""
    return embedding_duplicate_groups(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.93
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag those exceeding a 2,048-token context window."""
    documents = read_table(spark, data_dir, "documents")
    token_counts = count_tokens(documents, tokenizer_file(WORD_VOCABULARY), limit=2048)
    return token_counts.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses that each document quotes or references, along with the best match."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.select("doc_id", "license", "dice", "passage", "licenses")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark and summarize the matching items."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using an 80% Jaccard similarity threshold on word bigrams."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=2
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded bytes."""
    tokenizer = ByteBpe(spark, tokenizer_file(BYTE_VOCABULARY))
    return tokenizer.round_trip(
        read_table(spark, data_dir, "documents"), packed=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded_bytes", 256).alias("decoded_sha256"),
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to token files and read it back for each document's offset and checksum."""
    scratch_dir = create_scratch_folder(spark, "tokens")
    documents = read_table(spark, data_dir, "documents")
    write_token_files(documents, scratch_dir, tokenizer_file(WORD_VOCABULARY), end_id=1)
    tokens = read_token_files(spark, scratch_dir, packed=True)
    return tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, prediction and whether it was held out of training."""
    model = train_toxicity_on_corpus(spark, data_dir)
    scored = score_toxicity(
        read_table(spark, data_dir, "documents"), model, threshold=0.3
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )
