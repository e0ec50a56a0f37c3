"""Detect benchmark contamination in training text, using one FM-index per corpus shard.

Each task indexes the words of a few megabytes of documents, runs a backward search for every
benchmark n-gram, and locates the matches. The corpus is never shuffled, so neither a hot source
nor a passage quoted by most documents can cause task skew.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.arrays import (
    count_pairs,
    to_list_array,
    parent_indices,
    concat_ranges,
)
from playmart.llm.fm_index import FmIndex
from playmart.llm.tasks import SLICE_BYTES, add_computed_columns, sanitize_text
from playmart.llm.words import ASCII_NON_ALPHANUMERICS, Words, split_words
from playmart.operators.sizing import measure_bytes
from playmart.sources.scratch import materialize

_SPANS_TYPE = "array<struct<first_word: int, end_word: int, start: int, end: int>>"
_MATCH_SCHEMA = f"n_words bigint, n_hit bigint, item_ids array<string>, spans {_SPANS_TYPE}, clean_text string"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    text: str = "text",
    window: int = 13,
    min_hit_percent: int = 5,
    shard_bytes: int = SLICE_BYTES,
    block_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Annotate each document with its overlap with the (item_id, text) rows of ``benchmark``.

    Words are runs of ASCII letters, digits and non-ASCII characters; only A to Z are lowercased.
    Every n-gram of ``window`` words in an item is searched for; shorter items must match in full.
    Null or empty documents have no words and are clean, and null or empty items match nothing.
    Items with the same id count as one. Items with a null id still match but are not listed.

    Adds these columns to every row, replacing existing columns with the same names:
        n_words, n_hit: the total word count, and the number of words covered by a match.
        item_ids: the ids of items with a matching n-gram, as sorted strings.
        spans: the merged runs of matched words, as half-open word and code point ranges.
        clean_text: the text with those spans removed.
        contaminated: whether there is a match and at least ``min_hit_percent`` of words matched.

    Args:
        shard_bytes: bytes of text per index, capped at one Arrow batch (see
            ``tasks.BATCH_BYTES_CONFIG_KEY``). Larger shards search a large benchmark fewer times.
        block_bytes: bytes of the benchmark to broadcast at once. A larger benchmark is split
            into blocks and searched in one pass per block, with the same result.
    """
    items = benchmark.select(
        F.col("item_id").cast("string"), sanitize_text("text").alias("text")
    )
    items = items.distinct()
    num_blocks = max(1, math.ceil(measure_bytes(items) / block_bytes))
    annotated = documents.withColumns(
        {
            "spans": F.array().cast(_SPANS_TYPE),
            "item_ids": F.array().cast("array<string>"),
        }
    )
    for block in range(num_blocks):
        block_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), num_blocks) == block
        ).toArrow()
        windows = documents.sparkSession.sparkContext.broadcast(
            _Windows.of(block_items, window)
        )
        inputs = [sanitize_text(text), F.col("spans"), F.col("item_ids")]
        annotated = add_computed_columns(
            annotated,
            inputs,
            partial(_search_shard, windows),
            _MATCH_SCHEMA,
            shard_bytes,
        )
        if block < num_blocks - 1:
            annotated = materialize(annotated)
            windows.destroy()
    hit_count = F.col("n_hit")
    return annotated.withColumns(
        {
            "clean_text": F.coalesce("clean_text", text),
            "contaminated": (hit_count > 0)
            & (100 * hit_count >= min_hit_percent * F.col("n_words")),
        }
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    text: str = "text",
    length: str | None = None,
    **options,
) -> DataFrame:
    """Drop contaminated documents and remove matched spans from the rest, preserving the schema.

    ``length`` names a text length column, in code points, to update when spans are removed.
    ``options`` are passed to ``find_contamination``.
    """
    nested = documents.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    uncontaminated = find_contamination(nested, benchmark, **options).filter(
        "NOT contaminated"
    )
    cleaned_row = F.col("row").withField(text, F.col("clean_text"))
    if length:
        cleaned_row = cleaned_row.withField(
            length, F.length("clean_text").cast(documents.schema[length].dataType)
        )
    output_row = F.when(F.col("n_hit") > 0, cleaned_row).otherwise(F.col("row"))
    return uncontaminated.select(output_row.alias("row")).select("row.*")


@dataclass(frozen=True)
class _Windows:
    """Benchmark n-grams to search for: ``codes[end - length:end]``, each from one of ``item_ids``."""

    item_ids: pa.Array
    vocabulary: pa.Array
    codes: np.ndarray
    ends: np.ndarray
    lengths: np.ndarray
    items: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, window: int) -> _Windows:
        words = split_words(items["text"].combine_chunks(), ASCII_NON_ALPHANUMERICS)
        lengths = np.minimum(words.counts, window)
        windows_per_item = np.where(lengths > 0, words.counts - lengths + 1, 0)
        ends = concat_ranges(words.bounds[:-1] + lengths, windows_per_item)
        item_indices = np.repeat(np.arange(len(items)), windows_per_item)
        int32_arrays = (
            values.astype(np.int32)
            for values in (ends, lengths[item_indices], item_indices)
        )
        return cls(
            items["item_id"].combine_chunks(),
            words.vocabulary,
            words.codes,
            *int32_arrays,
        )


def _search_shard(
    shared: Broadcast, texts: pa.Array, earlier_spans: pa.Array, earlier_items: pa.Array
) -> dict:
    windows: _Windows = shared.value
    words = split_words(texts, ASCII_NON_ALPHANUMERICS)
    starts, lengths, item_ids = _find_occurrences(words, windows)

    # A separator position follows each document, so spans never merge across documents.
    doc_offsets = words.bounds + np.arange(len(words.bounds))
    previous_spans = earlier_spans.flatten()
    base_offsets = doc_offsets[earlier_spans.value_parent_indices()]
    starts, ends = _merge_ranges(
        np.concatenate(
            [starts, base_offsets + previous_spans.field("first_word").to_numpy()]
        ),
        np.concatenate(
            [
                starts + lengths,
                base_offsets + previous_spans.field("end_word").to_numpy(),
            ]
        ),
    )
    span_offsets = np.searchsorted(starts, doc_offsets)

    result = {
        "n_words": words.counts,
        "n_hit": np.zeros(len(texts), np.int64),
        "item_ids": [[]] * len(texts),
        "spans": [[]] * len(texts),
        "clean_text": [None] * len(texts),
    }
    for row in np.flatnonzero(np.diff(span_offsets)):
        span_slice = slice(span_offsets[row], span_offsets[row + 1])
        first_words = starts[span_slice] - doc_offsets[row]
        end_words = ends[span_slice] - doc_offsets[row]
        result["n_hit"][row] = (end_words - first_words).sum()
        matched_ids = {*item_ids[row].as_py(), *earlier_items[row].as_py()} - {None}
        result["item_ids"][row] = sorted(matched_ids)
        result["spans"][row], result["clean_text"][row] = _cut(
            texts, words, row, first_words, end_words
        )
    return result


def _find_occurrences(
    words: Words, windows: _Windows
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the position and length of every n-gram match, and the item ids per document."""
    num_docs = len(words.counts)
    # End each document with a unique sentinel so duplicates do not cause long suffix-sort ties.
    sentinel_positions = words.bounds[1:] + np.arange(num_docs)
    symbols = np.empty(len(words.codes) + num_docs, np.int32)
    symbols[np.arange(len(words.codes)) + parent_indices(words.bounds)] = words.codes
    symbols[sentinel_positions] = len(words.vocabulary) + np.arange(num_docs)
    index = FmIndex(symbols)

    shard_codes = np.full(len(windows.vocabulary), -1)
    benchmark_codes = (
        pc.index_in(words.vocabulary, windows.vocabulary).fill_null(-1).to_numpy()
    )
    shard_codes[benchmark_codes[benchmark_codes >= 0]] = np.flatnonzero(
        benchmark_codes >= 0
    )
    low, high = index.search(shard_codes[windows.codes], windows.ends, windows.lengths)

    # Identical n-grams share a suffix array range, so deduplicate them and locate each only once.
    hits = np.flatnonzero(low < high)
    keys = low[hits] << 32 | windows.lengths[hits]
    _, unique_indices, phrase_by_hit = np.unique(
        keys, return_index=True, return_inverse=True
    )
    phrases = hits[unique_indices]
    counts = (high - low)[phrases]
    positions = index.locate(concat_ranges(low[phrases], counts))
    phrase_by_occurrence = np.repeat(np.arange(len(phrases)), counts)

    row, phrase, _ = count_pairs(
        np.searchsorted(sentinel_positions, positions), phrase_by_occurrence
    )
    item_phrase, item, _ = count_pairs(phrase_by_hit, windows.items[hits])
    item_offsets = np.searchsorted(item_phrase, np.arange(len(phrases) + 1))
    fan_out = np.diff(item_offsets)[phrase]
    row, item, _ = count_pairs(
        np.repeat(row, fan_out), item[concat_ranges(item_offsets[phrase], fan_out)]
    )
    item_ids = to_list_array(
        windows.item_ids.take(item), np.searchsorted(row, np.arange(num_docs + 1))
    )
    return positions, windows.lengths[phrases][phrase_by_occurrence], item_ids


def _merge_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open ranges into sorted, disjoint ranges."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    return starts[is_gap[:-1]], ends[is_gap[1:]]


def _cut(
    texts: pa.Array,
    words: Words,
    row: int,
    first_words: np.ndarray,
    end_words: np.ndarray,
) -> tuple[list[tuple], str]:
    """Return a document's spans with code point offsets, and its text with the spans removed."""
    data = texts[row].as_py().encode()
    text_offset = words.text_starts[row]
    word_offset = words.bounds[row]
    spans = []
    clean_parts = []
    end_byte = 0
    end_char = 0
    for first_word, end_word in zip(first_words.tolist(), end_words.tolist()):
        start_byte = words.starts[word_offset + first_word] - text_offset
        clean_parts.append(data[end_byte:start_byte].decode())
        end_byte = words.ends[word_offset + end_word - 1] - text_offset
        start_char = end_char + len(clean_parts[-1])
        end_char = start_char + len(data[start_byte:end_byte].decode())
        spans.append((first_word, end_word, start_char, end_char))
    return spans, "".join(clean_parts) + data[end_byte:].decode()
