"""Count BPE tokens without materializing them, as each word's symbol count minus its merges."""

from __future__ import annotations

import json
import re
from collections.abc import Mapping
from functools import cached_property, partial
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.arrays import offsets_from_lengths
from playmart.llm.encoder import BYTE_CHARACTERS, load_tokenizer, read_definition
from playmart.llm.pieces import PieceCache, supports_splitting
from playmart.llm.tasks import add_computed_columns, sanitize_text

_MATCHING_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def count_tokens(
    documents: DataFrame, tokenizer_path: str, *, text: str = "text", limit: int = 2048
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8 size), ``n_tokens`` and ``over_limit`` (``n_tokens > limit``).

    The count matches encoding the full text with the tokenizers library, using the byte-level BPE
    at ``tokenizer_path`` without adding special tokens. A special token that appears in the text
    counts as one token. Null or empty text has zero bytes and tokens. All rows and other columns
    are preserved; the three output columns are overwritten if present. No shuffle is required.
    """
    spark = documents.sparkSession
    counter = spark.sparkContext.broadcast(
        _TokenCounter(read_definition(spark, tokenizer_path))
    )
    schema = "n_bytes bigint, n_tokens bigint"
    counts_df = add_computed_columns(
        documents, [sanitize_text(text)], partial(_count_texts, counter), schema
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > limit)


def count_merges(symbols: list[str], ranks: Mapping[tuple[str, str], int]) -> int:
    """Count a word's BPE merges, always merging the lowest-ranked pair (leftmost on ties).

    Symbols are stored in a linked list and candidate pairs in a heap, giving O(n log n) time for
    n symbols. A stale heap entry is skipped because its rank no longer matches the current pair.
    """
    get_rank = ranks.get
    pair_ranks = enumerate(map(get_rank, pairwise(symbols)))
    heap = [(rank, left) for left, rank in pair_ranks if rank is not None]
    heapify(heap)
    # The trailing sentinel is also at index -1, so it terminates both ends of the linked list.
    symbols = [*symbols, None]
    next_index = list(range(1, len(symbols)))
    prev_index = list(range(-1, len(symbols) - 1))
    n_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_index[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        n_merges += 1
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = None
        before = prev_index[left]
        after = next_index[right]
        next_index[left], prev_index[after] = after, left
        if (rank := get_rank((symbols[before], merged))) is not None:
            heappush(heap, (rank, before))
        if (rank := get_rank((merged, symbols[after]))) is not None:
            heappush(heap, (rank, left))
    return n_merges


class _MergeRules:
    """BPE merge rules, applied after the tokenizer's own normalizer and pre-tokenizer."""

    def __init__(self, definition: str):
        tokenizer = load_tokenizer(definition)
        config = json.loads(definition)
        model = config["model"]
        self.allows_cuts = supports_splitting(tokenizer)
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._word_end = model.get("end_of_word_suffix") or ""
        self._whole_words = set(model["vocab"]) if model.get("ignore_merges") else ()
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        added_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._added = re.compile("|".join(map(re.escape, added_tokens)) or "(?!)")

    def count_each(self, pieces: list[str]) -> pa.Array:
        return pa.array(map(self._count, pieces), pa.int64())

    def _count(self, piece: str) -> int:
        segments = self._added.split(piece)
        n_tokens = len(segments) - 1
        for segment in segments:
            for word, _offsets in self._split(self._normalize(segment)):
                symbols = [word] if word in self._whole_words else list(word)
                symbols[-1] += self._word_end
                n_tokens += len(symbols) - count_merges(symbols, self._ranks)
        return n_tokens


class _TokenCounter:
    """A validated tokenizer definition that is broadcast and loaded lazily on each worker."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        model = config["model"]
        if (
            model["type"] != "BPE"
            or "ByteLevel" not in json.dumps(config["pre_tokenizer"])
            or not set(BYTE_CHARACTERS) <= set(model["vocab"])
            or model.get("dropout")
            or model.get("continuing_subword_prefix")
            or any(
                token[option]
                for token in config["added_tokens"]
                for option in _MATCHING_OPTIONS
            )
        ):
            raise ValueError("tokens can be counted only for a plain byte-level BPE")
        self._definition = definition

    @cached_property
    def cache(self) -> PieceCache:
        rules = _MergeRules(self._definition)
        return PieceCache(rules.count_each, rules.allows_cuts)


def _count_texts(counter: Broadcast, texts: pa.Array) -> dict:
    tokens_per_piece, text_offsets = counter.value.cache.look_up(texts)
    token_offsets = offsets_from_lengths(tokens_per_piece.to_numpy())[text_offsets]
    return {"n_bytes": pc.binary_length(texts), "n_tokens": np.diff(token_offsets)}
