import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from playmart.llm.decontamination import decontaminate, find_contamination
from playmart.llm.fm_index import FmIndex, WaveletTree, suffix_array
from tests.helpers import collect_sorted
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    collect_sorted_by,
    prose,
    random_words,
)

WORD = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")


def make_benchmark_df(spark, items):
    return make_df(spark, items, "item_id bigint, text string")


def tokenize_lowercase(text):
    return [word.encode().lower() for word in WORD.findall(text or "")]


def brute_force_contamination(text, items, window):
    words = tokenize_lowercase(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize_lowercase(item_text)
        size = min(window, len(item_words))
        ngrams = {
            tuple(item_words[n : n + size])
            for n in range(len(item_words) - size + 1)
            if size
        }
        for start in range(len(words)):
            if tuple(words[start : start + size]) in ngrams:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    item_ids = sorted(str(item_id) for item_id in matched_ids - {None})
    return (
        len(words),
        len(hit_positions),
        item_ids,
        sorted(hit_positions),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize(
    ("alphabet", "size"), [(1, 0), (1, 200), (2, 500), (5, 64), (300, 999)]
)
def test_fm_index_finds_all_occurrences(alphabet, size):
    rng = np.random.default_rng(size)
    text = np.append(rng.integers(alphabet, size=size), alphabet).astype(np.int32)
    text_list = text.tolist()
    assert suffix_array(text).tolist() == sorted(
        range(size + 1), key=lambda n: text_list[n:]
    )
    symbols, ranks = WaveletTree(text).access(np.arange(size + 1))
    assert symbols.tolist() == text_list
    assert ranks.tolist() == [
        text_list[:n].count(symbol) for n, symbol in enumerate(text_list)
    ]

    index = FmIndex(text, sample_every=7)
    query = np.r_[text[:-1][:40], -1, text[::-1][1:40]]
    ends = np.arange(1, len(query) + 1)
    lengths = np.minimum(ends, rng.integers(1, 6, len(ends)))
    for end, length, low, high in zip(
        ends, lengths, *index.search(query, ends, lengths)
    ):
        pattern = query[end - length : end].tolist()
        expected = [n for n in range(size + 1) if text_list[n : n + length] == pattern]
        assert sorted(index.locate(np.arange(low, high))) == expected


@pytest.mark.parametrize(
    "options", [{}, {"shard_bytes": 300, "block_bytes": 600}], ids=str
)
def test_hits_match_brute_force_across_shard_and_block_sizes(spark, options):
    rng = random.Random(0)

    def make_text(length):
        parts = (
            rng.choice("aAbéc") + rng.choice([" ", ", ", "\n", "_"])
            for _ in range(length)
        )
        return "".join(parts)

    items = [(n, make_text(rng.randrange(2, 9))) for n in range(8, 30)]
    items += [
        (1, None),
        (2, "..."),
        (None, "c c"),
        (9, "naïve café"),
        items[0],
        (7, items[0][1]),
    ]
    texts = [make_text(rng.randrange(60)) for _ in range(80)] * 2 + EDGE_CASE_TEXTS
    input_dfs = documents(spark, texts), make_benchmark_df(spark, items)
    for row in collect_sorted_by(find_contamination(*input_dfs, window=4, **options)):
        hit_positions = [
            n
            for span in row["spans"]
            for n in range(span["first_word"], span["end_word"])
        ]
        summary = (
            row["n_words"],
            row["n_hit"],
            row["item_ids"],
            hit_positions,
            row["contaminated"],
        )
        assert summary == brute_force_contamination(row["text"], items, 4)
        words = tokenize_lowercase(row["text"])
        assert tokenize_lowercase(row["clean_text"]) == [
            word for n, word in enumerate(words) if n not in hit_positions
        ]
        matched_text = " ".join(
            row["text"][span["start"] : span["end"]] for span in row["spans"]
        )
        assert tokenize_lowercase(matched_text) == [words[n] for n in hit_positions]


def test_contamination_requires_13_gram_within_document_and_5_percent_overlap(spark):
    item_words = [f"q{n}" for n in range(20)]
    filler = random_words(1, 500_000)
    texts = [
        item_words[:12],
        item_words[12:],
        filler[:247] + item_words[:13],
        filler[:248] + item_words[:13],
    ]
    docs_df = documents(
        spark, map(" ".join, [*texts, filler + item_words]), partitions=1
    )
    result_df = find_contamination(
        docs_df, make_benchmark_df(spark, [(1, " ".join(item_words))])
    )
    assert [
        row[1:]
        for row in collect_sorted(result_df.select("doc_id", "n_hit", "contaminated"))
    ] == [
        *[(0, False)] * 2,
        *[(13, True), (13, False), (20, False)],
    ]


def test_decontaminate_drops_redacts_or_preserves_documents(spark):
    texts = [prose(1, 15), f"{prose(2, 400)} É {prose(1, 15)} End", prose(3), None]
    docs_df = documents(spark, texts).withColumns(
        {"n_chars": F.lit(-1), "spans": F.lit("mine")}
    )
    clean_df = decontaminate(
        docs_df, make_benchmark_df(spark, [(1, prose(1, 15))]), length="n_chars"
    )
    clean_text = f"{prose(2, 400)} É . End"
    assert collect_sorted(clean_df) == [
        (1, clean_text, len(clean_text), "mine"),
        *collect_sorted(docs_df)[2:],
    ]
    assert collect_sorted(
        decontaminate(docs_df, make_benchmark_df(spark, []))
    ) == collect_sorted(docs_df)
