import json
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, pre_tokenizers

from playmart.llm import corpus, queries
from playmart.llm.encoder import Encoder, tokenizer_file
from playmart.llm.pieces import PieceCache, split_into_pieces
from playmart.llm.token_counts import count_merges, count_tokens
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by,
    make_fuzz_texts,
    prose,
)
from tests.llm.oracles import reference_token_ids, library_tokenizer


def test_heap_merge_count_matches_naive_bpe():
    rng = random.Random(0)
    for _ in range(500):
        tokens, ranks = ["a", "b"], {}
        for _ in range(8):
            pair = rng.choice(tokens), rng.choice(tokens)
            ranks.setdefault(pair, len(ranks))
            tokens.append("".join(pair))
        word = rng.choices("ab", k=rng.randrange(20))
        symbols = list(word)
        while candidates := [
            (ranks[p], n) for n, p in enumerate(zip(symbols, symbols[1:])) if p in ranks
        ]:
            index = min(candidates)[1]
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        assert count_merges(word, ranks) == len(word) - len(symbols)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_counts_match_reference_tokenizer(spark, name):
    texts = [
        *EDGE_CASE_TEXTS,
        *make_fuzz_texts(1, 2000),
        prose(1, 100_000),
        "ha" * 50_000,
    ]
    for row in collect_sorted_by(
        count_tokens(documents(spark, texts), tokenizer_file(name), limit=7)
    ):
        token_count = len(reference_token_ids(name, row["text"]))
        expected = len((row["text"] or "").encode()), token_count, token_count > 7
        assert (row["n_bytes"], row["n_tokens"], row["over_limit"]) == expected


def test_sample_counts_match_reference_tokenizer(spark, sample_dir):
    docs = collect_sorted_by(corpus.read_table(spark, sample_dir, "documents"))
    expected = [
        len(reference_token_ids(corpus.WORD_VOCABULARY, row["text"])) for row in docs
    ]
    actual = collect_sorted_by(queries.document_token_counts(spark, sample_dir))
    assert [row["n_tokens"] for row in actual] == expected


def test_rejects_tokenizer_with_bpe_dropout(spark, tmp_path):
    tokenizer_config = json.loads(library_tokenizer("byte_bpe_50k.json").to_str())
    tokenizer_config["model"]["dropout"] = 0.1
    (tmp_path / "dropout.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(ValueError, match="plain byte-level BPE"):
        count_tokens(documents(spark, []), str(tmp_path / "dropout.json"))


@pytest.mark.parametrize("limit_bytes", [0, 300, 10**6])
def test_cache_eviction_does_not_change_results(limit_bytes):
    cache = PieceCache(lambda pieces: pa.array(pieces, pa.string()), True, limit_bytes)
    for seed in range(20):
        texts = pa.array(make_fuzz_texts(seed, 30))
        values, offsets = cache.look_up(texts)
        assert values.to_pylist() == split_into_pieces(texts)[0].to_pylist()
        joined = [
            "".join(values[start:end].to_pylist())
            for start, end in zip(offsets, offsets[1:])
        ]
        assert joined == texts.to_pylist()


def test_encoder_does_not_split_text_when_tokenizer_adds_prefix_space():
    tokenizer = Tokenizer.from_str(library_tokenizer("byte_bpe_50k.json").to_str())
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    ids, _ = Encoder(tokenizer.to_str()).encode(pa.array(["One, two."]))
    assert ids.tolist() == tokenizer.encode("One, two.").ids
