import hashlib

import numpy as np
import pytest

from playmart.llm import corpus, queries
from playmart.llm.byte_bpe import ByteBpe
from playmart.llm.encoder import tokenizer_file
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    collect_sorted_by,
    make_fuzz_texts,
    prose,
)
from tests.llm.oracles import library_tokenizer, rank_encoding


@pytest.fixture(scope="module")
def vocabulary(spark):
    return ByteBpe(spark, tokenizer_file(corpus.BYTE_VOCABULARY))


def expected_ids(text):
    return rank_encoding(corpus.BYTE_VOCABULARY).encode_ordinary(text or "")


def test_encoding_matches_tiktoken_and_round_trips(spark, vocabulary):
    unicode_texts = [
        " a".join(map(chr, range(start, start + 256)))
        for start in range(0, 0x3400, 256)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *make_fuzz_texts(2, 2000),
        *unicode_texts,
        prose(1, 500_000),
    ]
    for row in collect_sorted_by(
        vocabulary.decode(vocabulary.encode(documents(spark, texts)))
    ):
        assert row["token_ids"] == expected_ids(row["text"])
        assert (row["n_tokens"], row["decoded_text"]) == (
            len(row["token_ids"]),
            row["text"] or "",
        )


def test_ids_and_offsets_match_reference_tokenizer(spark):
    tokenizer_name = "byte_bpe_50k.json"
    docs_df = documents(spark, EDGE_CASE_TEXTS + make_fuzz_texts(3, 500))
    bpe = ByteBpe(spark, tokenizer_file(tokenizer_name))
    for row in collect_sorted_by(bpe.decode(bpe.encode(docs_df, offsets=True))):
        expected = library_tokenizer(tokenizer_name).encode(
            row["text"] or "", add_special_tokens=False
        )
        assert row["token_ids"] == expected.ids
        assert list(zip(row["token_starts"], row["token_ends"])) == expected.offsets
        assert row["decoded_text"] == (row["text"] or "")


def test_decode_preserves_bytes_of_character_split_across_rows(spark, vocabulary):
    ids = expected_ids("a🪕")
    rows = enumerate([ids[:2], ids[2:], [ids[0], None, -1, 10**6], None])
    decoded = collect_sorted_by(
        vocabulary.decode(make_df(spark, rows, "doc_id int, token_ids array<bigint>"))
    )
    head, tail, unknown, null = decoded
    assert head["decoded_bytes"] + tail["decoded_bytes"] == "a🪕".encode()
    assert head["decoded_text"] == "a\ufffd" and set(tail["decoded_text"]) == {"\ufffd"}
    assert (unknown["decoded_text"], null["decoded_text"]) == ("a" + "\ufffd" * 3, "")


def test_rejects_lossy_vocabulary(spark):
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe(spark, tokenizer_file(corpus.WORD_VOCABULARY))


def test_sample_round_trip_digests_match_reference(spark, sample_dir):
    docs = collect_sorted_by(corpus.read_table(spark, sample_dir, "documents"))
    results = collect_sorted_by(queries.byte_bpe_round_trip(spark, sample_dir))
    for row, actual in zip(docs, results, strict=True):
        ids = np.array(expected_ids(row["text"]), "<u4")
        digests = [
            hashlib.sha256(data).hexdigest() for data in (ids, row["text"].encode())
        ]
        assert list(actual.values()) == [row["doc_id"], len(ids), *digests]
