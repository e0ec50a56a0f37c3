import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from playmart.llm.corpus import BYTE_VOCABULARY, read_table
from playmart.sources.scratch import materialize
from tests.llm.made_up import (
    documents,
    make_df,
    collect_sorted_by,
    make_toxic_text,
    prose,
)
from tests.llm.oracles import rank_encoding

PASSAGE = prose("benchmark", 20)
# Document IDs each stage should remove. Every fifth of the first 300 documents is toxic.
TOXIC = set(range(0, 300, 5))
COPIES = {300, 301}
CONTAMINATED = {302}
CONTAMINATED_TEXTS = [prose(1), prose(2) + " more", f"{prose(303)} {PASSAGE}"]
RETAINED_TEXTS = [f"{prose(304, 200_000)} {PASSAGE}", None, "", ""]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    texts = (
        [make_toxic_text(n) if n in TOXIC else prose(n) for n in range(300)]
        + CONTAMINATED_TEXTS
        + RETAINED_TEXTS
    )
    conflicting_columns = dict.fromkeys(
        ["score", "kept", "spans", "n_tokens", "row"], F.lit(None).cast("int")
    )
    labels = [(n, int(n in TOXIC)) for n in range(250)]
    tables = {
        "documents": documents(spark, texts).withColumns(
            {"n_chars": F.length("text")} | conflicting_columns
        ),
        "labels": make_df(spark, labels, "doc_id long, toxic int"),
        "benchmark": make_df(spark, [(1, PASSAGE)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_each_stage_removes_only_targeted_content(spark, corpus_dir):
    docs_df = read_table(spark, corpus_dir, "documents")
    expected = {row["doc_id"]: row for row in collect_sorted_by(docs_df)}
    for (_name, stage), removed_ids in zip(
        corpus_pipeline.STAGES, (TOXIC, COPIES, CONTAMINATED)
    ):
        expected = {
            doc_id: row for doc_id, row in expected.items() if doc_id not in removed_ids
        }
        if removed_ids is CONTAMINATED:
            clean_text = expected[303]["text"].replace(PASSAGE, ".")
            expected[303] |= {"text": clean_text, "n_chars": len(clean_text)}
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        assert collect_sorted_by(docs_df) == list(expected.values())


def test_pipeline_encodes_retained_documents(spark, corpus_dir):
    actual = collect_sorted_by(corpus_pipeline.run(spark, corpus_dir))
    assert {row["doc_id"] for row in actual} == set(
        range(307)
    ) - TOXIC - COPIES - CONTAMINATED
    assert actual[0]["token_ids"] == rank_encoding(BYTE_VOCABULARY).encode_ordinary(
        prose(1)
    )
    assert all(row["round_trip"] for row in actual)


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_empty_input_returns_no_rows(spark, corpus_dir, stage):
    assert stage(
        spark, read_table(spark, corpus_dir, "documents").limit(0), corpus_dir
    ).isEmpty()
