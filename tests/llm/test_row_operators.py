"""Contract tests for edge-case inputs, shared by all row-wise operators."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from playmart.llm.byte_bpe import ByteBpe
from playmart.llm.decontamination import find_contamination
from playmart.llm.encoder import tokenizer_file
from playmart.llm.html_extraction import extract_main_text
from playmart.llm.licenses import scan_licenses
from playmart.llm.token_counts import count_tokens
from playmart.llm.toxicity import ToxicityModel, score_toxicity
from playmart.llm.warc_derivatives import derive_records
from tests.helpers import executed_plan
from tests.llm.made_up import make_df, collect_sorted_by, prose

MODEL = ToxicityModel(["dolt"], np.array([9.0]), -4.0)

OPERATORS = {
    "extraction": lambda df: extract_main_text(df, html="body"),
    "counts": lambda df: count_tokens(
        df, tokenizer_file("word_bpe_49k.json"), text="body"
    ),
    "licenses": lambda df: scan_licenses(df, text="body"),
    "contamination": lambda df: find_contamination(
        df,
        make_df(df.sparkSession, [(1, prose(1))], "item_id int, text string"),
        text="body",
    ),
    "derivatives": lambda df: derive_records(df, record="body"),
    "encoding": lambda df: ByteBpe(
        df.sparkSession, tokenizer_file("byte_bpe_50k.json")
    ).encode(df, "body", offsets=True),
    "toxicity": lambda df: score_toxicity(df, MODEL, text="body"),
}


@pytest.fixture(params=OPERATORS)
def operator(request):
    return OPERATORS[request.param]


@pytest.fixture
def rows(spark):
    values = [(1, prose(1), "x"), (1, prose(1), "x"), (2, "", None), (None, None, None)]
    return make_df(spark, values, "key bigint, body string, `a.b` string").coalesce(1)


def test_preserves_all_rows_and_treats_null_as_empty(operator, rows):
    result_df = operator(rows)
    first, duplicate, empty, null = collect_sorted_by(
        result_df.drop("clean_text"), "key"
    )
    assert result_df.columns[:3] == rows.columns
    assert first == duplicate
    assert null == empty | {"key": None, "body": None}


def test_output_columns_overwrite_input_columns_with_same_name(operator, rows):
    baseline_df = operator(rows)
    output_columns = baseline_df.columns[len(rows.columns) :]
    extra_columns = {
        name: F.lit("kept") for name in ("_", "row", "id", "_conversion_record")
    }
    result_df = operator(
        rows.withColumns(dict.fromkeys(output_columns, F.lit("stale")) | extra_columns)
    )
    assert sorted(result_df.columns) == sorted([*baseline_df.columns, *extra_columns])
    expected = [
        row | dict.fromkeys(extra_columns, "kept")
        for row in collect_sorted_by(baseline_df, "key")
    ]
    assert collect_sorted_by(result_df, "key") == expected


def test_empty_input_returns_no_rows_and_plan_has_no_shuffle(spark, operator):
    result_df = operator(
        spark.range(1, numPartitions=1).filter("id < 0").selectExpr("'' AS body")
    )
    assert "Exchange" not in executed_plan(result_df)
    assert len(result_df.columns) > 1 and result_df.collect() == []
