"""Tests for parsing raw JSON records. Malformed records are deliberately corrupted."""

import gzip
import json
import random
from unittest import mock

import pytest
from pyspark.sql import functions as F

from playmart.schemas import BIGINT, BOOLEAN, DOUBLE, INT, TEXT, columns
from playmart.sources.archive import unpack_documents
from playmart.sources.files import HadoopFileSystem
from playmart.sources.json_records import (
    parse_records,
    read_documents,
    read_lines,
    split_path,
)
from tests.helpers import executed_plan

SCHEMA = columns(name=TEXT, count=INT, id=BIGINT, size=DOUBLE)


def parsed(spark, texts, schema=SCHEMA, paths=None):
    raw_df = spark.createDataFrame([(text,) for text in texts], "raw_text string")
    return {row.raw_text: row for row in parse_records(raw_df, schema, paths).collect()}


def test_parses_valid_records(spark):
    expected = {
        "{}": (None, None, None, None),
        '{"size": 1.5, "id": 2, "count": 3, "name": "x"}': ("x", 3, 2, 1.5),
        '{"name": "", "count": "", "id": " ", "size": null}': ("", None, None, None),
        '{"name": " \\"a\\/b\\u00e9\\n", "count": "7", "id": 7.0}': (
            ' "a/bé\n',
            7,
            7,
            None,
        ),
        '{"name": 4071, "id": 1.5E3, "size": "2e-1"}': ("4071", None, 1500, 0.2),
        '{"name": true, "id": 9007199254740993.0}': ("true", None, 2**53 + 1, None),
        '{"name": {"a":[1,null]}}': ('{"a":[1,null]}', None, None, None),
        '{"Name": "x", "COUNT": "many", "more": {"id": "x"}}': (None, None, None, None),
        ' \n{\n  "count": 1\n}\r\n': (None, 1, None, None),
        '{"count": 1, "count": 2}': (None, 2, None, None),
    }
    actual = parsed(spark, expected)
    assert {row.reason for row in actual.values()} == {None}
    assert {
        text: tuple(row[c] for c in SCHEMA.names) for text, row in actual.items()
    } == expected


def test_rejects_input_that_is_not_a_single_json_object(spark):
    texts = ["words", "7", '"x"', '""', "null", "true", "[]", "[{}]"]
    texts += ["{} x", "{}{}", "{},{}", "{},"]
    texts += [
        '{"name": "cut',
        '{"count": 1',
        "{'count': 1}",
        "{count: 1}",
        '{"size": NaN}',
        "{}]}",
    ]
    texts += [
        '{"count": 01}',
        '{"count": 1,}',
        '{"x": "\\q"}',
        '{"x": "a\tb"}',
        "{} // note",
    ]
    actual = parsed(spark, texts)
    assert {
        text: (row.reason, row.column_name) for text, row in actual.items()
    } == dict.fromkeys(texts, ("not_an_object", None))


def test_reports_first_invalid_column_in_schema_order(spark):
    expected = {
        '{"size": "n/a", "count": 2.5}': "count",
        '{"count": 2147483648}': "count",
        '{"id": true}': "id",
        '{"id": []}': "id",
        '{"id": [7]}': "id",
        '{"size": {}}': "size",
        '{"size": "NaN"}': "size",
        '{"size": "null"}': "size",
        '{"size": 1e999}': "size",
    }
    actual = parsed(spark, expected)
    assert {row.reason for row in actual.values()} == {"bad_value"}
    assert {text: row.column_name for text, row in actual.items()} == expected


def test_blank_records_are_ignored(spark):
    assert parsed(spark, ["", " ", "\t\r\n"]) == {}


def test_validation_matches_python_json_parser_on_fuzzed_input(spark):
    rng = random.Random(3)
    valid_json = (
        '{"name": "a\\"b", "more": {"k": [1, 2.5e1, null], "t": true}, "count": 12}'
    )
    texts = set()
    while len(texts) < 3000:
        pos = rng.randrange(len(valid_json) + 1)
        inserted = "".join(rng.choices('{}[]",:\\ 1e.-nx', k=rng.randrange(3)))
        texts.add(valid_json[:pos] + inserted + valid_json[pos + rng.randrange(3) :])

    def is_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    actual = parsed(spark, texts)
    assert {t for t in texts if actual[t].reason != "not_an_object"} == set(
        filter(is_object, texts)
    )


def test_json_paths_map_to_columns_by_position(spark):
    schema = columns(a=INT, b=INT, c=TEXT, d=BOOLEAN)
    text = '{"userId": 1, "userid": 2, "a.b c": "true", "a": 9}'
    paths = ["$['userid']", "$.userId", '$["userid"]', "$['a.b c']"]
    row = parsed(spark, [text], schema, paths)[text]
    assert (row.a, row.b, row.c, row.d, row.reason) == (2, 1, "2", True, None)


def test_json_paths_extract_nested_values(spark):
    text = '{"user": {"first name": "Uma", "id": "7", "size": null}, "plays": [3, 4.0]}'
    paths = ["$.user['first name']", "$['plays'][1]", "$['user'].id", "$.user.size"]
    row = parsed(spark, [text], paths=paths)[text]
    assert row[1:] == ("Uma", 4, 7, None, None, None)


def test_rejects_mismatched_path_and_column_counts(spark):
    with pytest.raises(ValueError, match="4 columns need as many paths"):
        parsed(spark, ["{}"], paths=["$.name"])


@pytest.mark.parametrize("path", ["name", "$", "$[*]", "$..name", "$.*", "$.a[*]"])
def test_rejects_malformed_json_path(path):
    with pytest.raises(ValueError):
        split_path(path)


def test_each_record_is_parsed_once_when_filtered(spark):
    raw_df = spark.range(3).selectExpr("concat('{\"id\": ', id, '}') AS raw_text")
    valid_df = (
        parse_records(raw_df, SCHEMA).filter("reason IS NULL").select(*SCHEMA.names)
    )
    assert executed_plan(valid_df).count("from_json") == 1


def test_read_lines_reads_recursively_and_decompresses(spark, tmp_path):
    (tmp_path / "a/b/c").mkdir(parents=True)
    (tmp_path / "top.json").write_text("1\n2\n")
    (tmp_path / "a/b/c/deep.json.gz").write_bytes(gzip.compress(b"3"))
    actual = read_lines(spark.read, str(tmp_path)).collect()
    assert sorted(
        (row.raw_text, row.file_path.rsplit("/", 1)[1]) for row in actual
    ) == [
        ("1", "top.json"),
        ("2", "top.json"),
        ("3", "deep.json.gz"),
    ]


def test_unpacked_documents_round_trip_without_path_traversal(spark, tmp_path):
    names = [
        "a/b.json",
        "../up",
        "/root",
        "a/../../x",
        "_x",
        "~_x",
        ".x",
        "a//b",
        "é *:?",
    ]
    names += ["d/", "", "a", "a/b.json/c", "x._COPYING_", "long" * 100]
    records = [(name, f"text of\n{name}") for name in names]
    df = spark.createDataFrame(records, "file_path string, raw_text string")
    output_dir = unpack_documents(df, str(tmp_path / "landing zone"))
    assert [path.name for path in tmp_path.iterdir()] == ["landing zone"]
    actual = read_documents(spark, output_dir).collect()
    assert sorted(row.raw_text for row in actual) == sorted(text for _, text in records)
    with pytest.raises(FileExistsError):
        unpack_documents(df, output_dir)


def test_unquoted_numbers_keep_full_precision(spark):
    expected = {
        '{"id":9.007199254740993e15}': (None, 2**53 + 1, None),
        '{"id": -9223372036854775808 }': (None, -(2**63), None),
        '{"count":2.0000000000000000001e2}': (None, None, "count"),
        f'{{"count":2.{"0" * 50}1}}': (None, None, "count"),
        '{"count":1e-400}': (None, None, "count"),
        f'{{"id":{"9" * 2000}}}': (None, None, "id"),
        '{"name":1.50E+3}': ("1.50E+3", None, None),
        '{"name":[0.10,"0.10",{"a":1e2}]}': ('[0.10,"0.10",{"a":1e2}]', None, None),
        '{"name":"\\\\\\":1e5, 2.5}","id":1e1}': ('\\":1e5, 2.5}', 10, None),
        json.dumps({"name": '"1.5,' * 50_000, "id": 2.0}): ('"1.5,' * 50_000, 2, None),
    }
    actual = parsed(spark, expected)
    assert {
        text: (row.name, row.id, row.column_name) for text, row in actual.items()
    } == expected


def test_rejects_injection_into_json_envelope(spark):
    texts = [
        '{"id":7}],"playmart_closed":true} junk',
        '{"id":7}],"x":[1',
        '{"id":7},{}]}',
    ]
    texts += [
        '{"id":7},{}],"x":[1',
        "{1.5:2}",
        '{"id":01.5}',
        '{"id":1.e5}',
        '{"id":1.5 2.5}',
    ]
    assert {row.reason for row in parsed(spark, texts).values()} == {"not_an_object"}


def test_duplicate_nested_key_does_not_affect_other_columns(spark):
    valid_text = '{"id":7,"x":{"a":1,"a":2}}'
    invalid_text = '{"id":{"a":1,"a":2}}'
    actual = parsed(spark, [valid_text, invalid_text])
    assert (actual[valid_text].id, actual[valid_text].reason) == (7, None)
    assert (actual[invalid_text].reason, actual[invalid_text].column_name) == (
        "bad_value",
        "id",
    )


def test_large_directory_tree_is_listed_in_bounded_groups(spark, tmp_path):
    names = [
        f"{top_dir}/{n % 3}/{n}.json" for top_dir in ("a", "b[1]") for n in range(7)
    ] + ["top.json"]
    for name in [*names, "_hidden/x.json"]:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(name)
    for group in HadoopFileSystem(spark, str(tmp_path)).in_groups(str(tmp_path), 5):
        assert sum(f"{tmp_path}/{name}".startswith(tuple(group)) for name in names) <= 5
    actual = read_documents(spark, str(tmp_path), most_files=5).collect()
    assert sorted(row.raw_text for row in actual) == sorted(names)


def test_integral_floats_parse_without_significant_digit_comparison(spark):
    expected = {
        '{"id":1706222049683.0}': 1706222049683,
        '{"id":"-007.000"}': -7,
        '{"id":-0.0}': 0,
        '{"id":999999999999999999.0}': 10**18 - 1,
    }
    slow_path_target = "playmart.functions.numbers._significant_digits"
    with mock.patch(slow_path_target, return_value=F.lit(None).cast("string")):
        assert {
            text: row.id for text, row in parsed(spark, expected).items()
        } == expected
    invalid_texts = ['{"count":2147483648.0}', '{"count":7.001}', '{"count":"7.0.0"}']
    assert {row.column_name for row in parsed(spark, invalid_texts).values()} == {
        "count"
    }


def test_top_level_number_marker_is_stripped_without_regex(spark):
    text = '{"name":1.50E+3,"id":9007199254740993.0,"size":0.25}'
    with mock.patch("playmart.functions.json._QUOTED_MARK", "(?!)"):
        assert parsed(spark, [text])[text][1:] == (
            "1.50E+3",
            None,
            2**53 + 1,
            0.25,
            None,
            None,
        )


def test_unpack_documents_writes_complete_files_in_path_order(spark, tmp_path):
    records = [(f"{n % 5}/{n}.json", f"text {n}") for n in range(200)]
    duplicates = [("twice.json", "a longer text"), ("twice.json", "short")]
    df = spark.createDataFrame(
        records + duplicates, "file_path string, raw_text string"
    )
    map_in_arrow = type(df).mapInArrow
    with mock.patch.object(
        type(df), "mapInArrow", autospec=True, side_effect=map_in_arrow
    ) as map_spy:
        unpack_documents(df, str(tmp_path))
    names = [row.name for row in map_spy.call_args.args[0].collect()]
    assert names == sorted(name for name, _ in records + duplicates)
    assert [(name, (tmp_path / name).read_text()) for name, _ in records] == records
    assert ("twice.json", (tmp_path / "twice.json").read_text()) in duplicates
