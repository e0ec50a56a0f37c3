"""Tests for splitting files into JSON objects. Malformed input is deliberately corrupted."""

import json
import random

import pytest

from playmart.plans.load import BadRecord, load_numbered_log
from playmart.schemas import REJECTED_EVENTS, STAGING_EVENTS
from playmart.sources.json_streams import read_objects
from tests.helpers import collect_sorted
from tests.made_up import JSON_PATHS


@pytest.mark.parametrize("range_bytes", [13, 400, 10**6])
def test_read_objects_is_independent_of_formatting_and_split_size(
    spark, tmp_path, range_bytes
):
    rng = random.Random(0)
    values = ["}{", '"}\n{"', "\\", "é🎵", [{}, {"a": {}}], {"b": [1, {}]}, None]
    objects = [{"n": n, rng.choice(values[:4]): rng.choice(values)} for n in range(60)]
    layouts = {
        "one line": [json.dumps(value, ensure_ascii=False) for value in objects],
        "deep/mixed": [
            json.dumps(value, indent=rng.choice([None, 0, 2])) for value in objects
        ],
    }
    (tmp_path / "deep").mkdir()
    for name, texts in layouts.items():
        separators = ["", " ", "\r\n"] if "mixed" in name else [""]
        (tmp_path / name).write_text(
            "".join(text + rng.choice(separators) for text in texts)
        )
    actual = collect_sorted(read_objects(spark, str(tmp_path), range_bytes))
    expected = [
        pair for name in sorted(layouts) for pair in enumerate(layouts[name], start=1)
    ]
    assert [row[1:] for row in actual] == expected


def test_invalid_records_are_quarantined_or_raise_in_strict_mode(warehouse, tmp_path):
    (tmp_path / "log").mkdir()
    text = '{"ts":\n1} restarting {"ts": "x"}{"song": "cut\n{"ts": 3}}\n{"song": "}'
    (tmp_path / "log/a.json").write_text(text)
    with pytest.raises(BadRecord):
        load_numbered_log(warehouse, str(tmp_path / "log"), JSON_PATHS, strict=True)
    assert not warehouse.exists(STAGING_EVENTS)

    loaded_df = load_numbered_log(warehouse, str(tmp_path / "log"), JSON_PATHS)
    assert collect_sorted(loaded_df.select("record_no", "ts")) == [(1, 1), (3, 3)]
    assert collect_sorted(warehouse.table(STAGING_EVENTS).select("ts")) == [(1,), (3,)]
    rejected = {row.raw_text for row in warehouse.table(REJECTED_EVENTS).collect()}
    assert rejected == {
        "restarting",
        '{"ts": "x"}',
        '{"song": "cut',
        "}",
        '{"song": "}',
    }
