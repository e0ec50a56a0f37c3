import csv
import random

import pytest
from pyspark.sql import functions as F

from playmart.plans.reports import REPORTS, ReportsFailed, export_reports
from playmart.schemas import SONGPLAYS
from playmart.sources.csv_files import export_csv, read_csv
from playmart.sources.files import HadoopFileSystem
from tests.helpers import settings

# Paid plays per city in a reference report: 261 across 19 cities, an average of 13.74.
KNOWN_COUNTS = [39, 31, 28, 20, 18, 16, 16, 15, 13, 10, 10, 9, 8, 7, 7, 5, 5, 2, 2]


def store_plays(warehouse, rows):
    warehouse.drop_tables([SONGPLAYS])
    df = warehouse.spark.createDataFrame(rows, "level string, location string")
    warehouse.insert(SONGPLAYS, df, ["level", "location"])


def read_csv_records(path):
    with open(path, newline="", encoding="utf-8") as file:
        return list(csv.reader(file))


def test_export_matches_reference_report(warehouse, tmp_path):
    plays_by_city = {
        f"Town {index:02d}, XX": count for index, count in enumerate(KNOWN_COUNTS)
    }
    paid_plays = [
        ("paid", city) for city, count in plays_by_city.items() for _ in range(count)
    ]
    store_plays(
        warehouse, paid_plays + [("free", "Town 00, XX"), ("Paid", "Elsewhere")]
    )
    paths = export_reports(warehouse, str(tmp_path / "out"))
    assert read_csv_records(paths["paid_plays_by_city"]) == [
        ["city", "listener_count"],
        *[[city, str(count)] for city, count in plays_by_city.items()],
    ]
    assert read_csv_records(paths["avg_plays_per_city"]) == [
        ["avg_play_each_city"],
        ["13"],
    ]


def test_export_overwrites_only_report_files(warehouse, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    store_plays(warehouse, [("paid", "A"), ("paid", "B")])
    export_reports(warehouse, str(tmp_path))
    store_plays(warehouse, [("paid", None)])
    export_reports(warehouse, str(tmp_path))
    assert (
        tmp_path / "paid_plays_by_city.csv"
    ).read_text() == "city,listener_count\n,0\n"
    assert read_csv_records(tmp_path / "avg_plays_per_city.csv") == [
        ["avg_play_each_city"],
        [""],
    ]
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_failed_report_raises_after_other_reports_are_written(warehouse, tmp_path):
    store_plays(warehouse, [("paid", "A")])
    (tmp_path / "broken.csv").write_text("earlier")
    failing_reports = {
        "broken": lambda plays: plays.select(F.raise_error("no good").cast("string"))
    }
    with pytest.raises(ReportsFailed) as exc_info:
        export_reports(warehouse, str(tmp_path), failing_reports | REPORTS)
    assert list(exc_info.value.errors) == ["broken"]
    assert read_csv_records(tmp_path / "avg_plays_per_city.csv")[1] == ["1"]
    assert (tmp_path / "broken.csv").read_text() == "earlier"


def test_csv_export_uses_minimal_quoting(spark, tmp_path):
    df = spark.createDataFrame(
        [("A, B", 'q"x', " plain\\ ", 1)], ["a,b", "c", "d", "n"]
    )
    export_csv(df, str(tmp_path / "out.csv"))
    assert (
        tmp_path / "out.csv"
    ).read_text() == '"a,b",c,d,n\n"A, B","q""x", plain\\ ,1\n'


def test_csv_round_trip_preserves_special_characters_and_row_order(spark, tmp_path):
    rng = random.Random(5)
    alphabet = ",\"\\\r\n\t #é\U0001f3b5a'"
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(6))) for _ in range(3000)]
    df = spark.createDataFrame(
        list(zip(texts, range(1, 3001))), "text string, place bigint"
    )
    path = str(tmp_path / "out.csv")
    shuffle_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "12",
    }
    with settings(spark, shuffle_conf):
        export_csv(df.orderBy("place"), path)
    assert [record[0] for record in read_csv_records(path)[1:]] == texts
    actual = read_csv(spark, path, df.schema).collect()
    assert [(row.text, row.record_no) for row in actual] == df.collect()


def test_interrupted_export_preserves_existing_file(spark, tmp_path, monkeypatch):
    def fail_after_header(fs, sources, output):
        original_copy(fs, sources[:1], output)
        raise InterruptedError

    original_copy = HadoopFileSystem._copy
    monkeypatch.setattr(HadoopFileSystem, "_copy", fail_after_header)
    (tmp_path / "out.csv").write_text("earlier")
    with pytest.raises(InterruptedError):
        export_csv(spark.range(3), str(tmp_path / "out.csv"))
    assert {path.name: path.read_text() for path in tmp_path.iterdir()} == {
        "out.csv": "earlier"
    }
