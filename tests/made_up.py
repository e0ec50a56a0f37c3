"""Synthetic test data builders. All names, accounts and malformed records are fictional."""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from playmart import RawSources
from playmart.functions.times import DAY_MS, HOUR_MS, MINUTE_MS, datetime_to_ms
from playmart.schemas import PLAY_SCHEMA, STAGING_EVENTS, STAGING_SONGS
from playmart.sources.dataset import (
    LOG_JSONPATHS_SCHEMA,
    LOG_LINES_SCHEMA,
    SONG_FILES_SCHEMA,
)

MONDAY = datetime(2024, 12, 30)
MONDAY_MS = datetime_to_ms(MONDAY)

_CAMEL_CASE = (
    "firstName",
    "itemInSession",
    "lastName",
    "sessionId",
    "userAgent",
    "userId",
)
_LOG_KEY_BY_COLUMN = {key.lower(): key for key in _CAMEL_CASE}
LOG_KEYS = [_LOG_KEY_BY_COLUMN.get(name, name) for name in STAGING_EVENTS.column_names]
JSON_PATHS = [f"$['{key}']" for key in LOG_KEYS]

_SCHEMAS = {
    "staging_events": STAGING_EVENTS.schema,
    "incoming_events": STAGING_EVENTS.schema,
    "staging_songs": STAGING_SONGS.schema,
    "incoming_songs": STAGING_SONGS.schema,
    "log_lines": LOG_LINES_SCHEMA,
    "song_files": SONG_FILES_SCHEMA,
    "log_jsonpaths": LOG_JSONPATHS_SCHEMA,
}


def make_song(
    song_id="S1",
    title="Alpha",
    artist_id="A1",
    artist_name="Ann",
    duration=200.5,
    **more,
):
    fields = dict(
        song_id=song_id, title=title, artist_id=artist_id, artist_name=artist_name
    )
    return fields | {"duration": duration, "num_songs": 1} | more


def event(userid=1, ts=MONDAY_MS, **more):
    """Build a paid play event for the default song, with field overrides from ``more``."""
    track = {"song": "Alpha", "artist": "Ann", "length": 200.5}
    request = {"page": "NextSong", "level": "paid", "sessionid": 10, "location": "A, X"}
    return {"userid": userid, "ts": ts} | track | request | more


def make_play(user_id, session_id, minute, artist_id, song_id=None):
    """Build a fact table row."""
    return {
        "start_time": MONDAY + timedelta(minutes=minute),
        "user_id": user_id,
        "session_id": str(session_id),
        "artist_id": artist_id,
        "song_id": song_id,
    }


def make_clustered_plays(seed: int) -> list[dict]:
    """Generate fact rows with four artist clusters and one artist popular with all users.

    Artist and song IDs are prefixed with their cluster letter. User n mostly plays cluster n % 4.
    """
    rng, rows = random.Random(seed), []
    for user, session, minute in product(range(120), range(2), range(12)):
        cluster = "abcd"[user % 4] if rng.random() < 0.85 else rng.choice("abcd")
        artist = (
            "Star" if rng.random() < 0.1 else f"{cluster}{int(30 * rng.random() ** 2)}"
        )
        rows.append(
            make_play(user, session, minute, artist, f"{artist}-{rng.randrange(2)}")
        )
    return rows


def make_arrow_table(rows, schema):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_events_df(spark, rows):
    return spark.createDataFrame(
        make_arrow_table(rows, STAGING_EVENTS.schema), STAGING_EVENTS.schema
    )


def make_songs_df(spark, rows):
    return spark.createDataFrame(
        make_arrow_table(rows, STAGING_SONGS.schema), STAGING_SONGS.schema
    )


def make_plays_df(spark, rows):
    return spark.createDataFrame(make_arrow_table(rows, PLAY_SCHEMA), PLAY_SCHEMA)


def write_dataset(output_dir, **tables) -> str:
    """Write the input tables as Parquet. Omitted tables are empty, except ``log_jsonpaths``."""
    paths = [
        {"ordinal": i, "json_path": path} for i, path in enumerate(JSON_PATHS, start=1)
    ]
    tables = {"log_jsonpaths": paths[::-1]} | tables
    for name, schema in _SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            f"{output_dir}/{name}.parquet",
        )
    return str(output_dir)


def write_raw(output_dir, lines, bodies) -> RawSources:
    """Write raw log and catalog files to nested directories, along with the JSONPaths file."""
    for name in ("log/2025/01", "catalog/A/B"):
        (output_dir / name).mkdir(parents=True)
    for index in range(2):
        (output_dir / f"log/2025/01/{index}.json").write_text(
            "\n".join(lines[index::2])
        )
    for index, body in enumerate(bodies):
        (output_dir / f"catalog/A/B/{index}.json").write_text(body)
    (output_dir / "paths.json").write_text(json.dumps({"jsonpaths": JSON_PATHS}))
    return RawSources(str(output_dir / "log"), JSON_PATHS, str(output_dir / "catalog"))


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate small tables with many nulls, duplicates, ties, boundary times and similar strings."""
    rng = random.Random(seed)
    catalog = [_make_edge_case_song(rng) for _ in range(90)]
    events = [_make_edge_case_event(rng, catalog) for _ in range(1500)]
    events += (
        [row | {"level": "free"} for row in events[:40]] + events[:80] + events[:1] * 50
    )
    rng.shuffle(events)
    return {
        "staging_songs": catalog[:70] + catalog[:10],
        "incoming_songs": catalog[60:],
        "staging_events": events[:1300],
        "incoming_events": events[1200:] + [event(99, MONDAY_MS + 90 * DAY_MS)],
        "log_lines": _make_edge_case_log(rng, events[:300]),
        "song_files": _make_edge_case_song_files(rng, catalog),
    }


def _inject_nulls(rng, row):
    return {name: None if rng.random() < 0.04 else value for name, value in row.items()}


def _make_edge_case_song(rng):
    artist = rng.randrange(14)
    row = make_song(
        song_id=rng.choice(
            [f"S{rng.randrange(60)}"] * 20 + ["", "é", "\U0001f3b5", "～"]
        ),
        title=rng.choice(
            ["Alpha", "alpha", " Alpha ", 'B, "b"', "C\\c\nc", "Ünï", "", "4071"]
        ),
        artist_id=f"A{artist}" if artist else "",
        artist_name=rng.choice(
            [f"Act {artist}"] * 12 + [f" ACT {artist + 1}", "", " "]
        ),
        duration=rng.choice(
            [200.5, 200.4, 201.5, 202.5, 180.0, 20.0, 0.0, -1.0, 4000.9]
        ),
        year=rng.choice([0, -5, 1899, 1970 + artist, 1971 + artist, 2000]),
        artist_location=rng.choice(["", "Oslo", "oslo"]),
        artist_latitude=rng.choice([None, -999.0, -0.1, -0.0, 0.0, 90.0, -2.5, 59.91]),
        artist_longitude=rng.choice([None, 180.0, -180.5, -5.0, 10.75]),
    )
    return _inject_nulls(rng, row)


def _make_edge_case_event(rng, catalog):
    track = rng.choice(catalog)
    ts = (
        MONDAY_MS
        + rng.choice([-50, -29, -28, -8, -7, -2, -1, -1, 0, 0, 1, 2, 7, 13]) * DAY_MS
        + rng.choice([0, 0, 1, 5, 6, 12, 23, 23]) * HOUR_MS
        + rng.choice([0, 0, 30, 59]) * MINUTE_MS
        + rng.choice([0, 0, 0, -1, 1, 20_000, 30_000, 200_000])
    )
    cities = ["A, X", "A, X", "a, x ", '"Old" B, Y', "", " ", "C\r\nZ", "#\\", "\r"]
    other_pages = [
        "nextsong",
        "Home",
        "Advert",
        "Advert",
        "Upgrade",
        "SubmitUpgrade",
        "Error",
    ]
    row = event(
        userid=rng.choice([7, rng.randrange(30), rng.randrange(30), 2**40]),
        ts=rng.choice([ts] * 40 + [ts // 1000, -1, -DAY_MS]),
        song=rng.choice([track["title"]] * 9 + ["ALPHA ", "Nowhere"]),
        artist=rng.choice([track["artist_name"]] * 12 + ["act 3", "Nobody"]),
        length=rng.choice([track["duration"]] * 9 + [199.5, 86_400.0, 0.5]),
        page=rng.choice(["NextSong"] * 20 + other_pages),
        level=rng.choice(["paid", "paid", "free", "free", "Paid"]),
        sessionid=rng.choice([1, 1, 2, 10, rng.randrange(40)]),
        iteminsession=rng.choice(
            [rng.randrange(12), rng.randrange(12), -3, 2**16, 2**31 - 1]
        ),
        location=rng.choice(cities),
        useragent=rng.choice(
            ['"P/1 (Phone; S) E (x)"', "P/2 ( Car )", "() (a)", "(open", "P"]
        ),
        firstname=rng.choice(["Uma", "Uma", "uma"]),
        lastname=rng.choice(["Lee", "Roe"]),
        gender=rng.choice("FM"),
        registration=Decimal(MONDAY_MS - rng.randrange(-3, 40) * DAY_MS),
        status=200,
    )
    return _inject_nulls(rng, row)


def to_log_line(row: dict) -> str:
    """Serialize a staging event as a raw JSON log line."""
    values = {key: row.get(key.lower()) for key in LOG_KEYS}
    values["userId"] = "" if row.get("userid") is None else str(row["userid"])
    return json.dumps(values, default=float).replace("/", "\\/")


def _make_edge_case_log(rng, events):
    # Deliberately corrupted lines.
    corrupt_lines = [
        *[
            "",
            " \t",
            "restarting",
            "[1]",
            "null",
            "7",
            '{"ts": 1',
            "{} {}",
            "{}, {}",
            "{'ts': 1}",
        ],
        *[
            '{"ts": "soon"}',
            '{"status": 2.5, "ts": true}',
            '{"itemInSession": 2147483648}',
        ],
        *[
            '{"userid": 3, "extra": {"ts": [1]}}',
            ' {"song": 4071, "status": "2e2"} ',
            "{}",
        ],
    ]
    lines = [to_log_line(row) for row in events] + corrupt_lines * 2
    rng.shuffle(lines)
    files = {f"log/2025/01/day-{index}.json": lines[index::6] for index in range(6)}
    first_file = files["log/2025/01/day-0.json"]
    files |= {
        "log/_resent.json": first_file,
        "log/a b=c.json": first_file,
        "log/reordered.json": first_file[::-1],
    }
    files["log/blank.json"] = ["", " "]
    return [
        dict(
            file_path=path,
            line_no=line_no,
            arrived_at=MONDAY + timedelta(file_index % 3),
            line=line,
        )
        for file_index, (path, file_lines) in enumerate(files.items())
        for line_no, line in enumerate(file_lines, start=1)
    ]


def _make_edge_case_song_files(rng, catalog):
    bodies = [json.dumps(row, indent=rng.choice([None, 2])) for row in catalog]
    # Deliberately corrupted files, plus hidden-file and path-traversal names.
    bodies += [
        "",
        "\n",
        '{"year": "unknown"}',
        '{"title": "Cut',
        '{"Year": 1, "duration": ""}',
    ]
    paths = ["../up.json", "/root.json", "_hidden/.x.json", "a//b*[1].json.gz"]
    paths += [
        f"songs/{index % 3}/{index % 2}/T{index}.json" for index in range(len(bodies))
    ]
    return [
        {"file_path": path, "arrived_at": MONDAY, "body": body}
        for path, body in zip(paths, bodies)
    ]
