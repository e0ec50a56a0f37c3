"""DuckDB reference queries for validating the loaders' output against a second engine."""

from playmart.schemas import (
    CORE_TABLES,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAGING_TABLES,
    TableSpec,
)

_NUMBER_PATTERN = r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*"


def _build_parse_sql(spec: TableSpec, source_sql: str, key_fn) -> str:
    """Build SQL returning typed columns, ``is_object`` and the first invalid ``column_name``."""
    text_exprs, value_exprs, error_cases = [], [], []
    for ordinal, field in enumerate(spec.schema, start=1):
        name = field.name
        dtype = field.dataType.simpleString()
        text_exprs.append(
            f"json_extract_string(object, '/' || {key_fn(ordinal, name)}) AS text_{name}"
        )
        value = f"text_{name}"
        if dtype != "string":
            parsed = f"TRY_CAST(trim(text_{name}) AS DECIMAL(38, 12))"
            is_valid = f"{parsed} = floor({parsed})"
            if dtype == "double":
                parsed = f"TRY_CAST(trim(text_{name}) AS DOUBLE)"
                is_valid = f"isfinite({parsed})"
            is_number = f"regexp_full_match(text_{name}, '{_NUMBER_PATTERN}')"
            value = f"CASE WHEN {is_number} AND {is_valid} THEN TRY_CAST({parsed} AS {dtype}) END"
            error_cases.append(
                rf"WHEN regexp_matches(text_{name}, '\S') AND ({value}) IS NULL THEN '{name}'"
            )
        value_exprs.append(f'{value} AS "{name}"')
    return rf"""
    SELECT file_path, line_no, arrived_at, raw_text, object, object IS NOT NULL AS is_object,
           CASE {" ".join(error_cases)} END AS column_name, {", ".join(value_exprs)}
    FROM (
        SELECT *, {", ".join(text_exprs)}
        FROM (
            SELECT *, CASE WHEN json_valid(raw_text) AND regexp_matches(raw_text, '^\s*\{{')
                           THEN raw_text END AS object
            FROM ({source_sql}) WHERE regexp_matches(raw_text, '\S')))"""


LOG_KEYS = """
    SELECT row_number() OVER (ORDER BY ordinal) AS place, json_path[4:-3] AS json_key
    FROM log_jsonpaths"""

PARSED_LOG = _build_parse_sql(
    STAGING_EVENTS,
    "SELECT file_path, line_no, arrived_at, line AS raw_text FROM log_lines",
    lambda ordinal, _name: f"(SELECT json_key FROM ({LOG_KEYS}) WHERE place = {ordinal})",
)

PARSED_CATALOG = _build_parse_sql(
    STAGING_SONGS,
    "SELECT file_path, 1::BIGINT AS line_no, arrived_at, body AS raw_text FROM song_files",
    lambda _ordinal, name: f"'{name}'",
)

LOADED_EVENTS = f"""
    SELECT {", ".join(STAGING_EVENTS.column_names)}
    FROM ({PARSED_LOG}) WHERE is_object AND column_name IS NULL"""

LOADED_SONGS = f"""
    SELECT {", ".join(STAGING_SONGS.column_names)}
    FROM ({PARSED_CATALOG}) WHERE is_object AND column_name IS NULL"""

COERCED_LOG = f"""
    SELECT file_path, line_no, column_name, {", ".join(STAGING_EVENTS.column_names)}
    FROM ({PARSED_LOG}) WHERE is_object"""

STAGED_SONGS = "SELECT * FROM staging_songs"

INSERTED_SONGS = """
    FROM (SELECT song_id, title, artist_id, year, duration FROM staging_songs
          UNION ALL BY NAME SELECT title, song_id FROM incoming_songs)
    WHERE song_id IS NOT NULL"""


def _build_listing_sql(step: str, specs: tuple[TableSpec, ...]) -> str:
    return " UNION ALL ".join(
        f"""
    SELECT '{step}' AS step, '{spec.name.split(".")[0]}' AS schema_name,
           '{spec.table_name}' AS table_name, '{",".join(spec.column_names)}' AS column_names,
           count(*) AS row_count
    FROM {spec.table_name if spec in STAGING_TABLES else "range(0)"}"""
        for spec in specs
    )


SCHEMA_LISTINGS = _build_listing_sql("created", STAGING_TABLES)
TABLE_LISTINGS = " UNION ALL ".join(
    [
        _build_listing_sql("created", CORE_TABLES),
        _build_listing_sql("dropped", STAGING_TABLES),
    ]
)
