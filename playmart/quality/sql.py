"""DuckDB reference SQL defining the expected results of the data quality checks."""

from playmart.incremental.sql import BATCH_SONGPLAYS
from playmart.plans.sql import (
    ARTISTS,
    ARTISTS_COMPAT,
    SONGPLAYS,
    SONGS,
    SONGS_COMPAT,
    TIME,
    TIME_COMPAT,
    USERS,
    USERS_COMPAT,
    WITH_STAR,
)
from playmart.quality.keys import RELATIONSHIPS
from playmart.schemas import STAGING_TABLES
from playmart.sources.sql import LOG_KEYS, PARSED_CATALOG, PARSED_LOG

_SAME_TRACK = "s.title = e.song AND s.artist_name = e.artist AND s.duration = e.length"
_SAME_NORMALIZED_ARTIST = "lower(trim(s.artist_name, ' ')) = lower(trim(e.artist, ' '))"
_SAME_NORMALIZED_TITLE = "lower(trim(s.title, ' ')) = lower(trim(e.song, ' '))"

PRIMARY_KEY_REPORT = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS table_name, count(*) AS row_count, count(*) - count({key}) AS null_keys,
           count(DISTINCT {key}) FILTER (copies > 1) AS duplicate_keys
    FROM (SELECT {key}, count(*) OVER (PARTITION BY {key}) AS copies FROM ({rows}))"""
    for name, key, rows in (
        ("songplays", "id", f"SELECT row_number() OVER () AS id FROM ({SONGPLAYS})"),
        ("users", "user_id", USERS_COMPAT),
        ("songs", "song_id", SONGS_COMPAT),
        ("artists", "artist_id", ARTISTS_COMPAT),
        ("time", "start_time", TIME),
    )
)

_ORPHANS = " UNION ALL ".join(
    f"""
    SELECT '{child}.{key}' AS relationship, count(*) AS child_rows,
           count(*) - count(c.{key}) AS null_refs,
           count(c.{key}) FILTER (p.{key} IS NULL) AS orphans,
           count(DISTINCT c.{key}) FILTER (p.{key} IS NULL) AS orphan_keys
    FROM new_{child} c LEFT JOIN {parent} p ON p.{key} = c.{key}"""
    for child, key, parent in RELATIONSHIPS
)

FOREIGN_KEY_REPORT = f"""{WITH_STAR},
         new_songplays AS ({BATCH_SONGPLAYS}),
         new_songs AS (
             SELECT DISTINCT song_id, artist_id FROM incoming_songs WHERE song_id IS NOT NULL)
    {_ORPHANS}"""

COMPAT_DIFFERENCES = " UNION ALL ".join(
    f"""(
    WITH ours AS ({default_sql}), theirs AS ({compat_sql}),
         gained AS (FROM ours EXCEPT ALL FROM theirs), lost AS (FROM theirs EXCEPT ALL FROM ours)
    SELECT '{name}' AS table_name,
           (SELECT count(*) FROM (FROM ours INTERSECT ALL FROM theirs)) AS equal_rows,
           (SELECT count(*) FROM gained) AS only_ours, (SELECT count(*) FROM lost) AS only_theirs,
           (SELECT count(DISTINCT {key}) FROM (FROM gained UNION FROM lost)) AS differing_keys)"""
    for name, key, default_sql, compat_sql in (
        ("users", "user_id", USERS, USERS_COMPAT),
        ("songs", "song_id", SONGS, SONGS_COMPAT),
        ("artists", "artist_id", ARTISTS, ARTISTS_COMPAT),
        ("time", "start_time", TIME, TIME_COMPAT),
    )
)

LOAD_ERRORS = " UNION ALL ".join(
    f"""
    SELECT '{source}' AS source, file_path, line_no,
           if(is_object, 'bad_value', 'not_an_object') AS reason, column_name, raw_text
    FROM ({parsed}) WHERE NOT is_object OR column_name IS NOT NULL"""
    for source, parsed in (("log", PARSED_LOG), ("catalog", PARSED_CATALOG))
)

FILE_AUDIT = f"""
    SELECT * EXCLUDE (content, arrived),
           nullif(first(file_path) OVER (PARTITION BY content ORDER BY arrived, file_path),
                  file_path) AS copy_of
    FROM (
        SELECT file_path, count(*) AS lines, count(*) - count(raw_text) AS blank_lines,
               count(*) FILTER (NOT loads) AS bad_lines, count(*) FILTER (loads) AS loaded_lines,
               count(*) FILTER (loads AND epoch_ms(ts) < l.arrived_at - INTERVAL 48 HOUR)
                   AS late_lines,
               list((line_no, line) ORDER BY line_no) AS content, min(l.arrived_at) AS arrived
        FROM log_lines l
        LEFT JOIN (SELECT *, is_object AND column_name IS NULL AS loads FROM ({PARSED_LOG}))
            USING (file_path, line_no)
        GROUP BY file_path)"""

SCHEMA_DRIFT = f"""
    SELECT json_key,
           CASE json_type(object, '/' || replace(replace(json_key, '~', '~0'), '/', '~1'))
               WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
               WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number'
           END AS json_type,
           count(*) AS lines, count(DISTINCT file_path) AS files, min(arrived_at) AS first_seen,
           json_key IN (SELECT json_key FROM ({LOG_KEYS})) AS mapped
    FROM (SELECT *, unnest(list_distinct(json_keys(object))) AS json_key FROM ({PARSED_LOG}))
    GROUP BY 1, 2"""

COLUMN_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{spec.table_name}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
           count(*) - count(v) AS "nulls", count(*) FILTER (trim(v::VARCHAR, ' ') = '') AS blanks,
           count(DISTINCT v) AS distinct_values, coalesce(max(copies), 0) AS top_value_rows
    FROM (SELECT "{name}" AS v, count(v) OVER (PARTITION BY v) AS copies FROM {spec.table_name})"""
    for spec in STAGING_TABLES
    for name in spec.column_names
)

DAILY_RECONCILIATION = f"""
    WITH counted AS (
        SELECT epoch_ms(ts)::DATE AS event_date,
               CASE WHEN page = 'NextSong'
                    THEN (SELECT count(*) FROM staging_songs s WHERE {_SAME_TRACK}) END AS matches
        FROM staging_events e),
    stored AS (SELECT start_time::DATE AS day, count(*) AS n FROM ({SONGPLAYS}) GROUP BY ALL)
    SELECT event_date, count(*) AS staged_rows, count(*) - count(matches) AS non_plays,
           count(*) FILTER (matches = 0) AS unmatched,
           coalesce(sum(matches - 1) FILTER (matches > 0), 0)::BIGINT AS extra_matches,
           (coalesce(sum(matches), 0) - coalesce(max(n), 0))::BIGINT AS merged,
           coalesce(max(n), 0) AS songplays
    FROM counted LEFT JOIN stored ON day IS NOT DISTINCT FROM event_date
    GROUP BY event_date"""

_UNMATCHED_TRACKS = f"""
    SELECT song, artist, length, count(*) AS events, count(DISTINCT userid) AS listeners
    FROM staging_events e ANTI JOIN staging_songs s ON {_SAME_TRACK}
    WHERE page = 'NextSong' GROUP BY ALL"""

UNMATCHED_REASONS = f"""
    SELECT song, artist, length,
           CASE WHEN song IS NULL OR artist IS NULL OR length IS NULL THEN 'missing_field'
                WHEN EXISTS (FROM staging_songs s
                             WHERE s.title = e.song AND s.artist_name = e.artist)
                    THEN 'duration_differs'
                WHEN EXISTS (FROM staging_songs s
                             WHERE {_SAME_NORMALIZED_TITLE} AND {_SAME_NORMALIZED_ARTIST})
                    THEN 'spelling_differs'
                WHEN EXISTS (FROM staging_songs s WHERE {_SAME_NORMALIZED_ARTIST}) THEN 'unknown_song'
                ELSE 'unknown_artist' END AS reason,
           events, listeners
    FROM ({_UNMATCHED_TRACKS}) e"""

FUZZY_MATCHES = f"""
    SELECT song, artist, length, first(song_id ORDER BY abs(duration - length), song_id) AS song_id,
           min(abs(duration - length)) AS duration_gap, count(DISTINCT s.song_id) AS candidates,
           events
    FROM ({_UNMATCHED_TRACKS}) e
    JOIN staging_songs s ON {_SAME_NORMALIZED_TITLE} AND {_SAME_NORMALIZED_ARTIST}
    WHERE s.song_id IS NOT NULL AND abs(duration - length) <= 2
    GROUP BY song, artist, length, events"""

CATALOG_CONFLICTS = """
    FROM (
        SELECT 'song_values' AS kind, song_id AS id,
               count(DISTINCT (title, artist_id, year, duration)) AS variants
        FROM staging_songs GROUP BY song_id
        UNION ALL
        SELECT 'artist_values', artist_id,
               count(DISTINCT (artist_name, artist_location, artist_latitude, artist_longitude))
        FROM staging_songs GROUP BY artist_id
        UNION ALL
        SELECT 'shared_match_key', song_id, max(entries)
        FROM staging_songs
        JOIN (SELECT title, artist_name, duration, count(DISTINCT (song_id, artist_id)) AS entries
              FROM staging_songs GROUP BY ALL) USING (title, artist_name, duration)
        GROUP BY song_id)
    WHERE id IS NOT NULL AND variants > 1"""

SEQUENCE_GAPS = """
    SELECT userid AS user_id, sessionid, (item + 1)::INT AS first_missing,
           (next_item - 1)::INT AS last_missing, next_item - item - 1 AS missing
    FROM (SELECT userid, sessionid, iteminsession::BIGINT AS item,
                 lead(item) OVER (PARTITION BY userid, sessionid ORDER BY item) AS next_item
          FROM staging_events WHERE userid IS NOT NULL AND sessionid IS NOT NULL)
    WHERE next_item - item > 1"""
