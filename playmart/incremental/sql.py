"""DuckDB reference queries that recompute each incremental job's result from scratch."""

from playmart import schemas
from playmart.plans.sql import (
    ARTISTS,
    SONGPLAYS,
    SONGS,
    USERS,
    artists_sql,
    star_stats_sql,
    paid_plays_sql,
    songplays_sql,
    songs_sql,
    users_sql,
)

_ALL_EVENTS = "(FROM staging_events UNION ALL FROM incoming_events)"
_ALL_SONGS = "(FROM staging_songs UNION ALL FROM incoming_songs)"

BATCH_SONGPLAYS = songplays_sql("incoming_events", _ALL_SONGS)

APPENDED_FACT = f"""
    SELECT *, false AS appended FROM ({SONGPLAYS})
    UNION ALL SELECT *, true FROM (({BATCH_SONGPLAYS}) EXCEPT ({SONGPLAYS}))"""


def _change_type_sql(after: str, before: str, spec: schemas.TableSpec) -> str:
    has_changed = " OR ".join(
        f"a.{name} IS DISTINCT FROM b.{name}" for name in spec.column_names
    )
    return f"""
    SELECT a.*, CASE WHEN b.{spec.key} IS NULL THEN 'inserted'
                     WHEN {has_changed} THEN 'updated' ELSE 'unchanged' END AS change
    FROM ({after}) a LEFT JOIN ({before}) b ON a.{spec.key} = b.{spec.key}"""


def _upsert_sql(source: str, target: str, key: str) -> str:
    target_only = f"FROM ({target}) WHERE {key} NOT IN (SELECT {key} FROM ({source}))"
    return f"({source}) UNION ALL ({target_only})"


_MERGED_SONGS = _upsert_sql(songs_sql("incoming_songs"), SONGS, "song_id")
_MERGED_ARTISTS = _upsert_sql(artists_sql("incoming_songs"), ARTISTS, "artist_id")

MERGED_USERS = _change_type_sql(users_sql(_ALL_EVENTS), USERS, schemas.USERS)

MERGED_CATALOG = f"""
    SELECT s.* EXCLUDE (change), a.name AS artist_name, a.location AS artist_location,
           s.change AS song_change, a.change AS artist_change
    FROM ({_change_type_sql(_MERGED_SONGS, SONGS, schemas.SONGS)}) s
    LEFT JOIN ({_change_type_sql(_MERGED_ARTISTS, ARTISTS, schemas.ARTISTS)}) a
      ON a.artist_id = s.artist_id"""

RECOVERED_SONGPLAYS = songplays_sql(
    """(FROM staging_events e ANTI JOIN staging_songs s
          ON s.title = e.song AND s.artist_name = e.artist AND s.duration = e.length)""",
    "incoming_songs",
)

RESTATED_DAYS = f"""
    SELECT start_time::DATE AS play_date, count(*) FILTER (state = 'before') AS rows_before,
           count(*) FILTER (state = 'after') AS rows_after, rows_after > rows_before AS rewritten
    FROM (SELECT start_time, 'before' AS state FROM ({SONGPLAYS})
          UNION ALL
          SELECT start_time, 'after' FROM ({songplays_sql(_ALL_EVENTS, "staging_songs")}))
    GROUP BY play_date"""

REFRESHED_CITY_REPORT = f"""
    SELECT a.city, coalesce(b.listener_count, 0) AS previous_count,
           a.listener_count - previous_count AS added, a.listener_count
    FROM ({paid_plays_sql("(" + songplays_sql(_ALL_EVENTS, "staging_songs") + ")")}) a
    LEFT JOIN ({paid_plays_sql(f"({SONGPLAYS})")}) b ON a.city IS NOT DISTINCT FROM b.city"""

LEVEL_HISTORY = f"""
    SELECT user_id, (row_number() OVER w)::INT AS version, level, epoch_ms(ts) AS valid_from,
           epoch_ms(lead(ts) OVER w) AS valid_to, lead(ts) OVER w IS NULL AS is_current
    FROM (FROM (SELECT userid AS user_id, ts, min(level) AS level FROM {_ALL_EVENTS}
                WHERE page = 'NextSong' AND userid IS NOT NULL AND ts IS NOT NULL
                  AND level IS NOT NULL
                GROUP BY ALL)
          QUALIFY level IS DISTINCT FROM lag(level) OVER (PARTITION BY user_id ORDER BY ts))
    WINDOW w AS (PARTITION BY user_id ORDER BY ts)"""

REFRESHED_STAR_COUNTS = star_stats_sql(
    f"""
    WITH songplays AS (({SONGPLAYS}) UNION ({BATCH_SONGPLAYS}) UNION ({RECOVERED_SONGPLAYS})),
         users AS ({users_sql(_ALL_EVENTS)}), songs AS ({_MERGED_SONGS}),
         artists AS ({_MERGED_ARTISTS}), time AS (SELECT DISTINCT start_time FROM songplays)"""
)
