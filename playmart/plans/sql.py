"""DuckDB reference queries for validating warehouse job results on a second engine."""

from playmart.schemas import CORE_TABLES, STAR_TABLES
from playmart.sources.sql import LOADED_EVENTS, LOADED_SONGS


def songplays_sql(events: str, catalog: str) -> str:
    """Build the songplays query. Each argument is a table name or parenthesized subquery."""
    return f"""
    SELECT epoch_ms(ts) AS start_time, userid AS user_id, level, song_id, artist_id,
           sessionid::VARCHAR AS session_id, location, useragent AS user_agent
    FROM (FROM {events} WHERE page = 'NextSong')
    JOIN (SELECT title AS song, artist_name AS artist, duration AS length, song_id, artist_id
          FROM {catalog}) USING (song, artist, length)
    GROUP BY ALL"""


def users_sql(events: str) -> str:
    return f"""
    SELECT userid AS user_id, firstname AS first_name, lastname AS last_name, gender, level
    FROM {events} WHERE page = 'NextSong' AND userid IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY userid ORDER BY ts DESC NULLS FIRST, level, firstname, lastname, gender) = 1"""


def songs_sql(catalog: str) -> str:
    return f"""
    SELECT song_id, title, artist_id, year, duration FROM {catalog} WHERE song_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY song_id ORDER BY title, artist_id, year, duration) = 1"""


def artists_sql(catalog: str) -> str:
    return f"""
    SELECT artist_id, artist_name AS name, artist_location AS location,
           artist_latitude AS latitude, artist_longitude AS longitude
    FROM {catalog} WHERE artist_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY artist_id
        ORDER BY artist_name, artist_location, artist_latitude, artist_longitude) = 1"""


def paid_plays_sql(plays: str) -> str:
    return f"""
    SELECT city, count(city) AS listener_count
    FROM (SELECT location AS city FROM {plays} WHERE level = 'paid') GROUP BY ALL"""


def star_stats_sql(star_ctes: str) -> str:
    """Build a query for row and key counts of the five tables defined in ``star_ctes``."""
    dimension_queries = [f"""
    SELECT '{spec.table_name}', count(*), count(DISTINCT {spec.key}),
           count(*) FILTER ({spec.key} IN (SELECT {spec.key} FROM songplays))
    FROM {spec.table_name}""" for spec in STAR_TABLES[1:]]
    return f"""{star_ctes}
    SELECT 'songplays' AS table_name, count(*) AS row_count, count(*) AS distinct_keys,
           NULL::BIGINT AS referenced_keys
    FROM songplays UNION ALL {" UNION ALL ".join(dimension_queries)}"""


SONGPLAYS = songplays_sql("staging_events", "staging_songs")
RAW_SONGPLAYS = songplays_sql(f"({LOADED_EVENTS})", f"({LOADED_SONGS})")
USERS = users_sql("staging_events")
SONGS = songs_sql("staging_songs")
ARTISTS = artists_sql("staging_songs")

TIME = f"""
    SELECT start_time, hour(start_time)::INT AS hour, day(start_time)::INT AS day,
           week(start_time)::INT AS week, month(start_time)::INT AS month,
           year(start_time)::INT AS year, dayofweek(start_time)::INT AS weekday
    FROM ({SONGPLAYS}) GROUP BY ALL"""

# WITH clause that defines the five star schema tables as CTEs.
WITH_STAR = f"""
    WITH songplays AS ({SONGPLAYS}), users AS ({USERS}), songs AS ({SONGS}),
         artists AS ({ARTISTS}), time AS ({TIME})"""

USERS_COMPAT = f"""
    SELECT user_id, firstname AS first_name, lastname AS last_name, e.gender, u.level
    FROM staging_events e JOIN ({USERS}) u ON userid = user_id
    WHERE page = 'NextSong' GROUP BY ALL"""

SONGS_COMPAT = """
    SELECT * REPLACE (round(duration)::DECIMAL(18, 0) AS duration)
    FROM (SELECT song_id, title, artist_id, year, duration FROM staging_songs GROUP BY ALL)
    WHERE song_id IS NOT NULL"""

ARTISTS_COMPAT = """
    SELECT artist_id, title AS name, artist_location AS location,
           round(artist_latitude)::DECIMAL(18, 0) AS latitude,
           round(artist_longitude)::DECIMAL(18, 0) AS longitude
    FROM staging_songs WHERE artist_id IS NOT NULL GROUP BY ALL"""

TIME_COMPAT = f"SELECT * REPLACE (day AS month) FROM ({TIME})"

EMPTY_TABLES = " UNION ALL ".join(
    f"""SELECT '{spec.name.split(".")[0]}' AS schema_name, '{spec.table_name}' AS table_name,
               '{",".join(spec.column_names)}' AS column_names, 0::BIGINT AS row_count"""
    for spec in CORE_TABLES
)

STAR_STATS = star_stats_sql(WITH_STAR)

PAID_PLAYS_BY_CITY = paid_plays_sql(f"({SONGPLAYS})")

AVG_PLAYS_PER_CITY = f"""
    SELECT count(location) // nullif(count(DISTINCT location), 0) AS avg_play_each_city
    FROM ({SONGPLAYS}) WHERE level = 'paid'"""

EXPORTED_RECORDS = f"""
    SELECT 1 AS report_no, coalesce(r.city, '') AS city, listener_count AS value,
           row_number() OVER (ORDER BY listener_count DESC, r.city) AS record_no
    FROM ({PAID_PLAYS_BY_CITY}) r
    UNION ALL SELECT 2, '', avg_play_each_city, 1 FROM ({AVG_PLAYS_PER_CITY})"""

RAW_CITY_REPORT = f"""
    SELECT *, (sum(listener_count) OVER () // nullif(count(city) OVER (), 0))::BIGINT
              AS avg_play_each_city
    FROM ({paid_plays_sql(f"({RAW_SONGPLAYS})")})"""

WIDE_SONGPLAYS = f"""{WITH_STAR}
    SELECT p.*, u.first_name, u.last_name, u.gender, u.level AS user_level,
           s.title, s.year AS song_year, s.duration, a.name AS artist_name,
           a.location AS artist_location, a.latitude AS artist_latitude,
           a.longitude AS artist_longitude, t.* EXCLUDE (start_time)
    FROM songplays p
    LEFT JOIN users u ON u.user_id = p.user_id
    LEFT JOIN songs s ON s.song_id = p.song_id
    LEFT JOIN artists a ON a.artist_id = p.artist_id
    LEFT JOIN time t ON t.start_time = p.start_time"""

PLAYS_VS_CURRENT_LEVEL = f"""{WITH_STAR}
    SELECT u.user_id, u.level, count(p.user_id) AS plays,
           count(p.user_id) FILTER (p.level IS DISTINCT FROM u.level) AS plays_on_other_level
    FROM users u LEFT JOIN songplays p ON p.user_id = u.user_id GROUP BY ALL"""

ARTIST_TOTALS = f"""{WITH_STAR}
    SELECT p.artist_id, a.name, count(*) AS plays, count(DISTINCT p.song_id) AS songs_played,
           sum(coalesce(s.duration, 0)) AS seconds
    FROM songplays p
    JOIN artists a ON a.artist_id = p.artist_id
    LEFT JOIN songs s ON s.song_id = p.song_id
    GROUP BY ALL"""


def _visible_release_sql(
    reader: str, release_no: int, events: str, catalog: str
) -> str:
    star_ctes = f"""
    WITH songplays AS ({songplays_sql(events, catalog)}), users AS ({users_sql(events)}),
         songs AS ({songs_sql(catalog)}), artists AS ({artists_sql(catalog)}),
         time AS (SELECT DISTINCT start_time FROM songplays)"""
    return f"""
    SELECT '{reader}' AS reader, table_name, {release_no} AS release_no, row_count, distinct_keys
    FROM ({star_stats_sql(star_ctes)})"""


VISIBLE_RELEASES = " UNION ALL ".join(
    [
        _visible_release_sql("after_stop", 1, "staging_events", "staging_songs"),
        _visible_release_sql("overlapping", 1, "staging_events", "staging_songs"),
        _visible_release_sql(
            "after_publish",
            2,
            "(FROM staging_events UNION ALL FROM incoming_events)",
            "(FROM staging_songs UNION ALL FROM incoming_songs)",
        ),
    ]
)
