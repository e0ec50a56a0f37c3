"""Reference DuckDB SQL for the intermediate results of the star schema build and the reports."""

from playmart.plans.sql import PAID_PLAYS_BY_CITY

PLAYS = "SELECT * FROM staging_events WHERE page = 'NextSong'"

USER_PLAYS = f"{PLAYS} AND userid IS NOT NULL"

SONG_RECORDS = """
    SELECT song_id, title, artist_id, year, duration FROM staging_songs WHERE song_id IS NOT NULL"""

ARTIST_RECORDS = """
    SELECT artist_id, artist_name AS name, artist_location AS location,
           artist_latitude AS latitude, artist_longitude AS longitude
    FROM staging_songs WHERE artist_id IS NOT NULL"""

CAST_VALUES = """
    SELECT sessionid::VARCHAR AS session_id, round(length)::DECIMAL(18, 0) AS duration
    FROM staging_events"""

MATCHED_PLAYS = f"""
    SELECT ts, userid, sessionid, song, artist, length, song_id, artist_id
    FROM ({PLAYS})
    JOIN (SELECT DISTINCT title AS song, artist_name AS artist, duration AS length, song_id,
                 artist_id
          FROM staging_songs) USING (song, artist, length)"""

PLAYS_WITH_LATEST_LEVEL = f"""
    SELECT userid, ts, level,
           first(level) OVER (PARTITION BY userid ORDER BY ts DESC NULLS FIRST, level)
               AS latest_level
    FROM ({USER_PLAYS})"""

START_TIMES = "SELECT ts, epoch_ms(ts) AS start_time FROM staging_events"

CALENDAR_FIELDS = f"""
    SELECT start_time, hour(start_time)::INT AS hour, day(start_time)::INT AS day,
           week(start_time)::INT AS week, month(start_time)::INT AS month,
           year(start_time)::INT AS year, dayofweek(start_time)::INT AS weekday
    FROM ({START_TIMES})"""

HOURS = f"SELECT start_time, hour FROM ({CALENDAR_FIELDS})"
DAYS = f"SELECT start_time, day FROM ({CALENDAR_FIELDS})"
WEEKS = f"SELECT start_time, week FROM ({CALENDAR_FIELDS})"
MONTHS = f"SELECT start_time, month FROM ({CALENDAR_FIELDS})"
YEARS = f"SELECT start_time, year FROM ({CALENDAR_FIELDS})"
WEEKDAYS = f"SELECT start_time, weekday FROM ({CALENDAR_FIELDS})"

CITY_TOTALS = f"""
    SELECT sum(listener_count)::BIGINT AS paid_plays, count(city) AS cities
    FROM ({PAID_PLAYS_BY_CITY})"""

CITY_QUOTIENT = (
    f"SELECT *, paid_plays // nullif(cities, 0) AS plays_per_city FROM ({CITY_TOTALS})"
)

NUMBERED_CITY_REPORT = f"""
    SELECT *, row_number() OVER (ORDER BY listener_count DESC, city) AS record_no
    FROM ({PAID_PLAYS_BY_CITY})"""
