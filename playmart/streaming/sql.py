"""DuckDB reference queries: one batch query for the expected final contents of each live table."""

from playmart.plans.sql import SONGPLAYS

PAID_PLAYS_HOURLY = f"""
    SELECT date_trunc('hour', start_time) AS hour_start, location AS city,
           count(*) AS listener_count
    FROM ({SONGPLAYS})
    WHERE level = 'paid' AND start_time IS NOT NULL AND location IS NOT NULL GROUP BY ALL"""

TRENDING_TRACKS = """
    SELECT window_start,
           (row_number() OVER (PARTITION BY window_start
                               ORDER BY count(DISTINCT userid) DESC, artist, song))::INT
               AS trend_rank,
           artist, song, count(DISTINCT userid) AS listeners
    FROM (SELECT *, time_bucket(INTERVAL 6 HOUR, epoch_ms(ts)) - to_hours(unnest([0, 6, 12, 18]))
                    AS window_start
          FROM staging_events
          WHERE page = 'NextSong' AND userid IS NOT NULL AND ts IS NOT NULL
            AND artist IS NOT NULL AND song IS NOT NULL)
    GROUP BY window_start, artist, song QUALIFY trend_rank <= 10"""

LISTENING_SPELLS = """
    WITH plays AS (
        SELECT userid, ts, ts - lag(ts) OVER (PARTITION BY userid ORDER BY ts) AS pause
        FROM staging_events WHERE page = 'NextSong' AND userid IS NOT NULL AND ts IS NOT NULL
        GROUP BY userid, ts)
    SELECT userid AS user_id, epoch_ms(min(ts)) AS spell_start, epoch_ms(max(ts)) AS spell_end,
           count(*) AS plays
    FROM (SELECT *, count(*) FILTER (pause > 1800000) OVER (PARTITION BY userid ORDER BY ts)
                    AS spell
          FROM plays)
    GROUP BY userid, spell"""

ADVERT_UPGRADES = """
    WITH requests AS (
        SELECT DISTINCT userid, ts, page FROM staging_events
        WHERE userid IS NOT NULL AND ts IS NOT NULL)
    SELECT u.userid AS user_id, epoch_ms(u.ts) AS upgrade_time, epoch_ms(a.ts) AS advert_time,
           u.ts - a.ts AS lead_ms
    FROM (FROM requests WHERE page = 'SubmitUpgrade') u
    LEFT JOIN (FROM requests WHERE page = 'Advert') a
      ON a.userid = u.userid AND a.ts BETWEEN u.ts - 3600000 AND u.ts"""
