"""Reference DuckDB SQL for each listening report, written for clarity rather than performance."""

from playmart.plans.sql import WITH_STAR

PAID_USERS_BY_CITY = f"""{WITH_STAR}
    SELECT location AS city, count(DISTINCT user_id) AS listeners,
           count(DISTINCT user_id) FILTER (level = 'paid') AS paid_users,
           paid_users / listeners AS paid_share,
           (rank() OVER (ORDER BY paid_users DESC))::INT AS city_rank
    FROM songplays WHERE user_id IS NOT NULL AND location IS NOT NULL GROUP BY location"""

PLAYS_BY_WEEKDAY_HOUR = f"""{WITH_STAR}
    SELECT (slot // 24)::INT AS weekday, (slot % 24)::INT AS hour, count(start_time) AS plays,
           count(*) FILTER (level = 'paid') AS paid_plays, count(DISTINCT user_id) AS listeners
    FROM range(168) AS week(slot)
    LEFT JOIN songplays ON slot = dayofweek(start_time) * 24 + hour(start_time)
    GROUP BY slot"""

PLAYS_BY_DEVICE = rf"""{WITH_STAR}
    SELECT date_trunc('week', start_time)::DATE AS week_start,
           coalesce(nullif(trim(regexp_extract(user_agent, '^[^(]*\(([^;)]*)[;)]', 1), ' '), ''),
                    'unknown') AS device,
           count(*) AS plays, count(DISTINCT user_id) AS listeners,
           plays / sum(plays) OVER (PARTITION BY week_start) AS share
    FROM songplays WHERE start_time IS NOT NULL GROUP BY week_start, device"""

LISTENING_CUBE = f"""{WITH_STAR}
    SELECT grouping(level, gender, decade)::INT AS rolled_up, level, gender, decade,
           count(*) AS plays, count(DISTINCT user_id) AS listeners
    FROM (SELECT p.user_id, p.level, gender, CASE WHEN year > 0 THEN year // 10 * 10 END AS decade
          FROM songplays p
          LEFT JOIN users u ON u.user_id = p.user_id
          LEFT JOIN songs s ON s.song_id = p.song_id)
    GROUP BY CUBE (level, gender, decade) HAVING plays > 0"""

ARTIST_ORIGIN_GRID = f"""{WITH_STAR}
    SELECT CASE WHEN on_earth THEN (floor(latitude / 5) * 5)::INT END AS cell_latitude,
           CASE WHEN on_earth THEN (floor(longitude / 5) * 5)::INT END AS cell_longitude,
           count(DISTINCT a.artist_id) AS artists, count(p.artist_id) AS plays,
           count(DISTINCT user_id) AS listeners
    FROM (SELECT *, abs(latitude) <= 90 AND abs(longitude) <= 180 AS on_earth FROM artists) a
    LEFT JOIN songplays p ON p.artist_id = a.artist_id
    GROUP BY ALL"""

LISTENING_PROFILES = f"""{WITH_STAR},
    favourites AS (
        SELECT user_id, artist_id AS top_artist_id, count(*) AS n
        FROM songplays WHERE artist_id IS NOT NULL GROUP BY user_id, artist_id
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n DESC, artist_id) = 1)
    SELECT user_id, count(*) AS plays, count(*) FILTER (level = 'paid') / count(*) AS paid_share,
           count(DISTINCT start_time::DATE) AS active_days, count(DISTINCT song_id) AS songs,
           count(DISTINCT artist_id) AS artists, min(start_time) AS first_play,
           max(start_time) AS last_play, top_artist_id, coalesce(n, 0) AS top_artist_plays
    FROM songplays LEFT JOIN favourites USING (user_id)
    WHERE user_id IS NOT NULL GROUP BY user_id, top_artist_id, n"""

WEEKLY_SONG_CHART = f"""{WITH_STAR},
    chart AS (
        SELECT date_trunc('week', start_time)::DATE AS week_start, song_id, count(*) AS plays,
               count(DISTINCT user_id) AS listeners,
               (row_number() OVER (PARTITION BY week_start
                                   ORDER BY plays DESC, listeners DESC, song_id))::INT AS chart_rank
        FROM songplays WHERE start_time IS NOT NULL AND song_id IS NOT NULL
        GROUP BY week_start, song_id QUALIFY chart_rank <= 100)
    SELECT c.week_start, c.song_id,
           (SELECT min(title) FROM staging_songs s WHERE s.song_id = c.song_id) AS title,
           c.plays, c.listeners, c.chart_rank, b.chart_rank AS previous_rank
    FROM chart c LEFT JOIN chart b ON b.song_id = c.song_id AND b.week_start = c.week_start - 7"""

TOP_ARTISTS_BY_CITY = f"""{WITH_STAR}
    SELECT location AS city, artist_id,
           (SELECT min(artist_name) FROM staging_songs s WHERE s.artist_id = p.artist_id) AS name,
           count(*) AS plays,
           (row_number() OVER (PARTITION BY city ORDER BY plays DESC, artist_id))::INT
               AS artist_rank,
           (plays / sum(plays) OVER (PARTITION BY city))
               / (sum(plays) OVER (PARTITION BY artist_id) / sum(plays) OVER ()) AS lift
    FROM songplays p WHERE location IS NOT NULL AND artist_id IS NOT NULL
    GROUP BY location, artist_id QUALIFY artist_rank <= 5"""

SKIP_RATES = """
    WITH plays AS (
        SELECT DISTINCT userid, sessionid, ts, song, artist, length
        FROM staging_events WHERE page = 'NextSong'),
    gaps AS (
        SELECT *, ((SELECT min(n.ts) FROM plays n
                    WHERE n.userid = p.userid AND n.sessionid = p.sessionid AND n.ts > p.ts)
                   - ts) / 1000 AS gap
        FROM plays p)
    SELECT artist, song, count(*) AS judged_plays,
           count(*) FILTER (gap < 30 AND gap < length) AS skips, skips / judged_plays AS skip_rate,
           avg(least(gap / length, 1)) AS heard_share
    FROM gaps WHERE gap IS NOT NULL AND song IS NOT NULL AND artist IS NOT NULL AND length > 0
    GROUP BY artist, song"""


def transitions_sql(item_col: str) -> str:
    """Build SQL counting transitions between a fact column's values; requires ``WITH_STAR``."""
    return f"""
    SELECT source, target, count(*) AS moves
    FROM (SELECT min({item_col}) AS source,
                 lead(source) OVER (PARTITION BY user_id, session_id ORDER BY start_time) AS target
          FROM songplays
          WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND start_time IS NOT NULL
            AND {item_col} IS NOT NULL
          GROUP BY user_id, session_id, start_time)
    WHERE source <> target GROUP BY ALL"""


NEXT_SONGS = f"""{WITH_STAR}
    SELECT source AS song_id, target AS next_song_id, moves,
           moves / sum(moves) OVER (PARTITION BY source) AS share,
           (row_number() OVER (PARTITION BY source ORDER BY moves DESC, target))::INT AS next_rank
    FROM ({transitions_sql("song_id")}) QUALIFY next_rank <= 3"""

SESSION_SUMMARIES = """
    SELECT userid AS user_id, sessionid, epoch_ms(min(ts)) AS start_time,
           epoch_ms(max(ts)) AS end_time, max(ts) - min(ts) AS duration_ms, count(*) AS events,
           count(*) FILTER (page = 'NextSong') AS plays,
           count(*) FILTER (page = 'Advert') AS adverts, count(*) FILTER (page = 'Error') AS errors,
           first(page ORDER BY ts DESC, iteminsession DESC NULLS LAST, page NULLS LAST) AS exit_page
    FROM (SELECT DISTINCT userid, sessionid, ts, iteminsession, page FROM staging_events)
    WHERE userid IS NOT NULL AND sessionid IS NOT NULL AND ts IS NOT NULL
    GROUP BY userid, sessionid"""

PEAK_CONCURRENCY = """
    WITH spans AS (
        SELECT ts AS starts, ts + floor(length)::BIGINT * 1000 AS ends
        FROM (SELECT DISTINCT userid, sessionid, ts, song, artist, length FROM staging_events
              WHERE page = 'NextSong' AND ts IS NOT NULL AND length BETWEEN 1 AND 86400)),
    changes AS (
        SELECT starts AS instant, 1 AS change FROM spans
        UNION ALL SELECT ends, -1 FROM spans
        UNION ALL
        SELECT unnest(range(ceil(starts / 3600000)::BIGINT * 3600000, ends, 3600000)), 0
        FROM spans),
    sweep AS (
        SELECT epoch_ms(instant) AS moment, count(*) FILTER (change = 1) AS started,
               sum(sum(change)) OVER (ORDER BY instant) AS running
        FROM changes GROUP BY instant)
    SELECT date_trunc('hour', moment) AS hour_start, sum(started)::BIGINT AS started,
           max(running)::BIGINT AS peak, first(moment ORDER BY running DESC, moment) AS peak_time
    FROM sweep GROUP BY hour_start HAVING peak > 0"""

SHARED_ACCOUNTS = """
    WITH sessions AS (
        SELECT userid, sessionid, min(lower(trim(location, ' '))) AS city,
               min(ts) AS starts, max(ts) AS ends
        FROM staging_events
        WHERE page = 'NextSong' AND userid IS NOT NULL AND sessionid IS NOT NULL
          AND ts IS NOT NULL AND trim(location, ' ') <> ''
        GROUP BY ALL)
    SELECT userid AS user_id, count(*) AS sessions, count(*) FILTER (clashes) AS clashing_sessions,
           count(DISTINCT city) FILTER (clashes) AS clashing_cities
    FROM (SELECT *, EXISTS (FROM sessions o
                            WHERE o.userid = s.userid AND o.city <> s.city
                              AND o.starts <= s.ends AND s.starts <= o.ends) AS clashes
          FROM sessions s)
    GROUP BY userid HAVING clashing_sessions > 0"""

_ACTIVE_DAYS = """
    SELECT DISTINCT userid, epoch_ms(ts)::DATE AS day FROM staging_events
    WHERE page = 'NextSong' AND userid IS NOT NULL AND ts IS NOT NULL"""

ROLLING_ACTIVE_USERS = f"""
    WITH active AS ({_ACTIVE_DAYS})
    SELECT activity_date, count(DISTINCT userid) FILTER (day = activity_date) AS users_1d,
           count(DISTINCT userid) FILTER (day > activity_date - 7) AS users_7d,
           count(DISTINCT userid) AS users_28d, users_1d / users_28d AS stickiness
    FROM (SELECT DISTINCT day AS activity_date FROM active)
    JOIN active ON day BETWEEN activity_date - 27 AND activity_date
    GROUP BY activity_date"""

WEEKLY_RETENTION = f"""
    WITH members AS (
        SELECT userid, date_trunc('week', epoch_ms(min(registration)::BIGINT))::DATE AS cohort_week,
               count(*) OVER (PARTITION BY cohort_week) AS cohort_users
        FROM staging_events WHERE userid IS NOT NULL AND registration IS NOT NULL GROUP BY userid)
    SELECT cohort_week, ((day - cohort_week) // 7)::INT AS week_no, cohort_users,
           count(DISTINCT userid) AS active_users, active_users / cohort_users AS retention
    FROM members JOIN ({_ACTIVE_DAYS}) USING (userid)
    WHERE day >= cohort_week GROUP BY cohort_week, week_no, cohort_users"""


def _funnel_step_sql(previous_step: str, condition: str) -> str:
    return f"""
        SELECT userid, min(ts) AS reached, (min(ts) - any_value(b.reached)) / 3600000 AS hours
        FROM staging_events JOIN {previous_step} b USING (userid)
        WHERE ts > b.reached AND {condition} GROUP BY userid"""


UPGRADE_FUNNEL = f"""
    WITH free_play AS (
        SELECT userid, min(ts) AS reached FROM staging_events
        WHERE page = 'NextSong' AND level = 'free' AND userid IS NOT NULL AND ts IS NOT NULL
        GROUP BY userid),
    upgrade_page AS ({_funnel_step_sql("free_play", "page = 'Upgrade'")}),
    upgrade_submit AS ({_funnel_step_sql("upgrade_page", "page = 'SubmitUpgrade'")}),
    paid_play AS ({_funnel_step_sql("upgrade_submit", "page = 'NextSong' AND level = 'paid'")})
    SELECT step_no, step_name, users,
           users / nullif(lag(users) OVER (ORDER BY step_no), 0) AS conversion, mean_hours
    FROM (SELECT 1 AS step_no, 'free_play' AS step_name, count(*) AS users,
                 NULL::DOUBLE AS mean_hours FROM free_play
          UNION ALL SELECT 2, 'upgrade_page', count(*), avg(hours) FROM upgrade_page
          UNION ALL SELECT 3, 'upgrade_submit', count(*), avg(hours) FROM upgrade_submit
          UNION ALL SELECT 4, 'paid_play', count(*), avg(hours) FROM paid_play)"""

LISTENING_STREAKS = f"""
    WITH active AS ({_ACTIVE_DAYS}),
    firsts AS (FROM active a ANTI JOIN active b ON b.userid = a.userid AND b.day = a.day - 1),
    lasts AS (FROM active a ANTI JOIN active b ON b.userid = a.userid AND b.day = a.day + 1),
    runs AS (
        SELECT userid, f.day AS starts, min(l.day) - f.day + 1 AS days,
               lead(f.day) OVER (PARTITION BY userid ORDER BY f.day) - min(l.day) - 1 AS absence
        FROM firsts f JOIN lasts l USING (userid) WHERE l.day >= f.day GROUP BY userid, f.day)
    SELECT userid AS user_id, sum(days)::INT AS active_days, count(*)::INT AS streaks,
           max(days)::INT AS longest_days,
           first(starts ORDER BY days DESC, starts) AS longest_start,
           coalesce(max(absence), 0)::INT AS longest_break_days
    FROM runs GROUP BY userid"""

HEAVY_HITTER_TRACKS = """
    SELECT artist, song, count(*) AS estimated_plays,
           (sum(count(*)) OVER ())::BIGINT AS total_plays
    FROM staging_events WHERE page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL
    GROUP BY artist, song QUALIFY estimated_plays * 500 >= total_plays"""

# The exact values that the sketches estimate.
EXACT_AUDIENCES = f"""{WITH_STAR}
    SELECT artist_id, period, period_start, count(*) AS plays, count(DISTINCT user_id) AS listeners
    FROM (SELECT *, unnest(['week', 'month', 'all']) AS period,
                 unnest([date_trunc('week', start_time), date_trunc('month', start_time), NULL])
                     ::DATE AS period_start
          FROM songplays)
    WHERE start_time IS NOT NULL AND user_id IS NOT NULL AND artist_id IS NOT NULL
    GROUP BY ALL"""

SESSION_LENGTHS = """
    SELECT date_trunc('week', epoch_ms(min(ts)))::DATE AS week_start, max(ts) - min(ts) AS length
    FROM staging_events WHERE userid IS NOT NULL AND sessionid IS NOT NULL AND ts IS NOT NULL
    GROUP BY userid, sessionid"""

PAID_BASE = """
    WITH plays AS (
        SELECT userid, ts, level, epoch_ms(ts)::DATE AS day FROM staging_events
        WHERE page = 'NextSong' AND userid IS NOT NULL AND level IS NOT NULL
          AND ts BETWEEN -62135596800000 AND 253402300799999),
    states AS (
        SELECT play_date, first(level ORDER BY ts DESC, level) = 'paid' AS pays,
               first(level ORDER BY ts DESC, level) FILTER (day < play_date) = 'paid' AS paid
        FROM (SELECT DISTINCT day AS play_date FROM plays) JOIN plays ON day <= play_date
        GROUP BY play_date, userid)
    SELECT play_date, count(*) FILTER (paid) AS opening,
           count(*) FILTER (pays AND paid IS NULL) AS new_paid,
           count(*) FILTER (pays AND NOT paid) AS upgraded,
           count(*) FILTER (paid AND NOT pays) AS downgraded, count(*) FILTER (pays) AS closing
    FROM states GROUP BY play_date"""
