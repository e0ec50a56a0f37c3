"""DuckDB reference queries for validating maintenance job results on a second engine."""

from playmart.plans.sql import SONGPLAYS, USERS
from playmart.sources.sql import PARSED_LOG

ERASED_ROWS = f"""
    WITH dormant AS (
        SELECT userid FROM staging_events WHERE userid IS NOT NULL
        EXCEPT SELECT userid FROM staging_events WHERE ts >= epoch_ms(TIMESTAMP '2024-12-16')),
    stored AS (
        SELECT 'staging_events' AS table_name, userid, NULL AS start_time FROM staging_events
        UNION ALL SELECT 'songplays', user_id, start_time FROM ({SONGPLAYS})
        UNION ALL SELECT 'users', user_id, NULL FROM ({USERS})),
    judged AS (SELECT *, coalesce(userid IN (FROM dormant), false) AS erased FROM stored),
    counted AS (
        SELECT table_name, userid, erased FROM judged
        UNION ALL SELECT 'time', NULL, bool_and(erased)
        FROM judged WHERE table_name = 'songplays' GROUP BY start_time)
    SELECT table_name, count(erased) AS rows_before, count(*) FILTER (erased) AS rows_erased,
           count(*) FILTER (NOT erased) AS rows_after,
           CASE WHEN table_name <> 'time' THEN count(DISTINCT userid) FILTER (NOT erased) END
               AS users_after
    FROM (VALUES ('staging_events'), ('songplays'), ('users'), ('time')) AS names (table_name)
    LEFT JOIN counted USING (table_name) GROUP BY table_name"""

# File counts are omitted because they depend on how Spark partitions the work.
DELIVERED_DAYS = f"""
    SELECT CASE WHEN ts >= epoch_ms(TIMESTAMP '0001-01-01')
                 AND ts < epoch_ms(TIMESTAMP '10000-01-01')
                THEN epoch_ms(ts)::DATE END AS event_date,
           count(*) AS row_count, count(DISTINCT userid) AS users,
           count(DISTINCT arrived_at::DATE) AS deliveries
    FROM ({PARSED_LOG}) WHERE is_object AND column_name IS NULL GROUP BY ALL"""
