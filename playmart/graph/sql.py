"""Brute-force DuckDB reference queries for the graph jobs, for use on small datasets."""

from playmart.analytics.sql import transitions_sql
from playmart.plans.sql import WITH_STAR

RELATED_ARTISTS = f"""{WITH_STAR},
    heard AS (
        SELECT user_id, session_id, artist_id, count(*) OVER (PARTITION BY artist_id) AS sessions
        FROM songplays
        WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND artist_id IS NOT NULL
        GROUP BY user_id, session_id, artist_id)
    SELECT a.artist_id, b.artist_id AS related_artist_id, count(*) AS shared_sessions,
           shared_sessions / (a.sessions + b.sessions - shared_sessions) AS jaccard,
           (row_number() OVER (PARTITION BY a.artist_id
                               ORDER BY shared_sessions DESC, jaccard DESC, b.artist_id))::INT
               AS related_rank
    FROM heard a JOIN heard b USING (user_id, session_id)
    WHERE a.artist_id <> b.artist_id
    GROUP BY a.artist_id, b.artist_id, a.sessions, b.sessions
    HAVING shared_sessions >= 2 QUALIFY related_rank <= 10"""

SIMILAR_AUDIENCES = f"""{WITH_STAR},
    heard AS (
        SELECT user_id, artist_id, count(*) OVER (PARTITION BY artist_id) AS size
        FROM songplays WHERE user_id IS NOT NULL AND artist_id IS NOT NULL
        GROUP BY user_id, artist_id QUALIFY size >= 10)
    SELECT a.artist_id, b.artist_id AS other_artist_id, count(*) AS shared_listeners,
           shared_listeners / (a.size + b.size - shared_listeners) AS jaccard
    FROM heard a JOIN heard b USING (user_id)
    WHERE a.artist_id < b.artist_id
    GROUP BY a.artist_id, b.artist_id, a.size, b.size HAVING jaccard >= 0.3"""

IDENTITY_CLUSTERS = """
    WITH RECURSIVE names AS (
        SELECT DISTINCT artist_id, nullif(lower(trim(artist_name, ' ')), '') AS name
        FROM staging_songs WHERE artist_id IS NOT NULL),
    reached(artist_id, other) AS (
        SELECT artist_id, artist_id FROM names
        UNION
        SELECT r.artist_id, b.artist_id
        FROM reached r JOIN names a ON a.artist_id = r.other JOIN names b ON b.name = a.name)
    SELECT artist_id, min(other) AS cluster_id, count(*) AS cluster_size
    FROM reached GROUP BY artist_id"""

_ITERATIONS = ",".join(f"""
    scores{step + 1} AS MATERIALIZED (
        SELECT artist_id, moves_in,
               0.15 / count(*) OVER () + 0.85 * (
                   coalesce(received, 0)
                   + (SELECT coalesce(sum(score), 0)
                      FROM scores{step} ANTI JOIN edges ON source = artist_id) / count(*) OVER ()
               ) AS score
        FROM scores{step}
        LEFT JOIN (SELECT target, sum(score * share) AS received
                   FROM edges JOIN scores{step} ON artist_id = source
                   GROUP BY target) ON target = artist_id)""" for step in range(20))

FLOW_RANK = f"""{WITH_STAR},
    edges AS MATERIALIZED (
        SELECT *, moves / sum(moves) OVER (PARTITION BY source) AS share
        FROM ({transitions_sql("artist_id")})),
    scores0 AS MATERIALIZED (
        SELECT artist_id, sum(moves)::BIGINT AS moves_in, 1 / count(*) OVER () AS score
        FROM (SELECT target AS artist_id, moves FROM edges UNION ALL SELECT source, 0 FROM edges)
        GROUP BY artist_id),{_ITERATIONS}
    FROM scores20"""
