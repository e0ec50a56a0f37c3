"""Brute-force DuckDB reference queries for validating the output of selected corpus jobs."""


def _split_words_sql(table: str, key: str, pattern: str) -> str:
    return f"""
    SELECT {key}, regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                               'abcdefghijklmnopqrstuvwxyz'), '{pattern}') AS words
    FROM {table}"""


_ALPHANUMERIC_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WHITESPACE_DELIMITED_WORD = r"[^\x20\x09-\x0D]+"

# Requires ``nodes`` (id) and ``links`` (source, target), with each edge listed in both directions.
_CONNECTED_COMPONENTS_CTE = """
reached(id, other) AS (
    SELECT id, id FROM nodes
    UNION SELECT target, other FROM reached JOIN links ON source = id WHERE other < target),
components AS (SELECT id, min(other) AS component_id FROM reached GROUP BY id)"""

BENCHMARK_OVERLAP = f"""
WITH texts AS ({_split_words_sql("documents", "doc_id", _ALPHANUMERIC_WORD)}),
items AS ({_split_words_sql("benchmark", "item_id", _ALPHANUMERIC_WORD)}),
windows AS (
    SELECT item_id::VARCHAR AS item, size,
           unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM (SELECT *, least(len(words), 13) AS size FROM items) WHERE size > 0),
runs AS (
    SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS place,
           unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM texts, (SELECT DISTINCT size FROM windows)),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM (SELECT doc_id, item, unnest(range(place, place + size)) AS word
          FROM runs JOIN windows USING (phrase))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)"""

DOCUMENT_DUPLICATES = f"""
WITH RECURSIVE nodes AS (
    SELECT doc_id AS id,
           CASE WHEN len(words) < 2 THEN words
                ELSE list_distinct([words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))])
           END AS shingles
    FROM ({_split_words_sql("documents", "doc_id", _WHITESPACE_DELIMITED_WORD)})),
members AS (SELECT id, len(shingles) AS size, unnest(shingles) AS shingle FROM nodes),
links AS MATERIALIZED (
    SELECT a.id AS source, b.id AS target FROM members a JOIN members b USING (shingle)
    GROUP BY a.id, b.id, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
{_CONNECTED_COMPONENTS_CTE}
SELECT id AS doc_id, len(shingles) AS n_shingles, component_id, id = component_id AS kept
FROM nodes JOIN components USING (id)"""

EMBEDDING_DUPLICATES = f"""
WITH RECURSIVE nodes AS (SELECT vec_id AS id, label, embedding::DOUBLE[] AS vector FROM embeddings),
usable AS MATERIALIZED (
    FROM nodes WHERE len([x FOR x IN vector IF isfinite(x)]) = len(vector)
                 AND len([x FOR x IN vector IF x <> 0]) > 0),
links AS MATERIALIZED (
    SELECT a.id AS source, b.id AS target
    FROM usable a JOIN usable b ON a.label = b.label AND len(a.vector) = len(b.vector)
    WHERE a.id <> b.id AND list_cosine_similarity(a.vector, b.vector) >= 0.93),
{_CONNECTED_COMPONENTS_CTE}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE source = id) AS n_links, component_id,
       id = component_id AS kept
FROM components"""
