"""Brute-force DuckDB reference SQL for the corpus queries whose results are fully specified."""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scores AS (
    SELECT asked.vec_id AS query_id, offered.vec_id,
           list_dot_product(asked.vector, offered.vector)::BIGINT AS score
    FROM vectors asked JOIN vectors offered ON asked.vec_id <> offered.vec_id
    WHERE asked.vec_id % 20 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 20
"""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS MATERIALIZED (
    SELECT doc_id, list_distinct(list_transform(
        range(1, greatest(len(words) - 4, least(len(words), 1)) + 1),
        lambda place: array_to_string(words[place:place + 4], ' '))) AS shingles
    FROM worded
), members AS MATERIALIZED (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT one.doc_id AS source, other.doc_id AS target
    FROM members one JOIN members other USING (shingle)
    WHERE one.doc_id <> other.doc_id
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))
), reachable (doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT doc_id, target FROM reachable JOIN links ON source = other_id
)
SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(other_id) AS component_id,
       doc_id = min(other_id) AS kept
FROM sets JOIN reachable USING (doc_id)
GROUP BY doc_id
"""
