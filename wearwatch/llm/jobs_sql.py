"""DuckDB equivalents of the corpus jobs that can be expressed in SQL."""

NEAREST_EMBEDDINGS_SQL = """
    WITH vectors AS (
        SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
        FROM embeddings
        WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)),
    scored AS (
        SELECT query.vec_id AS query_id, other.vec_id, list_dot_product(query.vector, other.vector)::BIGINT AS score
        FROM vectors AS query JOIN vectors AS other ON query.vec_id != other.vec_id
        WHERE query.vec_id % 50 = 0)
    SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
    FROM scored
    QUALIFY rank <= 5"""

# Texts are hex-encoded (two digits per byte), and `place` is the 1-based byte offset.
SUBSTRING_DEDUP_SQL = """
    WITH texts AS (SELECT doc_id, regexp_extract_all(hex(encode(coalesce(text, ''))), '..') AS bytes FROM documents),
    places AS (SELECT doc_id, unnest(bytes) AS byte, generate_subscripts(bytes, 1) AS place FROM texts),
    windows AS (
        SELECT *, string_agg(byte, '') OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 99 FOLLOWING) AS content
        FROM places),
    repeats AS (
        SELECT doc_id, place, byte,
            len(content) = 200 AND row_number() OVER (PARTITION BY content ORDER BY doc_id, place) > 1 AS is_repeat
        FROM windows),
    covered AS (
        SELECT *, bool_or(is_repeat) OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN 99 PRECEDING AND CURRENT ROW) AS removed
        FROM repeats),
    runs AS (
        SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens_span
        FROM covered)
    SELECT
        doc_id,
        count(byte) AS n_bytes,
        count(*) FILTER (removed) AS n_removed,
        count(*) FILTER (opens_span) AS n_spans,
        sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
    FROM (SELECT doc_id FROM documents) LEFT JOIN runs USING (doc_id)
    GROUP BY doc_id"""
