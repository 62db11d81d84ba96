"""Reference implementations of the corpus queries in DuckDB SQL, used by the tests to compute expected results."""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, [CAST(floor(256 * CAST(x AS DOUBLE)) AS BIGINT) FOR x IN embedding] AS parts
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scores AS (
    SELECT asking.vec_id AS query_id, asked.vec_id,
           CAST(coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(asking.parts, asked.parts)]), 0) AS BIGINT)
               AS score
    FROM vectors asking JOIN vectors asked ON asking.vec_id <> asked.vec_id
    WHERE asking.vec_id % 50 = 0)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 5
"""

SIMILARITY_GROUPS_SQL = f"""
WITH RECURSIVE
lowered AS (
    SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents),
split AS MATERIALIZED (SELECT doc_id, {_WORDS_SQL} AS words FROM lowered),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 4], ' ') FOR i IN generate_series(1, greatest(len(words) - 4, 1))])
               AS shingle
    FROM split WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL),
links AS MATERIALIZED (
    SELECT shared.doc_id, other FROM shared JOIN sizes a USING (doc_id) JOIN sizes b ON other = b.doc_id
    WHERE 100 * common >= 75 * (a.size + b.size - common)),
reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT other, origin FROM reached JOIN links USING (doc_id) WHERE origin < other)
SELECT doc_id, size AS n_shingles, (SELECT min(origin) FROM reached WHERE doc_id = sizes.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE doc_id = sizes.doc_id) AS n_links
FROM sizes
"""
