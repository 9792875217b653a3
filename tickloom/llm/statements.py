"""DuckDB SQL reference implementations of some of the :mod:`.queries`.

They are written for clarity rather than speed and share no code with the operators, so they serve
both as documentation and as an independent check.
"""

_LOWERED_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all({_LOWERED_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[i:i + 2], ' ') FOR i IN range(1, greatest(len(words) - 1, 2))]
    ) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS size FROM worded LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), pairs AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other FROM pairs JOIN sizes a ON one = a.doc_id JOIN sizes b ON other = b.doc_id
    WHERE 100 * shared >= 85 * (a.size + b.size - shared)
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM sizes
    UNION SELECT doc_id, other FROM reachable JOIN links ON reached = one
)
SELECT doc_id, size AS n_shingles, min(reached) AS component_id, doc_id = component_id AS kept
FROM sizes JOIN reachable USING (doc_id) GROUP BY doc_id, size
"""

BENCHMARK_CONTAMINATION = rf"""
WITH worded AS (
    SELECT doc_id, regexp_extract_all({_LOWERED_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), items AS (
    SELECT item_id, regexp_extract_all({_LOWERED_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words,
        least(len(words), 10) AS size
    FROM benchmark
), item_windows AS (
    SELECT item_id, unnest(
        [array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]
    ) AS passage
    FROM items WHERE size > 0
), document_windows AS (
    SELECT doc_id, size, unnest(range(1, len(words) - size + 2)) AS start, unnest(
        [array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]
    ) AS passage
    FROM worded JOIN (SELECT DISTINCT size FROM items) ON size BETWEEN 1 AND len(words)
), hits AS (
    SELECT doc_id, item_id::varchar AS item, unnest(range(start, start + size)) AS word
    FROM document_windows JOIN item_windows USING (passage)
)
SELECT doc_id, len(words) AS n_words, count(DISTINCT word) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM worded LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words
"""

SIMILAR_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::double) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::bigint AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id WHERE q.vec_id % 20 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::int AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 20
"""

REPEATED_PASSAGES = r"""
WITH worded AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), passages AS (
    SELECT doc_id, unnest(range(1, len(words) - 33)) AS start, unnest(
        [array_to_string(words[i:i + 34], ' ') FOR i IN range(1, len(words) - 33)]
    ) AS passage
    FROM worded
), repeated AS (
    SELECT doc_id, start FROM passages QUALIFY count(*) OVER (PARTITION BY passage) > 1
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(start, start + 35)) AS place FROM repeated
), kept AS (
    SELECT * FROM (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
    ) ANTI JOIN removed USING (doc_id, place)
), sizes AS (
    SELECT doc_id, len(words) AS n_words FROM worded
)
SELECT doc_id, n_words, n_words - count(word) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place), '')) AS kept_sha256
FROM sizes LEFT JOIN kept USING (doc_id) GROUP BY doc_id, n_words
"""
