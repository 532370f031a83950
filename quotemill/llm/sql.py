"""What some of the corpus queries return, stated in DuckDB SQL by the plainest means. Tests compare the two."""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT 'document' AS kind, doc_id AS id, text FROM documents
          UNION ALL SELECT 'item', item_id, text FROM benchmark)),
items AS (SELECT id, words, least(len(words), 10) AS size FROM texts WHERE kind = 'item' AND len(words) > 0),
windows AS (
    SELECT id::VARCHAR AS item_id, size,
           unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS passage
    FROM items),
passages AS (
    SELECT id, size, unnest(range(1, len(words) - size + 2)) AS place,
           unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS passage
    FROM texts, (SELECT DISTINCT size FROM items) WHERE kind = 'document'),
hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id))) AS item_ids
    FROM (SELECT id, item_id, unnest(range(place, place + size)) AS word
          FROM passages JOIN windows USING (size, passage))
    GROUP BY id)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE kind = 'document'
"""

EMBEDDING_DUPLICATES = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0),
links AS MATERIALIZED (
    SELECT one.vec_id, other.vec_id AS partner
    FROM usable one JOIN usable other ON one.vec_id <> other.vec_id
    WHERE CASE WHEN len(one.vector) = len(other.vector)
               THEN list_cosine_similarity(one.vector, other.vector) >= 0.95 END),
reach(vec_id, reached) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION SELECT reach.vec_id, partner FROM reach JOIN links ON links.vec_id = reached)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reach.vec_id) AS n_links,
       min(reached) AS component_id, vec_id = min(reached) AS kept
FROM reach
GROUP BY vec_id
"""

LINE_DUPLICATES = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, unnest(range(len(parts))) AS place
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines),
judged AS (
    SELECT *, length(line_key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY line_key) AS is_dropped FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (is_dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT is_dropped), '')) AS kept_sha256
FROM judged
GROUP BY doc_id
"""
