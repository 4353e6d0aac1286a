"""DuckDB SQL reference implementations of the predefined corpus jobs, written for clarity rather than performance."""

PASSAGES_REMOVED_SQL = r"""
WITH words AS (
    SELECT doc_id, unnest(listed) AS word, generate_subscripts(listed, 1) AS position, len(listed) AS n_words
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS listed FROM documents)),
windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)),
judged AS (
    SELECT doc_id, word, position,
           position + 49 <= n_words AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS is_late
    FROM windows),
marked AS (
    SELECT *, bool_or(is_late) OVER (PARTITION BY doc_id ORDER BY position ROWS 49 PRECEDING) AS is_removed FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY position) FILTER (NOT is_removed), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""
