WITH words AS (
    SELECT doc_id, unnest(parts) AS word, generate_subscripts(parts, 1) AS word_no
    FROM (SELECT doc_id, regexp_extract_all(text, '[^ \t-\r]+') AS parts FROM documents)
), windows AS (
    SELECT *, CASE count(*) OVER ahead WHEN 13 THEN string_agg(word, ' ') OVER ahead END AS run
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY word_no ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), copies AS (
    SELECT *, run IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY run) AS is_copy FROM windows
), judged AS (
    SELECT *, bool_or(is_copy) OVER (PARTITION BY doc_id ORDER BY word_no ROWS 12 PRECEDING) AS removed FROM copies
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY word_no) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
