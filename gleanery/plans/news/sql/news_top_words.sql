WITH words AS (
    SELECT line, coalesce(language, '') AS language, coalesce(category, '') AS category, unnest(list_concat(
        regexp_extract_all(lower(title), '\pL+'),
        regexp_extract_all(lower(regexp_replace(description, '<.*?>', '', 'g')), '\pL+')
    )) AS word
    FROM {{news_items}}
    WHERE well_formed
),
counts AS (SELECT language, category, word, count(DISTINCT line) AS n_items FROM words WHERE length(word) >= 3 GROUP BY ALL)
SELECT language, category,
    (row_number() OVER (PARTITION BY language, category ORDER BY n_items DESC, word))::INTEGER AS rank_no, word, n_items
FROM counts
QUALIFY rank_no <= 20
