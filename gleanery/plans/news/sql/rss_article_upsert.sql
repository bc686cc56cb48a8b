SELECT
    link,
    first(title ORDER BY file_day DESC, title DESC, source DESC) AS title,
    first(source ORDER BY file_day DESC, title DESC, source DESC) AS source,
    min(file_day) AS first_day,
    max(file_day) AS last_day,
    count(DISTINCT file_day) AS n_days,
    count(DISTINCT title) AS n_titles
FROM (
    SELECT link, file_day, nullif(title, '') AS title, nullif(source, '') AS source
    FROM {{news_items}}
    WHERE well_formed AND link <> ''
)
GROUP BY link
