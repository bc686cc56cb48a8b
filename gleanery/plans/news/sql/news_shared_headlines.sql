SELECT
    trim(regexp_replace(lower(title), '[\t-\r\x85\pZ''"]+', ' ', 'g'), ' ') AS headline,
    count(DISTINCT source) AS n_sources,
    min(file_day) AS first_day,
    max(file_day) AS last_day,
    first(source ORDER BY file_day, source) AS first_source
FROM {{news_items}}
WHERE well_formed AND headline <> '' AND source <> ''
GROUP BY headline
HAVING n_sources >= 2
