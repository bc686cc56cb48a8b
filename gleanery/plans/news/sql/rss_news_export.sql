WITH reported AS (
    SELECT DISTINCT
        file_day,
        line,
        stated_day,
        CASE WHEN COLUMNS('^(language|source|category|title|link|description)$') IS NULL THEN ''
            ELSE nullif(COLUMNS('^(language|source|category|title|link|description)$'), '') END AS "\1"
    FROM {{news_items}}
    WHERE well_formed
)
SELECT
    file_day,
    language,
    source,
    category,
    CASE WHEN stated_day = '' THEN file_day ELSE try_strptime(stated_day, '%d %b %Y')::DATE END AS pub_date,
    regexp_replace(title, '[\t\n''"]', ' ', 'g') AS title,
    link,
    regexp_replace(regexp_replace(description, '<.*?>', '', 'g'), '[\t\n''"]', ' ', 'g') AS description
FROM reported
