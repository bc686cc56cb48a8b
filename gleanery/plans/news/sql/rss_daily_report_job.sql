SELECT file_day, facet, value, count(*) AS n
FROM (
    SELECT
        file_day,
        unnest(['language', 'source', 'category', 'pubDate']) AS facet,
        unnest([language, source, category, pub_date::VARCHAR]) AS value
    FROM {{rss_news_export}}
)
GROUP BY ALL
