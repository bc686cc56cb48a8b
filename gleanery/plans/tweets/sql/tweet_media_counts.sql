SELECT url, count(*) AS n
FROM (SELECT unnest(media).url AS url FROM {{archive_versions}})
WHERE length(url) >= 3
GROUP BY ALL
HAVING n >= 2
