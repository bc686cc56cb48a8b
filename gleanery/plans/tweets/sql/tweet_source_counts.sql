SELECT regexp_replace(source, '<a href=.+>(.+)</a>', '\1', 'g') AS client, count(*) AS n
FROM {{archive_versions}}
WHERE length(client) >= 3
GROUP BY ALL
HAVING n >= 2
