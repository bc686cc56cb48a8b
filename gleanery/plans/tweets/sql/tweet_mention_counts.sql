SELECT screen_name, count(*) AS n
FROM (SELECT unnest(mentions).screen_name AS screen_name FROM {{archive_versions}})
WHERE length(screen_name) >= 3
GROUP BY ALL
HAVING n >= 2
