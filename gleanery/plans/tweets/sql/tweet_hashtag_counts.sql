SELECT tag, count(*) AS n
FROM (SELECT lower(unnest(hashtags).text) AS tag FROM {{archive_versions}})
WHERE length(tag) >= 3
GROUP BY ALL
HAVING n >= 2
