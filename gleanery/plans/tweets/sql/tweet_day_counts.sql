SELECT epoch_ms(created_ms)::DATE AS tweet_day, count(*) AS n
FROM {{archive_versions}}
GROUP BY ALL
HAVING n >= 2
