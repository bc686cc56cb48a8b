SELECT reply_to, count(*) AS n FROM {{archive_versions}} WHERE length(reply_to) >= 3 GROUP BY ALL HAVING n >= 2
