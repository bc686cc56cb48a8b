SELECT screen_name, count(*) AS n FROM {{archive_versions}} WHERE length(screen_name) >= 3 GROUP BY ALL HAVING n >= 2
