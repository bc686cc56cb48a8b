SELECT lang, count(*) AS n FROM {{archive_versions}} WHERE lang <> '' GROUP BY ALL HAVING n >= 2
