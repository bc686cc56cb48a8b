-- The archive's distinct tweet versions.
SELECT
    tweet_id, created_ms, author.screen_name, text, source, lang, reply_to, hashtags, mentions, media,
    count(*) AS n_copies,
    min(file_day) AS first_file_day
FROM tweets
GROUP BY ALL
