-- One row per hashtag written in a row of the archive.
SELECT tweet_id, author.id AS user_id, created_ms, epoch_ms(created_ms)::DATE AS tweet_day, search_name, file_day,
    lower(hashtag.text) AS tag
FROM (SELECT *, unnest(hashtags) AS hashtag FROM tweets)
WHERE hashtag.text IS NOT NULL
