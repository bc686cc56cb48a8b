WITH captures AS (
    SELECT tweet_id, text, file_day, false AS is_new FROM tweets
    UNION ALL SELECT tweet_id, text, file_day, true FROM {{captured_tweets}}
),
winners AS (
    SELECT *, min(file_day) OVER (PARTITION BY tweet_id) AS first_file_day FROM captures
    QUALIFY 1 = row_number() OVER (PARTITION BY tweet_id ORDER BY file_day DESC, is_new DESC, text DESC)
),
stored_winners AS (
    SELECT tweet_id, text FROM tweets
    QUALIFY 1 = row_number() OVER (PARTITION BY tweet_id ORDER BY file_day DESC, text DESC)
)
SELECT w.tweet_id, w.text, first_file_day, file_day AS last_file_day,
    CASE WHEN s.tweet_id IS NULL THEN 'inserted' WHEN s.text IS DISTINCT FROM w.text THEN 'updated' ELSE 'kept' END AS action
FROM winners w LEFT JOIN stored_winners s ON w.tweet_id = s.tweet_id
