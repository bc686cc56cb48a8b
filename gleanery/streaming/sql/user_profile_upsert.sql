WITH captures AS (
    SELECT author.id AS user_id, tweet_id, file_day, author.screen_name, author.location, author.followers, true AS is_stored
    FROM tweets
    UNION ALL
    SELECT author.id, tweet_id, file_day, author.screen_name, author.location, author.followers, false
    FROM {{captured_tweets}}
)
SELECT user_id, tweet_id, screen_name, location, followers,
    CASE WHEN is_stored THEN 'kept' WHEN bool_or(is_stored) OVER (PARTITION BY user_id) THEN 'updated' ELSE 'inserted' END AS action
FROM captures
WHERE user_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY user_id
    ORDER BY tweet_id DESC, file_day DESC, screen_name DESC, location DESC, followers DESC, is_stored DESC
)
