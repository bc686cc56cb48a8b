WITH links AS (
    SELECT from_id, to_id, count(DISTINCT tweet_id) AS n_tweets, min(tweet_day) AS first_day, max(tweet_day) AS last_day
    FROM (
        SELECT author.id AS from_id, unnest(mentions).id AS to_id, tweet_id, epoch_ms(created_ms)::DATE AS tweet_day
        FROM tweets
    )
    WHERE from_id <> to_id
    GROUP BY ALL
)
SELECT *, EXISTS (FROM links back WHERE back.from_id = links.to_id AND back.to_id = links.from_id) AS mutual
FROM links
