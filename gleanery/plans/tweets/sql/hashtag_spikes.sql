WITH counts AS (SELECT tag, tweet_day, count(DISTINCT tweet_id) AS n_tweets FROM {{hashtag_uses}} GROUP BY ALL)
SELECT c.tag, c.tweet_day, c.n_tweets, coalesce(sum(earlier.n_tweets), 0)::BIGINT AS n_week_before
FROM counts c LEFT JOIN counts earlier ON c.tag = earlier.tag AND c.tweet_day - earlier.tweet_day BETWEEN 1 AND 7
WHERE c.n_tweets >= 3 AND c.tweet_day - (SELECT epoch_ms(min(created_ms))::DATE FROM tweets) >= 7
GROUP BY c.tag, c.tweet_day, c.n_tweets
HAVING 7 * c.n_tweets > 3 * n_week_before
