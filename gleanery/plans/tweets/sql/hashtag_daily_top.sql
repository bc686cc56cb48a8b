WITH counts AS (SELECT tweet_day, tag, count(DISTINCT tweet_id) AS n_tweets FROM {{hashtag_uses}} GROUP BY ALL),
days AS (SELECT epoch_ms(created_ms)::DATE AS tweet_day, count(DISTINCT tweet_id) AS total FROM tweets GROUP BY ALL)
SELECT tweet_day, (row_number() OVER (PARTITION BY tweet_day ORDER BY n_tweets DESC, tag))::INTEGER AS rank_no,
    tag, n_tweets, n_tweets / total AS share
FROM counts JOIN days USING (tweet_day)
QUALIFY rank_no <= 10
