SELECT date_trunc('hour', epoch_ms(created_ms)) AS hour_start, tag, count(DISTINCT tweet_id) AS n_tweets
FROM {{hashtag_uses}}
WHERE file_day - tweet_day <= 2
GROUP BY ALL
