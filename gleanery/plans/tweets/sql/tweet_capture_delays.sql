WITH delays AS (
    SELECT search_name, min(file_day - epoch_ms(created_ms)::DATE)::INTEGER AS days_late
    FROM tweets
    GROUP BY search_name, tweet_id
)
SELECT search_name, days_late, count(*) AS n_tweets, share_caught
FROM (SELECT *, cume_dist() OVER (PARTITION BY search_name ORDER BY days_late) AS share_caught FROM delays)
GROUP BY ALL
