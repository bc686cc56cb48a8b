SELECT screen_name, tag, count(*) AS n
FROM (
    SELECT screen_name, lower(unnest(hashtags).text) AS tag
    FROM (SELECT DISTINCT tweet_id, author.screen_name, hashtags FROM {{captured_tweets}})
)
WHERE tag IS NOT NULL
GROUP BY ALL
HAVING n >= 3
