WITH lists AS (SELECT min(line_id) AS list_id, hashtags FROM {{captured_tweets}} GROUP BY tweet_id, hashtags),
uses AS (SELECT list_id, generate_subscripts(hashtags, 1) AS place, lower(unnest(hashtags).text) AS tag FROM lists)
SELECT least(a.tag, b.tag) AS tag_a, greatest(a.tag, b.tag) AS tag_b, count(*) AS n
FROM uses a JOIN uses b ON a.list_id = b.list_id AND a.place < b.place
WHERE a.tag IS NOT NULL AND b.tag IS NOT NULL
GROUP BY ALL
HAVING n >= 3
