WITH uses AS (
    SELECT DISTINCT tweet_id, to_json(hashtags) AS written, generate_subscripts(hashtags, 1) AS place,
        lower(unnest(hashtags).text) AS tag
    FROM tweets
)
SELECT least(a.tag, b.tag) AS tag_a, greatest(a.tag, b.tag) AS tag_b, count(*) AS n
FROM uses a JOIN uses b USING (tweet_id, written)
WHERE a.place < b.place AND a.tag IS NOT NULL AND b.tag IS NOT NULL
GROUP BY ALL
HAVING n >= 3
