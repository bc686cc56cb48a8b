-- Two different tags that at least three tweets have, in both directions.
WITH tags AS (SELECT DISTINCT tweet_id, tag FROM {{hashtag_uses}})
SELECT a.tag, b.tag AS other_tag, count(*) AS n_both
FROM tags a JOIN tags b ON a.tweet_id = b.tweet_id AND a.tag <> b.tag
GROUP BY ALL
HAVING count(*) >= 3
