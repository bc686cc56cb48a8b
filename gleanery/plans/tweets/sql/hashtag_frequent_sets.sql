WITH tags AS (SELECT DISTINCT tweet_id, tag FROM {{hashtag_uses}}),
total AS (SELECT count(DISTINCT tweet_id) AS n, greatest(3, n / 2000) AS needed FROM tags),
twos AS (
    SELECT a.tweet_id, [a.tag, b.tag] AS members FROM tags a JOIN tags b ON a.tweet_id = b.tweet_id AND a.tag < b.tag
    QUALIFY count(*) OVER (PARTITION BY a.tag, b.tag) >= (SELECT needed FROM total)
),
threes AS (
    SELECT tweet_id, twos.members || [tag] AS members FROM twos JOIN tags USING (tweet_id) WHERE tag > twos.members[2]
    QUALIFY count(*) OVER (PARTITION BY twos.members, tag) >= (SELECT needed FROM total)
),
fours AS (
    SELECT tweet_id, threes.members || [tag] AS members FROM threes JOIN tags USING (tweet_id) WHERE tag > threes.members[3]
    QUALIFY count(*) OVER (PARTITION BY threes.members, tag) >= (SELECT needed FROM total)
)
SELECT members[1] AS tag_1, members[2] AS tag_2, members[3] AS tag_3, members[4] AS tag_4,
    count(*) AS n_tweets, count(*) / (SELECT n FROM total) AS support
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours)
GROUP BY members
