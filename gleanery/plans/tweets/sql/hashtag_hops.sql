WITH RECURSIVE links AS {{hashtag_links}},
reached(tag, hops, via_tag) USING KEY (tag) AS (
    (SELECT tag, 0, NULL::VARCHAR FROM {{hashtag_uses}} GROUP BY tag ORDER BY count(DISTINCT tweet_id) DESC, tag LIMIT 1)
    UNION ALL
    SELECT other_tag, min(hops) + 1, min(tag)
    FROM reached JOIN links USING (tag)
    WHERE other_tag NOT IN (SELECT tag FROM recurring.reached)
    GROUP BY other_tag
)
SELECT * FROM reached
