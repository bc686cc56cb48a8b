WITH uses AS {{hashtag_uses}},
counts AS (SELECT tag, count(DISTINCT tweet_id) AS n FROM uses GROUP BY ALL),
scored AS (
    SELECT links.tag, other_tag AS related_tag, n_both, n_both / (a.n + b.n - n_both) AS jaccard,
        n_both * (SELECT count(DISTINCT tweet_id) FROM uses) / (a.n * b.n) AS lift
    FROM {{hashtag_links}} links JOIN counts a ON a.tag = links.tag JOIN counts b ON b.tag = links.other_tag
)
SELECT tag, (row_number() OVER (PARTITION BY tag ORDER BY jaccard DESC, related_tag))::INTEGER AS rank_no,
    related_tag, n_both, jaccard, lift
FROM scored
QUALIFY rank_no <= 5
