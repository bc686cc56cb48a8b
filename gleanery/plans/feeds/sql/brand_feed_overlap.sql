WITH brands AS (SELECT DISTINCT feed, nullif(trim(brand, ' '), '') AS brand FROM {{feed_records}}),
ranges AS (SELECT feed, list_distinct(list(brand)) AS brands FROM feed_files LEFT JOIN brands USING (feed) GROUP BY ALL)
SELECT
    a.feed AS feed_a,
    b.feed AS feed_b,
    len(list_intersect(a.brands, b.brands)) AS n_both,
    len(a.brands) - n_both AS n_only_a,
    len(b.brands) - n_both AS n_only_b,
    n_both / nullif(n_both + n_only_a + n_only_b, 0) AS jaccard
FROM ranges a JOIN ranges b ON a.feed < b.feed
