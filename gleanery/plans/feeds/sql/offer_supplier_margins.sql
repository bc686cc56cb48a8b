WITH costs AS (
    SELECT DISTINCT ON (code) trim(upper(ean), ' ') AS code, price AS cost, feed
    FROM {{feed_article_union}}
    WHERE price > 0
    ORDER BY price, feed
),
prices AS (
    SELECT DISTINCT ON (ean, shop) ean, shop, price
    FROM {{tyre_offers}}
    WHERE ean <> '' AND price > 0
    ORDER BY crawled_at DESC, price
)
SELECT ean, shop, price, cost, feed, price - cost AS margin
FROM prices JOIN costs ON ean = code
