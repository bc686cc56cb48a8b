SELECT
    shop,
    sku,
    first(ean ORDER BY crawled_at DESC, line_id DESC) AS ean,
    first(brand ORDER BY crawled_at DESC, line_id DESC) AS brand,
    first(price ORDER BY crawled_at DESC, line_id DESC) AS price,
    min(crawled_at) AS first_seen,
    max(crawled_at) AS last_seen,
    count(DISTINCT crawled_at) AS n_crawls
FROM {{tyre_offers}}
WHERE sku <> ''
GROUP BY shop, sku
