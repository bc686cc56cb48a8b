SELECT shop, sku, crawled_at AS changed_at,
    lag(min(price)) OVER (PARTITION BY shop, sku ORDER BY crawled_at) AS old_price, min(price) AS new_price
FROM {{tyre_offers}}
WHERE sku <> '' AND price > 0
GROUP BY shop, sku, crawled_at
QUALIFY old_price <> new_price
