WITH latest AS (
    SELECT ean, shop, first(price ORDER BY crawled_at DESC, price) AS price
    FROM {{tyre_offers}}
    WHERE ean <> '' AND price > 0
    GROUP BY ean, shop
)
SELECT ean, a.price AS price_a, b.price AS price_b, a.price - b.price AS difference,
    CASE WHEN a.price < b.price THEN 'shop_a' WHEN a.price > b.price THEN 'shop_b' ELSE 'same' END AS cheaper
FROM latest a JOIN latest b USING (ean)
WHERE a.shop = 'shop_a' AND b.shop = 'shop_b'
