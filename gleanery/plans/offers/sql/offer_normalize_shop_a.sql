SELECT line_id, sku AS id, ean, brand, size, price_text AS price, description, product, season, runflat, chiodabile,
    'IT' AS country, 'EUR' AS currency
FROM {{tyre_offers}}
WHERE shop = 'shop_a'
