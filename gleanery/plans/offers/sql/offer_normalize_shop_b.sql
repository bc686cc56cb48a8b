SELECT
    line_id, sku AS id, ean, brand, size, price_text AS price, description, product,
    regexp_extract(size, 'MFS|FSL|BORDO DI PROTEZIONE|BORDINO DI PROTEZIONE') AS mfs,
    regexp_extract(size, ' (XL|RF)', 1) AS xl,
    regexp_extract(size, ' (CHIODATO)', 1) AS studded,
    regexp_extract(size, ' (CHIODABILE)', 1) AS studdable,
    'IT' AS country,
    'EUR' AS currency
FROM {{tyre_offers}}
WHERE shop = 'shop_b'
