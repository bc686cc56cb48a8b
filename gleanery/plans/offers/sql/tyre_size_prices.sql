SELECT width, aspect, rim, count(*) AS n_offers, count(DISTINCT brand) AS n_brands,
    min(price) AS min_price, median(price::DOUBLE) AS median_price, max(price) AS max_price
FROM {{tyre_offers}}
WHERE width IS NOT NULL AND price > 0
GROUP BY ALL
