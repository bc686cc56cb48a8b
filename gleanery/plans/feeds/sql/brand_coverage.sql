WITH listed AS (
    SELECT trim(translate(brand, '-_', '  '), ' ') AS brand, count(DISTINCT feed) AS n_feeds, count(*) AS n_records
    FROM {{feed_records}} GROUP BY 1
),
offered AS (
    SELECT trim(brand, ' ') AS brand, count(DISTINCT shop) AS n_shops, count(*) AS n_offers FROM {{tyre_offers}} GROUP BY 1
)
SELECT
    brand,
    coalesce(n_feeds, 0) AS n_feeds,
    coalesce(n_records, 0) AS n_records,
    coalesce(n_shops, 0) AS n_shops,
    coalesce(n_offers, 0) AS n_offers,
    CASE WHEN offered.brand IS NULL THEN 'feeds_only' WHEN listed.brand IS NULL THEN 'shops_only' ELSE 'both' END AS status
FROM listed FULL JOIN offered USING (brand)
WHERE brand <> ''
