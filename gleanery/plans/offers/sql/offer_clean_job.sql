WITH names AS (
    -- The rules for names, applied to lines that hold nothing but the upper-cased product.
    WITH offer_lines AS (
        SELECT line_id, shop, crawled_at, json_object('product', upper(line ->> 'product'))::VARCHAR AS line
        FROM (FROM main.offer_lines WHERE json_valid(line))
    )
    SELECT line_id, clean_name FROM {{offer_noise_strip}}
), extras AS (
    SELECT line_id, string_agg(entry, ';' ORDER BY entry) AS extras
    FROM (
        SELECT line_id, name || '=' || upper(members[name]) AS entry
        FROM (
            SELECT line_id, shop, line::JSON::MAP(VARCHAR, VARCHAR) AS members, unnest(json_keys(line)) AS name
            FROM offer_lines SEMI JOIN {{tyre_offers}} USING (line_id)
        )
        WHERE name NOT IN ('id', 'ean', 'brand', 'size', 'price', 'description', 'product')
            AND NOT (shop = 'shop_a' AND name IN ('stagione', 'Pneumatici Runflat:', 'Pneumatici chiodati:'))
    )
    GROUP BY ALL
)
SELECT line_id, shop, id, ean, brand, size, price, description, product, clean_name, season, runflat, chiodabile, mfs, xl,
    studded, studdable, country, currency, coalesce(extras, '') AS extras
FROM ({{offer_normalize_shop_a}} UNION ALL BY NAME {{offer_normalize_shop_b}})
JOIN offer_lines USING (line_id)
JOIN names USING (line_id)
LEFT JOIN extras USING (line_id)
