-- The complete offers of new tyres, cleaned.
SELECT
    *,
    CASE WHEN regexp_full_match(price_text, '[0-9]{1,10}(\.[0-9]{1,2})?') THEN price_text::DECIMAL(12, 2) END AS price,
    try_cast(dimensions.width AS INTEGER) AS width,
    try_cast(dimensions.aspect AS INTEGER) AS aspect,
    try_cast(dimensions.rim AS INTEGER) AS rim
FROM (
    SELECT
        line_id,
        shop,
        crawled_at,
        trim(replace(upper(id), 'MPN: ', ''), ' ') AS sku,
        trim(replace(upper(ean), 'EAN: ', ''), ' ') AS ean,
        translate(upper(brand), '-_', '  ') AS brand,
        replace(replace(upper(price), ' €', ''), ',', '.') AS price_text,
        regexp_extract(upper(size), '^([0-9]{3})/([0-9]{2}) ?Z?R([0-9]{2})', ['width', 'aspect', 'rim']) AS dimensions,
        upper(COLUMNS(['size', 'description', 'product', 'season', 'runflat', 'chiodabile']))
    FROM {{parsed_offers}}
    WHERE id <> '' AND brand <> '' AND size <> ''
        AND CASE shop WHEN 'shop_a' THEN description WHEN 'shop_b' THEN size END NOT ILIKE '%rinnovati%'
)
