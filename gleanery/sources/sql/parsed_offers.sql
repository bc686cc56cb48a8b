-- The offer lines that hold a JSON object, with its members.
SELECT
    line_id,
    shop,
    crawled_at,
    doc ->> 'id' AS id,
    doc ->> 'ean' AS ean,
    doc ->> 'brand' AS brand,
    doc ->> 'size' AS size,
    doc ->> 'price' AS price,
    doc ->> 'description' AS description,
    doc ->> 'product' AS product,
    doc ->> 'stagione' AS season,
    doc ->> 'Pneumatici Runflat:' AS runflat,
    doc ->> 'Pneumatici chiodati:' AS chiodabile
FROM (SELECT *, CASE WHEN json_valid(line) THEN line::JSON END AS doc FROM offer_lines)
WHERE json_type(doc) = 'OBJECT'
