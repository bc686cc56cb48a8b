SELECT
    line_id, feed, article_no, ean, trim(brand, ' ') AS brand, title,
    CASE WHEN regexp_full_match(price, '[0-9]{1,10}([.,][0-9]{1,2})?') THEN replace(price, ',', '.')::DECIMAL(12, 2) END AS price,
    CASE WHEN regexp_full_match(stock, '[0-9]{1,9}') THEN stock::INTEGER END AS stock
FROM {{feed_records}}
