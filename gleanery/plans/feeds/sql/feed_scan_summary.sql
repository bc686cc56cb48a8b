SELECT
    feed,
    replace(header_line, sep, ',') AS column_names,
    count(line_id) AS n_records,
    count(line_id) FILTER (surplus < 0) AS n_short,
    count(line_id) FILTER (surplus > 0) AS n_long,
    count(line_id) FILTER (brand IS NULL) AS n_no_brand
FROM feed_files LEFT JOIN {{feed_records}} USING (feed)
GROUP BY ALL
