SELECT DISTINCT trim(brand, ' ') AS brand FROM {{feed_records}}
