SELECT brand, count(DISTINCT feed) AS n_feeds FROM {{feed_records}} GROUP BY ALL
