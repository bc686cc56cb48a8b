WITH titles AS (
    SELECT file_day, line, regexp_extract_all(title, '[^\t-\r\x85\pZ]+') AS words FROM {{news_items}} WHERE well_formed
),
names AS (
    SELECT unnest(hashtags).text AS name, epoch_ms(created_ms)::DATE AS buzz_day, tweet_id, NULL AS line FROM tweets
    UNION ALL
    SELECT unnest(words || list_transform(words, lambda word, i: word || words[i + 1])), file_day, NULL, line FROM titles
)
SELECT lower(regexp_replace(name, '[^\pL\p{Nd}]', '', 'g')) AS brand_key, buzz_day,
    count(DISTINCT tweet_id) AS n_tweets, count(DISTINCT line) AS n_news
FROM names
WHERE brand_key <> '' AND brand_key IN (SELECT lower(regexp_replace(brand, '[^\pL\p{Nd}]', '', 'g')) FROM {{feed_records}})
GROUP BY ALL
