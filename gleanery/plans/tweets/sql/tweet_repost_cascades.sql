WITH timed AS (
    SELECT tweet_id, author.screen_name, text, min(created_ms) OVER (PARTITION BY tweet_id) AS time FROM tweets
), reposts AS (
    SELECT tweet_id, time, regexp_extract(min(text), '(?s)^RT @(\w+): (.*)', ['name', 'body']) AS parts
    FROM timed
    WHERE regexp_matches(text, '^RT @\w+: ')
    GROUP BY ALL
), traced AS (
    SELECT r.tweet_id, r.time, r.parts.name AS source_name, o.tweet_id AS original_id, r.time - o.time AS delay_ms
    FROM reposts r
    LEFT JOIN (FROM timed WHERE regexp_full_match(screen_name, '\w+')) o
        ON lower(o.screen_name) = lower(r.parts.name) AND o.text = r.parts.body AND o.time <= r.time AND o.tweet_id <> r.tweet_id
    QUALIFY row_number() OVER (PARTITION BY r.tweet_id ORDER BY o.time DESC, o.tweet_id DESC) = 1
)
SELECT tweet_id, source_name, original_id, delay_ms,
    nullif(count(original_id) OVER (PARTITION BY original_id ORDER BY time, tweet_id), 0) AS repost_no,
    nullif(count(original_id) OVER (PARTITION BY original_id), 0) AS n_reposts
FROM traced
