WITH shared AS (SELECT tweet_id FROM tweets GROUP BY ALL HAVING count(DISTINCT search_name) > 1),
leaders AS (
    SELECT search_name, file_month, first(tag ORDER BY n DESC, tag) AS top_tag
    FROM (
        SELECT search_name, strftime(file_day, '%Y-%m') AS file_month, tag, count(DISTINCT tweet_id) AS n
        FROM {{hashtag_uses}} GROUP BY ALL
    )
    GROUP BY ALL
),
volumes AS (
    SELECT search_name, strftime(file_day, '%Y-%m') AS file_month, count(*) AS n_captures,
        count(DISTINCT tweet_id) AS n_tweets, count(DISTINCT author.id) AS n_authors,
        count(DISTINCT shared.tweet_id) AS n_shared
    FROM tweets LEFT JOIN shared USING (tweet_id)
    GROUP BY ALL
)
SELECT * FROM volumes LEFT JOIN leaders USING (search_name, file_month)
