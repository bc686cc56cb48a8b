SELECT tweet_id, created_ms, screen_name, text, len(hashtags)::INTEGER AS n_hashtags, n_copies, first_file_day,
    count(*) OVER (PARTITION BY tweet_id) AS n_versions
FROM {{archive_versions}}
