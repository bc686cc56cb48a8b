WITH checked AS {{checked_tweet_lines}}
SELECT
    line_id, status, tweet_id, epoch_ms(created_ms)::DATE AS tweet_day, author.id AS user_id, author.screen_name, text,
    len(hashtags)::INTEGER AS n_hashtags, len(mentions)::INTEGER AS n_mentions, len(media)::INTEGER AS n_media
FROM checked WHERE status = 'ok'
UNION ALL BY NAME
SELECT line_id, status FROM checked WHERE status <> 'ok'
