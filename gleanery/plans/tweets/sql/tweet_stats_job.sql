WITH versions AS (
    SELECT DISTINCT tweet_id, created_ms, author.screen_name, text, source, lang, reply_to, hashtags, mentions, media
    FROM {{captured_tweets}}
),
uses(facet, value) AS (
    SELECT 'tweets_by_day', strftime(epoch_ms(created_ms), '%Y-%m-%d') FROM versions
    UNION ALL SELECT 'hashtags', lower(unnest(hashtags).text) FROM versions
    UNION ALL SELECT 'langs', lang FROM versions
    UNION ALL SELECT 'reply_to_user', reply_to FROM versions
    UNION ALL SELECT 'users', screen_name FROM versions
    UNION ALL SELECT 'users_mentions', unnest(mentions).screenName FROM versions
    UNION ALL SELECT 'media', unnest(media).mediaURLHttps FROM versions
    UNION ALL SELECT 'sources', regexp_replace(source, '<a href=.+>(.+)</a>', '\1', 'g') FROM versions
    UNION ALL SELECT 'words', unnest(string_split_regex(
        lower(regexp_replace(text, 'http?://.+', '', 'g')), '[!"#''(),\-./0-9:?@\\\t-\r\x85\pZ]'
    )) FROM versions
)
SELECT facet, value, count(*) AS n FROM uses WHERE length(value) >= 3 GROUP BY ALL HAVING n >= 2
