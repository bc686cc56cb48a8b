-- Every capture line with its status and, if it is a tweet, the archive's columns.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(line) THEN line::JSON END AS doc FROM tweet_lines
),
typed AS (
    SELECT
        *,
        json_type(doc, ['$.id', '$.createdAt', '$.user.id', '$.user.followersCount', '$.user.friendsCount',
                        '$.user.favouritesCount', '$.user.statusesCount'])
            || json_type(doc, '$.hashtagEntities[*].start') || json_type(doc, '$.hashtagEntities[*].end')
            || json_type(doc, '$.userMentionEntities[*].start') || json_type(doc, '$.userMentionEntities[*].end')
            || json_type(doc, '$.mediaEntities[*].start') || json_type(doc, '$.mediaEntities[*].end')
            || json_type(doc, '$.userMentionEntities[*].id') AS integers,
        json_type(doc, ['$.text', '$.source', '$.lang', '$.inReplyToScreenName', '$.user.name', '$.user.screenName',
                        '$.user.location', '$.user.description', '$.user.lang', '$.user.biggerProfileImageURLHttps'])
            || json_type(doc, '$.hashtagEntities[*].text') || json_type(doc, '$.userMentionEntities[*].screenName')
            || json_type(doc, '$.mediaEntities[*].mediaURLHttps') AS strings,
        json_type(doc, ['$.hashtagEntities', '$.userMentionEntities', '$.mediaEntities']) AS lists,
        json_type(doc, ['$.user']) || json_type(doc, '$.hashtagEntities[*]')
            || json_type(doc, '$.userMentionEntities[*]') || json_type(doc, '$.mediaEntities[*]') AS objects,
        from_json(doc, '{
            "id": "BIGINT", "createdAt": "BIGINT", "text": "VARCHAR", "source": "VARCHAR", "lang": "VARCHAR",
            "inReplyToScreenName": "VARCHAR",
            "user": {"id": "BIGINT", "name": "VARCHAR", "screenName": "VARCHAR", "location": "VARCHAR",
                     "description": "VARCHAR", "followersCount": "BIGINT", "friendsCount": "BIGINT",
                     "favouritesCount": "BIGINT", "statusesCount": "BIGINT", "lang": "VARCHAR",
                     "biggerProfileImageURLHttps": "VARCHAR"},
            "hashtagEntities": [{"start": "BIGINT", "end": "BIGINT", "text": "VARCHAR"}],
            "userMentionEntities": [{"start": "BIGINT", "end": "BIGINT", "id": "BIGINT", "screenName": "VARCHAR"}],
            "mediaEntities": [{"start": "BIGINT", "end": "BIGINT", "mediaURLHttps": "VARCHAR"}]
        }') AS t
    FROM documents
)
SELECT
    line_id,
    CASE
        WHEN regexp_full_match(line, '[ \t-\r]*') THEN 'blank'
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT'
            OR NOT list_has_all(['NULL', 'BIGINT', 'UBIGINT'], integers)
            OR NOT list_has_all(['NULL', 'VARCHAR'], strings)
            OR NOT list_has_all(['NULL', 'ARRAY'], lists)
            OR NOT list_has_all(['NULL', 'OBJECT'], objects) THEN 'malformed'
        WHEN t.id IS NULL OR t.createdAt IS NULL THEN 'no_tweet'
        ELSE 'ok'
    END AS status,
    t.id AS tweet_id,
    t.createdAt AS created_ms,
    {id: t.user.id, screen_name: t.user.screenName, location: t.user.location, followers: t.user.followersCount} AS author,
    t.text,
    t.source,
    t.lang,
    t.inReplyToScreenName AS reply_to,
    t.hashtagEntities AS hashtags,
    t.userMentionEntities AS mentions,
    t.mediaEntities AS media,
    file_day
FROM typed
