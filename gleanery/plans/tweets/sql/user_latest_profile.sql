SELECT
    tweet_id,
    author.id AS user_id,
    regexp_replace(author.name, '[\n\r]', ' ', 'g') AS name,
    regexp_replace(author.screen_name, '[\n\r]', ' ', 'g') AS screen_name,
    regexp_replace(author.location, '[\n\r]', ' ', 'g') AS location,
    regexp_replace(author.description, '[\n\r]', ' ', 'g') AS description,
    author.followers,
    author.friends,
    author.favourites,
    author.statuses,
    regexp_replace(author.lang, '[\n\r]', ' ', 'g') AS lang,
    regexp_replace(author.image_url, '[\n\r]', ' ', 'g') AS image_url
FROM tweets
QUALIFY 1 = row_number() OVER (
    PARTITION BY author.id
    ORDER BY tweet_id DESC, file_day DESC, author.name DESC, author.screen_name DESC, author.location DESC,
        author.description DESC, author.followers DESC, author.friends DESC, author.favourites DESC,
        author.statuses DESC, author.lang DESC, author.image_url DESC
)
