WITH days AS (
    SELECT author.id AS user_id, file_day, author.screen_name, author.location, author.description
    FROM tweets
    WHERE author.id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY author.id, file_day
        ORDER BY tweet_id DESC, author.screen_name DESC, author.location DESC, author.description DESC
    )
),
changes AS (
    SELECT * FROM days
    QUALIFY [screen_name, location, description]
        IS DISTINCT FROM lag([screen_name, location, description]) OVER (PARTITION BY user_id ORDER BY file_day)
)
SELECT user_id, file_day AS valid_from, lead(file_day) OVER (PARTITION BY user_id ORDER BY file_day) AS valid_to,
    screen_name, location, description
FROM changes
