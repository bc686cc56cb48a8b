SELECT replace(regexp_replace(text, '[''"\n\t\r]', ' ', 'g'), '  ', ' ') AS clean_text, screen_name, tweet_id
FROM (SELECT DISTINCT text, author.screen_name, tweet_id FROM tweets)
