-- The capture lines that hold a tweet.
SELECT * FROM {{checked_tweet_lines}} WHERE status = 'ok'
