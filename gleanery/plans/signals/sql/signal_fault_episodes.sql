WITH readings AS (
    SELECT machine_id, signal_no, read_at, bool_or(value IS NULL OR is_low OR is_high) AS is_hit
    FROM {{history_values}}
    WHERE is_watched AND read_at IS NOT NULL
    GROUP BY ALL
),
linked AS (
    SELECT *, coalesce(lag(is_hit) OVER sensor AND read_at - lag(read_at) OVER sensor <= INTERVAL 30 SECONDS, false) AS goes_on
    FROM readings
    WINDOW sensor AS (PARTITION BY machine_id, signal_no ORDER BY read_at)
),
numbered AS (
    SELECT *, count(*) FILTER (NOT goes_on) OVER (PARTITION BY machine_id, signal_no ORDER BY read_at) AS episode
    FROM linked
    WHERE is_hit
)
SELECT machine_id, signal_no, min(read_at) AS start_at, max(read_at) AS end_at, count(*) AS n_hits
FROM numbered
GROUP BY machine_id, signal_no, episode
HAVING n_hits > 4
