WITH streaks AS (
    SELECT *, count(*) FILTER (NOT is_hit) OVER (PARTITION BY machine_id, signal_no ORDER BY received_at, line_id) AS streak
    FROM {{live_values}}
)
SELECT line_id, signal_no, machine_id, min(received_at) OVER one_streak AS started_at, received_at AS raised_at
FROM streaks
WHERE is_hit
WINDOW one_streak AS (PARTITION BY machine_id, signal_no, streak ORDER BY received_at, line_id)
QUALIFY row_number() OVER one_streak = 5
