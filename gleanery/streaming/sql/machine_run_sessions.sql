WITH arrivals AS (
    SELECT machine_id, received_at, count(DISTINCT line_id) AS n_lines, count(*) FILTER (text = '') AS n_empty,
        lag(received_at) OVER (PARTITION BY machine_id ORDER BY received_at) AS previous_at
    FROM {{live_values}}
    GROUP BY machine_id, received_at
),
numbered AS (
    SELECT *, count(*) FILTER (received_at - previous_at > INTERVAL 60 SECONDS)
        OVER (PARTITION BY machine_id ORDER BY received_at) AS run_no
    FROM arrivals
)
SELECT machine_id, min(received_at) AS start_at, max(received_at) AS end_at, sum(n_lines)::BIGINT AS n_lines,
    sum(n_empty)::BIGINT AS n_empty, first(previous_at ORDER BY received_at) AS previous_end_at
FROM numbered
GROUP BY machine_id, run_no
