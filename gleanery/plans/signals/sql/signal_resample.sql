WITH points AS (
    SELECT machine_id, signal_no, read_at, max(value) AS value
    FROM {{history_values}}
    WHERE read_at IS NOT NULL AND isfinite(value)
    GROUP BY ALL
), gaps AS (
    SELECT *, lead(read_at) OVER sensor AS next_at, lead(value) OVER sensor AS next_value
    FROM points
    WINDOW sensor AS (PARTITION BY machine_id, signal_no ORDER BY read_at)
)
SELECT machine_id, signal_no, read_at AS tick_at, value, 0::DOUBLE AS gap_seconds
FROM points
WHERE read_at = date_trunc('second', read_at)
UNION ALL
SELECT machine_id, signal_no, tick, value + (next_value - value) * (epoch(tick - read_at) / seconds), seconds
FROM (
    SELECT *, epoch(next_at - read_at) AS seconds, unnest(range(date_trunc('second', read_at), next_at, INTERVAL 1 SECOND)) AS tick
    FROM gaps
    WHERE next_at <= read_at + INTERVAL 30 SECONDS
)
WHERE tick > read_at
