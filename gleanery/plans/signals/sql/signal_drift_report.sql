WITH sides AS (
    SELECT machine_id, signal_no, value, value AS stored, NULL AS live FROM {{history_values}}
    UNION ALL
    SELECT machine_id, signal_no, value, NULL, value FROM {{live_values}}
), shares AS (
    SELECT *,
        count(stored) OVER so_far / nullif(count(stored) OVER sensor, 0)
            - count(live) OVER so_far / nullif(count(live) OVER sensor, 0) AS difference
    FROM sides
    WHERE isfinite(value)
    WINDOW sensor AS (PARTITION BY machine_id, signal_no), so_far AS (PARTITION BY machine_id, signal_no ORDER BY value)
)
SELECT machine_id, signal_no, count(stored) AS n_history, count(live) AS n_live, avg(stored) AS mean_history,
    avg(live) AS mean_live, max(abs(difference)) AS distance
FROM shares
GROUP BY ALL
