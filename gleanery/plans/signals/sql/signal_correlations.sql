WITH pairs AS (
    SELECT machine_id, signal_no AS signal_a, signal_b, isfinite(value) AND isfinite(signals[signal_b]) AS usable,
        CASE WHEN usable THEN value END AS a, CASE WHEN usable THEN signals[signal_b] END AS b
    FROM {{history_values}} JOIN range(1, 20) others(signal_b) ON signal_no < signal_b
    WHERE copy_no = 1
)
SELECT machine_id, signal_a, signal_b, count(a) AS n,
    CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN corr(a, b) END AS correlation
FROM pairs
GROUP BY machine_id, signal_a, signal_b
