SELECT machine_id, signal_no, count(*) AS n_hits, count(*) FILTER (value IS NULL) AS n_empty,
    count(*) FILTER (is_low) AS n_low, count(*) FILTER (is_high) AS n_high,
    min(read_at) AS first_at, max(read_at) AS last_at
FROM {{history_values}}
WHERE is_watched AND (value IS NULL OR is_low OR is_high)
GROUP BY ALL
HAVING n_hits > 4
