SELECT machine_id, date_trunc('hour', read_at) AS hour_start, signal_no,
    count(finite) AS n_values, count(*) - count(finite) AS n_missing,
    min(finite) AS min_value, max(finite) AS max_value, avg(finite) AS mean_value
FROM (SELECT *, CASE WHEN isfinite(value) THEN value END AS finite FROM {{history_values}})
WHERE copy_no = 1 AND read_at IS NOT NULL
GROUP BY ALL
