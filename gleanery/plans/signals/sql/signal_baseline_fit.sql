WITH learned AS (
    SELECT machine_id, signal_no, count(*) AS n_train, list(value ORDER BY value) AS sorted,
        (sorted[(n_train + 1) // 2] + sorted[n_train // 2 + 1]) / 2 AS ref_value
    FROM {{history_values}}
    WHERE isfinite(value)
    GROUP BY machine_id, signal_no
)
SELECT machine_id, signal_no, n_train, ref_value, count(value) AS n_checked, count(*) FILTER (
    value NOT BETWEEN ref_value - 0.95::DOUBLE * abs(ref_value) AND ref_value + 0.95::DOUBLE * abs(ref_value)
) AS n_outside
FROM learned LEFT JOIN (FROM {{live_values}} WHERE NOT isnan(value)) USING (machine_id, signal_no)
GROUP BY ALL
