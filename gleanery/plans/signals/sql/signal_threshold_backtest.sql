WITH ratios AS (SELECT unnest([25, 50, 75, 95, 125]) AS ratio_pct),
tallies AS (
    SELECT ratio_pct, machine_id, signal_no, time_bucket(INTERVAL 10 SECONDS, read_at), count(*) AS n_hits
    FROM {{history_values}}, ratios
    WHERE is_watched AND read_at IS NOT NULL AND (
        value IS NULL OR NOT isnan(value) AND value NOT BETWEEN
            ref_value - ratio_pct / 100 * abs(ref_value) AND ref_value + ratio_pct / 100 * abs(ref_value)
    )
    GROUP BY ALL
)
SELECT settings.ratio_pct, min_occurs, count(n_hits) AS n_alerts, count(DISTINCT machine_id) AS n_machines
FROM (SELECT ratio_pct, unnest([2, 4, 8]) AS min_occurs FROM ratios) settings
LEFT JOIN tallies ON tallies.ratio_pct = settings.ratio_pct AND n_hits > min_occurs
GROUP BY ALL
