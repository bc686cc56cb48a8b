WITH delays AS (
    SELECT
        machine_id,
        try_strptime(date_time, '%Y-%m-%d %H:%M:%S.%g') AS clock,
        CASE
            WHEN strftime(clock, '%Y-%m-%d %H:%M:%S.%g') = date_time THEN (epoch_us(received_at) - epoch_us(clock)) / 1e6
        END AS delay
    FROM {{live_values}}
    WHERE signal_no = 1
)
SELECT
    machine_id,
    count(*) AS n_lines,
    count(*) FILTER (delay IS NULL) AS n_undated,
    count(*) FILTER (delay > 600) AS n_late,
    count(*) FILTER (delay < -600) AS n_early,
    min(delay) AS min_delay,
    avg(delay) AS mean_delay,
    max(delay) AS max_delay
FROM delays
GROUP BY machine_id
