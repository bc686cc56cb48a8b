SELECT time_bucket(INTERVAL 10 SECONDS, clock) AS window_start, machine_id, signal_no, count(DISTINCT line) AS n_hits
FROM (SELECT *, try_strptime(date_time, '%Y-%m-%d %H:%M:%S.%g') AS clock FROM {{live_values}})
WHERE is_hit
    AND strftime(clock, '%Y-%m-%d %H:%M:%S.%g') = date_time
    AND clock BETWEEN received_at - INTERVAL 10 MINUTES AND received_at + INTERVAL 10 MINUTES
GROUP BY ALL
HAVING n_hits > 4
