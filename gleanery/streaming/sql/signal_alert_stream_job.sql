SELECT time_bucket(INTERVAL 10 SECONDS, received_at) AS batch_start, machine_id, signal_no, count(*) AS n_hits,
    string_agg(date_time || '=' || text, ';' ORDER BY date_time || '=' || text) AS history
FROM {{live_values}}
WHERE is_hit
GROUP BY ALL
HAVING n_hits > 4
