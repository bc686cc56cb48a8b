-- One row per valid sensor line and signal, and whether it is a hit that counts.
WITH melted AS (
    SELECT
        line_id,
        received_at,
        line,
        signal_no,
        try_cast(split_part(line, ',', 1) AS BIGINT) AS machine_id,
        split_part(line, ',', 2) AS date_time,
        split_part(line, ',', signal_no + 2) AS text,
        try_cast(text AS DOUBLE) AS value
    FROM signal_lines, range(1, 20) signals(signal_no)
    WHERE regexp_full_match(line, '(?s)[0-9]{1,18},[^,]*(,(|NaN|[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)){19}(,.*)?')
)
SELECT
    melted.*,
    (machine_id, signal_no) NOT IN (SELECT (machine_id, signal_no) FROM signal_exclusions) AND coalesce(
        value IS NULL OR NOT isnan(value)
            AND value NOT BETWEEN ref_value - 0.95::DOUBLE * abs(ref_value) AND ref_value + 0.95::DOUBLE * abs(ref_value),
        false
    ) AS is_hit
FROM melted LEFT JOIN signal_refs USING (signal_no)
