WITH lines AS (
    SELECT machine_id, try_cast(date_time AS TIMESTAMP) AS read_at, list(value ORDER BY signal_no) AS s, received_at, line_id
    FROM {{live_values}}
    WHERE date_time = strftime(try_cast(date_time AS TIMESTAMP), '%Y-%m-%d %H:%M:%S.%g') AND date_time NOT LIKE '0000%'
    GROUP BY ALL
), readings AS (
    SELECT *, NULL::TIMESTAMP AS received_at, NULL::BIGINT AS line_id FROM signal_history WHERE read_at IS NOT NULL
    UNION ALL
    SELECT machine_id, read_at, s[1], s[2], s[3], s[4], s[5], s[6], s[7], s[8], s[9], s[10], s[11], s[12], s[13], s[14],
        s[15], s[16], s[17], s[18], s[19], received_at, line_id
    FROM lines
)
SELECT * EXCLUDE (line_id, s)
FROM (SELECT *, list_value(*COLUMNS('^signal_')) AS s FROM readings)
QUALIFY row_number() OVER (
    PARTITION BY machine_id, read_at
    ORDER BY received_at DESC NULLS LAST, line_id DESC, list_transform(s, lambda v: (v IS NOT NULL, coalesce(v, 0))) DESC
) = 1
