WITH judged AS (
    SELECT
        line_id,
        string_split(line, ',') AS fields,
        list_position(list_transform(fields[3:21], lambda text:
            regexp_full_match(text, '|NaN|[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
        ), false) AS first_bad,
        CASE
            WHEN len(fields) < 21 THEN 'short'
            WHEN NOT regexp_full_match(fields[1], '[0-9]{1,18}') THEN 'bad_machine'
            WHEN first_bad IS NOT NULL THEN 'bad_value'
        END AS reason
    FROM signal_lines
)
SELECT line_id, reason, len(fields)::INTEGER AS n_fields,
    CASE WHEN reason = 'bad_value' THEN first_bad::BIGINT END AS signal_no, fields[signal_no + 2] AS bad_text
FROM judged
WHERE reason IS NOT NULL
