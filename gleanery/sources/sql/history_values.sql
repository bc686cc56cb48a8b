-- One row per stored reading and signal. Exact copies of a reading differ in copy_no.
WITH numbered AS (
    SELECT machine_id, read_at, signals, row_number() OVER (PARTITION BY machine_id, read_at, signals) AS copy_no
    FROM (SELECT machine_id, read_at, list_value(*COLUMNS('^signal_')) AS signals FROM signal_history)
)
SELECT
    numbered.*,
    signal_no,
    ref_value,
    signals[signal_no] AS value,
    (machine_id, signal_no) NOT IN (SELECT (machine_id, signal_no) FROM signal_exclusions) AS is_watched,
    coalesce(value < ref_value - 0.95::DOUBLE * abs(ref_value), false) AS is_low,
    coalesce(value > ref_value + 0.95::DOUBLE * abs(ref_value) AND NOT isnan(value), false) AS is_high
FROM numbered, (range(1, 20) numbers(signal_no) LEFT JOIN signal_refs USING (signal_no))
