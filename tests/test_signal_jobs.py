"""Tests for the sensor reading batch jobs. All readings and malformed lines are synthetic."""

import math
import random

import pytest

from gleanery.functions.bands import ToleranceBands
from gleanery.plans.signals.alerts import (
    BLOCK_SECONDS,
    AlertRule,
    detect_fault_episodes,
    compute_sensor_alerts,
)
from gleanery.plans.signals.baseline import signal_baseline_fit
from gleanery.plans.signals.readings import signal_line_rejects, signal_melt
from gleanery.plans.signals.series import resample, signal_resample
from gleanery.plans.signals.statistics import signal_correlations
from gleanery.sources.signals import load_history_readings
from tests.support import (
    NOMINAL_SIGNAL_REFS,
    NOON,
    assert_matches_sql,
    assert_rows,
    create_dataframe,
    physical_plan,
    second,
    make_sensor_line,
    make_signal_history_row,
    write_tables,
)


def test_every_line_is_either_melted_or_quarantined(spark, tmp_path, target):
    valid_lines = [
        make_sensor_line("007", "any text", s1="", s2="NaN", s3="-1.5E+2") + ",extra",
        make_sensor_line(s19=""),
    ]
    rejects_by_line = {
        "": ("short", 1, None, None),
        make_sensor_line()[:-3]: ("short", 20, None, None),
        make_sensor_line("-1", s1="x"): ("bad_machine", 21, None, None),
        make_sensor_line("1" * 19): ("bad_machine", 21, None, None),
        **{
            make_sensor_line(s19=text): ("bad_value", 21, 19, text)
            for text in [" 1", "1.", ".5", "nan", "1d", "1\n", "٣"]
        },
        make_sensor_line(s2="Infinity", s3="x"): ("bad_value", 21, 2, "Infinity"),
    }
    lines = [
        (line_id, NOON, line)
        for line_id, line in enumerate([*valid_lines, *rejects_by_line])
    ]
    data_dir = write_tables(tmp_path / "in", signal_lines=lines)

    melted_df = signal_melt(spark, data_dir)
    non_nominal_rows = [
        (0, 1, 7, "any text", None),
        (0, 2, 7, "any text", math.nan),
        (0, 3, 7, "any text", -150.0),
    ]
    assert_rows(
        melted_df.filter("NOT value <=> 10"), [*non_nominal_rows, (1, 19, 1, "", None)]
    )
    assert melted_df.count() == 2 * 19
    assert_rows(
        signal_line_rejects(spark, data_dir, target).drop("line_id"),
        rejects_by_line.values(),
    )
    assert_rows(
        spark.read.parquet(f"{target}/quarantine/signal_lines")[
            "line_id", "received_at", "line"
        ],
        lines[2:],
    )


def test_alerts_on_repeated_missing_or_out_of_range_readings(spark, tmp_path):
    violating_rows = [
        make_signal_history_row(1, second(n), s1=value)
        for n, value in enumerate([None, 0.4, 19.6, math.inf, -math.inf])
    ]
    non_violating_rows = [
        make_signal_history_row(
            1, None, s1=math.nan, s2=0.5, s3=19.5, s4=99.0, s19=99.0
        )
    ] * 5
    below_min_count_rows = [make_signal_history_row(2, NOON, s1=None)] * 4
    null_timestamp_rows = [make_signal_history_row(3, None, s19=None)] * 5
    data_dir = write_tables(
        tmp_path,
        signal_history=violating_rows
        + non_violating_rows
        + below_min_count_rows
        + null_timestamp_rows,
        signal_refs=NOMINAL_SIGNAL_REFS[:-1],
        signal_exclusions=[(1, 4), (1, 4)],
    )
    alerts_df = compute_sensor_alerts(
        load_history_readings(spark, data_dir), AlertRule.load(spark, data_dir)
    )
    assert_rows(
        alerts_df,
        [(1, 1, 5, 1, 2, 2, second(0), second(4)), (3, 19, 5, 5, 0, 0, None, None)],
    )


@pytest.mark.parametrize(("signed", "n_hits"), [(False, 0), (True, 1)])
def test_signed_band_has_inverted_bounds_for_negative_nominal_value(
    spark, signed, n_hits
):
    rule = AlertRule(
        ToleranceBands({7: -223.0}, signed=signed),
        create_dataframe(spark, [], "signal_exclusions"),
    )
    nominal_df = create_dataframe(
        spark, [(1, [-223.0] * 19)], "machine_id bigint, values array<double>"
    )
    assert rule.hits(nominal_df).count() == n_hits


def test_fault_episodes_end_at_normal_reading_or_long_gap(spark, tmp_path):
    long_fault = range(0, 3 * BLOCK_SECONDS + 1, 30)
    fault_after_gap = range(long_fault[-1] + 31, long_fault[-1] + 36)
    interrupted_fault = [5000, 5001, 5002, 5004, 5005, 5006]
    history = [
        make_signal_history_row(1, second(time), s3=None)
        for time in [*long_fault, *fault_after_gap, *interrupted_fault]
    ]
    history += [
        make_signal_history_row(1, second(5003)),
        make_signal_history_row(1, second(30)),
        make_signal_history_row(1, None, s3=None),
    ]
    data_dir = write_tables(
        tmp_path, signal_history=history, signal_refs=NOMINAL_SIGNAL_REFS
    )
    episodes_df = detect_fault_episodes(
        load_history_readings(spark, data_dir), AlertRule.load(spark, data_dir)
    )
    assert_rows(
        episodes_df,
        [
            (1, 3, second(run[0]), second(run[-1]), len(run))
            for run in (long_fault, fault_after_gap)
        ],
    )


def test_resample_shuffles_once_before_melting(spark, tmp_path):
    history = [
        make_signal_history_row(time % 5, second(time)) for time in range(10_000)
    ]
    plan = physical_plan(
        signal_resample(spark, write_tables(tmp_path, signal_history=history))
    )
    assert plan.count("Exchange") == plan.count("Sort [") == 1
    assert "posexplode" not in plan.partition("Exchange")[2]


@pytest.mark.parametrize("max_gap", [30, BLOCK_SECONDS, 3 * BLOCK_SECONDS])
def test_resample_interpolates_up_to_max_gap_across_blocks(spark, tmp_path, max_gap):
    times = {1: (-max_gap, 0), 2: (-1, max_gap - 1), 3: (-max_gap - 0.000001, 0)}
    history = [
        make_signal_history_row(machine_id, second(time), s1=time)
        for machine_id in times
        for time in times[machine_id]
    ]
    readings_df = load_history_readings(
        spark, write_tables(tmp_path, signal_history=history)
    )
    expected = [
        (
            machine_id,
            1,
            second(time),
            float(time),
            0.0 if time in times[machine_id] else float(max_gap),
        )
        for machine_id in (1, 2)
        for time in range(times[machine_id][0], times[machine_id][1] + 1)
    ]
    result_df = resample(readings_df, max_gap_seconds=max_gap).filter("signal_no = 1")
    assert_rows(result_df, [*expected, (3, 1, NOON, 0.0, 0.0)])


def test_resample_matches_sql_for_edge_cases_near_block_boundary(spark, tmp_path):
    rng = random.Random(1)
    values = [None, math.nan, math.inf, -math.inf, 1.0, 2.5, 40.0]
    times = [None, *(second(rng.randrange(-200, 200) / 2) for _ in range(30))]
    duplicate_times = [second(-3)] * 200
    history = [
        make_signal_history_row(
            machine_id, time, s1=rng.choice(values), s2=None, s19=rng.choice(values)
        )
        for machine_id in (1, None)
        for time in times + duplicate_times
    ]
    data_dir = write_tables(tmp_path, signal_history=history * 2)
    assert_matches_sql(signal_resample(spark, data_dir), "signal_resample", data_dir)


def test_correlations_use_only_rows_where_both_values_are_finite(spark, tmp_path):
    history = [
        make_signal_history_row(
            1, None, s1=1e9 + n, s2=-2.0 * n, s3=math.nan if n else 1.0, s4=0.1
        )
        for n in range(5)
    ]
    result_df = signal_correlations(
        spark, write_tables(tmp_path, signal_history=history * 2)
    )
    assert result_df.count() == 171
    expected = [(1, 1, 2, 5, -1.0), (1, 1, 3, 1, None), (1, 1, 4, 5, None)]
    assert_rows(result_df.filter("signal_a = 1 AND signal_b <= 4"), expected)


def test_correlations_range_partition_readings_by_machine(spark, tmp_path):
    history = [
        make_signal_history_row(time % 5, second(time)) for time in range(10_000)
    ]
    plan = physical_plan(
        signal_correlations(spark, write_tables(tmp_path, signal_history=history))
    )
    assert (
        plan.count("Exchange") == 2 and "Exchange rangepartitioning(machine_id" in plan
    )


@pytest.mark.parametrize("n_timed", [0, 10_000])
def test_correlations_deduplicate_by_full_row_not_timestamp(
    spark, either_plan, tmp_path, n_timed
):
    pairs = [
        (0.0, 1.0),
        (-0.0, 1.0),
        (1.0, 3.0),
        (2.0, 5.0),
        (None, 7.0),
        (7.0, None),
        (math.inf, 1.0),
    ]
    history = [
        make_signal_history_row(machine_id, time, s1=a, s2=b, s3=math.nan, s4=None)
        for machine_id, time in [(1, NOON), (1, None), (None, None)]
        for a, b in pairs * 2
    ]
    history += [make_signal_history_row(2, NOON)] * 500 + [
        make_signal_history_row(3, second(time)) for time in range(n_timed)
    ]
    result_df = signal_correlations(
        spark, write_tables(tmp_path, signal_history=history)
    )
    expected = [(1, 1, 2, 6, 1.0), (None, 1, 2, 3, 1.0), (2, 1, 2, 1, None)]
    assert_rows(
        result_df.filter("signal_b = 2 AND machine_id IS DISTINCT FROM 3"), expected
    )


def test_baseline_fit_persists_and_evaluates_nominal_values(spark, tmp_path, target):
    history = [
        make_signal_history_row(1, None, s1=value)
        for value in [-100.0, -4.0, -2.0, 50.0, None, math.nan, math.inf]
    ]
    lines = [
        (line_id, NOON, make_sensor_line(s1=value))
        for line_id, value in enumerate([-3, 3, -6, "", "NaN"])
    ]
    baseline_df = signal_baseline_fit(
        spark,
        write_tables(tmp_path / "in", signal_history=history, signal_lines=lines),
        target,
    )
    assert_rows(
        baseline_df.filter("signal_no <= 2"),
        [(1, 1, 4, -3.0, 3, 2), (1, 2, 7, 10.0, 5, 0)],
    )
    assert_rows(
        spark.read.parquet(f"{target}/machine_refs"),
        baseline_df.drop("n_checked", "n_outside"),
    )
