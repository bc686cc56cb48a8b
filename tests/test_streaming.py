"""Check that streaming results match the reference SQL over the full input, regardless of batching and restarts.

All readings, accounts and malformed lines are synthetic.
"""

import datetime
import math
import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from gleanery.catalog import get_table_jobs
from gleanery.plans.signals.alerts import AlertRule
from gleanery.sources.tables import SCHEMAS
from gleanery.streaming import (
    alerts,
    hashtags,
    machine_runs,
    profiles,
    signal_archive,
    streaks,
)
from gleanery.streaming.runtime import process_all_available, run_until_stopped, running
from tests.support import (
    DAY_MS,
    NOMINAL_SIGNAL_REFS,
    NOON_MS,
    assert_matches_sql,
    assert_rows,
    make_capture_line,
    day,
    fail_before_publish,
    second,
    make_sensor_line,
    corrupt_file_preserving_metadata,
    make_signal_history_row,
    tweet,
    write_lines,
    write_parquet,
    write_tables,
)

SETTINGS = {"signal_refs": NOMINAL_SIGNAL_REFS, "signal_exclusions": [(2, 19)]}
# Maps each job name to its quarantine table name.
SENSOR_STREAMS = {
    "signal_alert_stream_job": "alerts",
    "signal_alerts_event_time": "clock_alerts",
    "signal_streak_stream": "streak_alerts",
    "machine_run_sessions": "runs",
}


def work_off(queries) -> None:
    with running(queries) as active_queries:
        process_all_available(active_queries)


def run_stream_with_restarts(
    spark, rows, table: str, target: str, start_stream, last_output_table: str
) -> None:
    """Feed rows to a stream in three batches, restarting it for each batch.

    The second batch first fails before ``last_output_table`` is published. The retry succeeds, but its checkpoint
    commit is then deleted to simulate a crash between writing the output and committing the micro-batch.
    """
    input_dir = Path(target).parent / "inbox"

    def run_stream() -> None:
        work_off(
            start_stream(
                spark.readStream.schema(SCHEMAS[table]).parquet(str(input_dir))
            )
        )

    def list_commit_files() -> set[Path]:
        return set(Path(target).glob("checkpoints/**/commits/*"))

    batch_size = len(rows) // 3
    write_parquet(input_dir / "1.parquet", rows[:batch_size], table)
    run_stream()
    previous_commits = list_commit_files()
    write_parquet(input_dir / "2.parquet", rows[batch_size : 2 * batch_size], table)
    with fail_before_publish(last_output_table), pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        run_stream()
    run_stream()
    for commit_dir in {path.parent for path in list_commit_files() - previous_commits}:
        latest_batch_id = max(int(path.name) for path in commit_dir.glob("[0-9]*"))
        for path in [
            *commit_dir.glob(f"{latest_batch_id}*"),
            *commit_dir.glob(f".{latest_batch_id}.*"),
        ]:
            path.unlink()
    write_parquet(input_dir / "3.parquet", rows[2 * batch_size :], table)
    run_stream()


@pytest.fixture(scope="module")
def sensor_lines() -> list[tuple]:
    """Generate bursts of lines with many threshold violations, duplicates, clock skew and gaps of a minute or more."""
    rng = random.Random(9)
    rows, elapsed = [], 0.0
    for line_id in range(600):
        elapsed += {40: 60, 90: 60.001, 150: 1500}.get(
            line_id % 170, rng.choice([0, 0.1, 0.3])
        )
        event_time = rng.choice(
            [second(elapsed - lag) for lag in [0] * 8 + [3, 600, 600.001, -600, -3600]]
            + ["n/a"]
        )
        values = {
            "s1": rng.choice([99, 99, "", "", "0.1", 10]),
            "s2": rng.choice([99, "NaN"]),
            "s19": 99,
        }
        line = make_sensor_line(
            1 if 35 < line_id % 170 < 95 else rng.choice([1, 2]), event_time, **values
        )
        rows.append(
            (
                line_id,
                second(elapsed),
                rng.choice([line] * 12 + [line[:30], *(row[2] for row in rows[-2:])]),
            )
        )
    return rows


@pytest.fixture
def sensor_dir(tmp_path, sensor_lines) -> str:
    return write_tables(tmp_path / "in", signal_lines=sensor_lines, **SETTINGS)


@pytest.fixture
def rule(spark, sensor_dir) -> AlertRule:
    return AlertRule.load(spark, sensor_dir)


def test_arrival_time_alerts(spark, sensor_lines, sensor_dir, rule, target):
    def start_stream(lines_df):
        return alerts.start_alerts(lines_df, rule, target)

    run_stream_with_restarts(
        spark, sensor_lines, "signal_lines", target, start_stream, "alerts"
    )
    assert_matches_sql(
        alerts.alert_table(spark, target).read(), "signal_alert_stream_job", sensor_dir
    )
    quarantine_df = spark.read.parquet(f"{target}/quarantine/alerts").select(
        "line_id", "received_at", "line"
    )
    assert_rows(quarantine_df, [row for row in sensor_lines if len(row[2]) == 30])


def test_event_time_alerts(spark, sensor_lines, sensor_dir, rule, target):
    def start_stream(lines_df):
        return alerts.start_clock_alerts(lines_df, rule, target)

    run_stream_with_restarts(
        spark, sensor_lines, "signal_lines", target, start_stream, "clock_alerts"
    )
    result_df = alerts.read_clock_alerts(spark, rule, target)
    assert_matches_sql(result_df, "signal_alerts_event_time", sensor_dir)
    assert (
        0 < alerts.clock_alert_table(spark, target).read().count() < result_df.count()
    )
    quarantined_rows = spark.read.parquet(f"{target}/quarantine/clock_alerts").collect()
    assert {row.reason for row in quarantined_rows} == {
        "invalid",
        "undated",
        "late",
        "early",
    }
    assert len({row.line_id for row in quarantined_rows}) == len(quarantined_rows)


def test_streak_alerts(spark, sensor_lines, sensor_dir, rule, target):
    def start_stream(lines_df):
        return streaks.start_streak_alerts(lines_df, rule, target)

    run_stream_with_restarts(
        spark, sensor_lines, "signal_lines", target, start_stream, "streak_tails"
    )
    assert_matches_sql(
        streaks.streak_table(spark, target).read(), "signal_streak_stream", sensor_dir
    )


def test_machine_runs(spark, sensor_lines, sensor_dir, target):
    def start_stream(lines_df):
        return machine_runs.start_machine_runs(lines_df, target)

    run_stream_with_restarts(
        spark, sensor_lines, "signal_lines", target, start_stream, "last_run_ends"
    )
    assert_matches_sql(
        machine_runs.read_machine_runs(spark, target),
        "machine_run_sessions",
        sensor_dir,
    )


def test_signal_archive(spark, sensor_lines, sensor_dir, target):
    def start_stream(lines_df):
        return signal_archive.start_signal_archive(lines_df, target)

    run_stream_with_restarts(
        spark, sensor_lines[::-1], "signal_lines", target, start_stream, "signals"
    )
    assert_matches_sql(
        spark.sql("SELECT * EXCEPT (line_id) FROM signals"),
        "signal_archive_job",
        sensor_dir,
    )
    quarantine_df = spark.read.parquet(f"{target}/quarantine/signals").select(
        "line_id", "received_at", "line"
    )
    assert_rows(
        quarantine_df,
        [row for row in sensor_lines if len(row[2]) == 30 or "n/a" in row[2]],
    )


def test_live_archive_bootstraps_from_history_and_upserts_streamed_lines(
    spark, tmp_path, target, monkeypatch
):
    monkeypatch.setattr(signal_archive, "run_until_stopped", work_off)
    history = [
        make_signal_history_row(1, time, s1=value)
        for time in (second(0), second(1), None)
        for value in (None, math.nan, 9e9)
    ]
    data_dir = write_tables(tmp_path / "in", signal_history=history)
    write_lines(tmp_path / "live/1.txt", [make_sensor_line(1, second(1), s1="")])
    signal_archive.run_signal_archive(
        spark, str(tmp_path / "live"), target, data_dir, every_seconds=0
    )
    result_df = spark.sql("SELECT read_at, signal_1, received_at IS NULL FROM signals")
    assert_rows(result_df, [(second(0), math.nan, True), (second(1), None, False)])
    assert spark.read.parquet(f"{target}/quarantine/signal_history").count() == 3


@pytest.mark.parametrize("name", SENSOR_STREAMS)
def test_backfill_ingests_new_lines_and_quarantines_out_of_order_lines(
    spark, tmp_path_factory, sensor_lines, side_by_side, name
):
    def check(job_name: str) -> None:
        job_dir = tmp_path_factory.mktemp(job_name)

        def run_backfill(lines):
            return get_table_jobs()[job_name](
                spark,
                write_tables(job_dir / "in", signal_lines=lines, **SETTINGS),
                str(job_dir),
            )

        in_order_dir = write_tables(
            job_dir / "in_order", signal_lines=sensor_lines, **SETTINGS
        )
        run_backfill(sensor_lines[:333])
        assert_matches_sql(run_backfill(sensor_lines), job_name, in_order_dir)
        late_lines = [
            (1000 + n, second(5), make_sensor_line(1, second(5), s3=99 + n))
            for n in range(6)
        ]
        assert_matches_sql(
            run_backfill(sensor_lines + late_lines), job_name, in_order_dir
        )
        quarantine_df = spark.read.parquet(
            f"{job_dir}/quarantine/{SENSOR_STREAMS[job_name]}"
        ).filter("reason = 'out_of_order'")
        assert_rows(quarantine_df.select("line_id", "received_at", "line"), late_lines)

    side_by_side(check, name)


def test_live_lines_are_either_counted_or_quarantined(spark, tmp_path, target):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    lines_df = spark.readStream.schema(SCHEMAS["signal_lines"]).parquet(str(input_dir))
    with running(machine_runs.start_machine_runs(lines_df, target)) as queries:
        for batch_id, arrival_times in enumerate(
            [[3480, 3600], [3600], [3540, 3539.999, 0]]
        ):
            write_parquet(
                tmp_path / "new.parquet",
                [(0, second(t), make_sensor_line()) for t in arrival_times],
                "signal_lines",
            )
            (tmp_path / "new.parquet").rename(input_dir / f"{batch_id}.parquet")
            process_all_available(queries)
    run_until_stopped(queries)
    assert_rows(
        machine_runs.read_machine_runs(spark, target),
        [(1, second(3480), second(3600), 4, 0, None)],
    )
    assert_rows(
        spark.read.parquet(f"{target}/quarantine/runs").select("received_at"),
        [(second(3539.999),), (second(0),)],
    )


def test_backfill_resumes_after_failure_and_is_idempotent(spark, sensor_dir, target):
    with fail_before_publish("alerts"), pytest.raises(StreamingQueryException):
        alerts.signal_alert_stream_job(spark, sensor_dir, target)
    for _ in range(2):
        result_df = alerts.signal_alert_stream_job(spark, sensor_dir, target)
        assert_matches_sql(result_df, "signal_alert_stream_job", sensor_dir)


def test_live_alert_job_accepts_custom_thresholds(
    spark, tmp_path, sensor_dir, target, monkeypatch
):
    monkeypatch.setattr(alerts, "run_until_stopped", work_off)
    monkeypatch.setattr(alerts, "BATCH_SECONDS", 1)
    write_lines(
        tmp_path / "live/1.txt",
        [make_sensor_line(2, event_time, s3="16.0", s19=99) for event_time in "ba"]
        + ["cut,line"],
    )
    alerts.run_signal_alerts(
        spark, str(tmp_path / "live"), sensor_dir, target, ratio=0.5, min_occurs=1
    )
    assert_rows(
        alerts.alert_table(spark, target).read().drop("batch_start"),
        [(2, 3, 2, "a=16.0;b=16.0")],
    )


def test_live_streak_job_tracks_streaks_across_files_in_arrival_order(
    spark, tmp_path, sensor_dir, target, monkeypatch
):
    monkeypatch.setattr(streaks, "run_until_stopped", work_off)
    for file_stem, values in ("b", [99, 99, 99, 99, 10, 99, 99]), (
        "a",
        [99, 99, 99, 10, 99],
    ):
        write_lines(
            tmp_path / f"live/{file_stem}.txt",
            [make_sensor_line(s4=value) for value in values],
        )
        streaks.run_streak_alerts(
            spark, str(tmp_path / "live"), sensor_dir, target, every_seconds=0
        )
    [alert] = streaks.streak_table(spark, target).read().collect()
    assert (alert.line_id, alert.signal_no) == (
        2,
        4,
    ) and alert.started_at < alert.raised_at


def test_live_lines_use_micro_batch_timestamp_as_arrival_time(
    spark, tmp_path, sensor_dir, rule, target, monkeypatch
):
    for module in (alerts, machine_runs):
        monkeypatch.setattr(module, "run_until_stopped", work_off)
    monkeypatch.setattr(alerts, "BATCH_SECONDS", 1)
    now = datetime.datetime.now(datetime.UTC).replace(tzinfo=None)
    write_lines(
        tmp_path / "live/1.txt",
        [make_sensor_line(1, now, s1=value) for value in [*range(30, 35), 30, ""]],
    )

    alerts.run_clock_alerts(spark, str(tmp_path / "live"), sensor_dir, target)
    assert_rows(
        alerts.read_clock_alerts(spark, rule, target),
        [(now.replace(microsecond=0), 1, 1, 6)],
    )
    machine_runs.run_machine_runs(
        spark, str(tmp_path / "live"), target, every_seconds=0
    )
    [run] = machine_runs.read_machine_runs(spark, target).collect()
    assert (run.n_lines, run.n_empty) == (
        7,
        1,
    ) and now < run.start_at < now + datetime.timedelta(minutes=10)


@pytest.fixture(scope="module")
def captures() -> list[dict]:
    """Generate tweets captured several times and up to four days late, plus one dated years in the future."""
    rng = random.Random(10)
    rows = [tweet(999, ["future", "a"], created_ms=NOON_MS + 999 * DAY_MS)]
    for tweet_id in range(90):
        created_day = tweet_id // 10
        tags = rng.choices(["a", "A", "b", "c", "d", None], k=rng.randrange(4))
        created_ms = (
            NOON_MS
            + created_day * DAY_MS
            + rng.choice([-DAY_MS // 2, 0, DAY_MS // 2 - 1])
        )
        for days_late in rng.choices(range(5), k=3):
            captured_tags = rng.choice([tags, tags, [*tags, "added"], None])
            rows.append(
                tweet(
                    tweet_id,
                    captured_tags,
                    created_ms=created_ms,
                    file_day=day(created_day + days_late),
                )
            )
    return sorted(rows, key=lambda row: row["file_day"])


def test_hourly_hashtags(spark, tmp_path, captures, target):
    def start_stream(tweets_df):
        return hashtags.start_hourly_counts(tweets_df, target)

    run_stream_with_restarts(
        spark, captures, "tweets", target, start_stream, "hourly_hashtags"
    )
    data_dir = write_tables(tmp_path / "in", tweets=captures)
    assert_matches_sql(
        hashtags.hourly_table(spark, target).read(), "hashtag_hourly_stream", data_dir
    )
    late_counts = Counter(
        row["tweet_id"]
        for row in captures
        if row["file_day"] > day(row["tweet_id"] // 10 + 2)
    )
    assert_rows(
        spark.read.parquet(f"{target}/quarantine/hourly_hashtags")
        .groupBy("tweet_id")
        .count(),
        late_counts.items(),
    )


def test_hourly_hashtags_ingest_new_captures(spark, tmp_path, captures, target):
    hashtags.hashtag_hourly_stream(
        spark, write_tables(tmp_path / "in", tweets=captures[:150]), target
    )
    result_df = hashtags.hashtag_hourly_stream(
        spark, write_tables(tmp_path / "in", tweets=[*captures, tweet(-1, "a")]), target
    )
    assert_matches_sql(
        result_df,
        "hashtag_hourly_stream",
        write_tables(tmp_path / "in_order", tweets=captures),
    )
    quarantine_df = spark.read.parquet(f"{target}/quarantine/hourly_hashtags").filter(
        "reason = 'out_of_order'"
    )
    assert_rows(quarantine_df.select("tweet_id"), [(-1,)])


def test_pair_counts_replay_stored_captures_in_file_day_order(spark, tmp_path, target):
    tweets = [tweet(tweet_id, "ab", file_day=day(tweet_id)) for tweet_id in (9, 0, 8)]
    result_df = hashtags.related_hashtags_stream(
        spark, write_tables(tmp_path / "in", tweets=tweets), target
    )
    assert_rows(result_df, [("a", "b", 3)])
    assert_rows(
        spark.read.parquet(f"{target}/counted_lists").select("tweet_id", "batch"),
        [(0, 0), (8, 1), (9, 1)],
    )


def test_hashtag_pairs(spark, tmp_path, captures, target):
    def start_stream(tweets_df):
        return hashtags.start_pair_counts(tweets_df, target)

    run_stream_with_restarts(
        spark, captures, "tweets", target, start_stream, "counted_lists"
    )
    result_df = hashtags.read_pair_counts(spark, target)
    assert_matches_sql(
        result_df,
        "related_hashtags_stream",
        write_tables(tmp_path / "in", tweets=captures),
    )


def test_incremental_backfill_reads_only_new_files(spark, tmp_path, target):
    write_parquet(
        tmp_path / "in/tweets.parquet/1.parquet",
        [tweet(1, "ab"), tweet(2, "ab")],
        "tweets",
    )
    assert hashtags.related_hashtags_stream(
        spark, str(tmp_path / "in"), target
    ).isEmpty()
    corrupt_file_preserving_metadata(tmp_path / "in/tweets.parquet/1.parquet")
    write_parquet(
        tmp_path / "in/tweets.parquet/2.parquet",
        [tweet(2, "ab"), tweet(3, "ba")],
        "tweets",
    )
    assert_rows(
        hashtags.related_hashtags_stream(spark, str(tmp_path / "in"), target),
        [("a", "b", 3)],
    )


def test_live_hashtag_job_reads_capture_files(spark, tmp_path, target, monkeypatch):
    monkeypatch.setattr(hashtags, "run_until_stopped", work_off)
    write_lines(
        tmp_path / "live/tyres/2024/01/11.gz",
        [make_capture_line(1, "ab"), make_capture_line(1, "ab"), "cut"],
    )
    write_lines(tmp_path / "live/tyres/2024/01/extra.gz", [make_capture_line(2, "ab")])
    hashtags.run_hashtag_updates(
        spark, f"{tmp_path}/live/*/*/*/*.gz", target, every_seconds=0
    )
    assert_rows(
        hashtags.hourly_table(spark, target).read(),
        [(second(0), "a", 1), (second(0), "b", 1)],
    )
    assert_rows(hashtags.read_pair_counts(spark, target, min_count=1), [("a", "b", 1)])
    quarantine_df = spark.read.parquet(f"{target}/quarantine/hashtag_updates")
    assert_rows(quarantine_df.select("reason"), [("malformed",), ("undated",)])


def test_profiles_use_latest_tweet_regardless_of_arrival_order(spark, target):
    lines = [
        make_capture_line(5, name="five"),
        "cut",
        make_capture_line(9, name=None),
        make_capture_line(1, user=2),
        make_capture_line(7, name="late"),
        "{}",
    ]
    rows = [
        (line_id, "tyres", day(line_id), line) for line_id, line in enumerate(lines)
    ]

    def start_stream(lines_df):
        return profiles.start_profile_updates(lines_df, target)

    run_stream_with_restarts(
        spark, rows, "tweet_lines", target, start_stream, "profiles"
    )
    result_df = (
        profiles.profile_table(spark, target)
        .read()
        .select("user_id", "tweet_id", "screen_name")
    )
    assert_rows(result_df, [(1, 9, None), (2, 1, "ann")])
    quarantine_df = spark.read.parquet(f"{target}/quarantine/profiles")
    assert_rows(
        quarantine_df.select("line_id", "reason"), [(1, "malformed"), (5, "no_tweet")]
    )


@pytest.mark.parametrize("stop_at", [None, "quarantine/profiles"])
def test_profile_upsert_actions_are_independent_of_previous_runs(
    spark, tmp_path, target, stop_at
):
    lines = [
        make_capture_line(9, user=1, name="newer"),
        make_capture_line(2, user=2, name="older"),
        make_capture_line(3, user=3),
    ]
    input_tables = {
        "tweets": [tweet(5, user=1), tweet(6, user=2)],
        "tweet_lines": [(n, "s", day(0), lines[n]) for n in range(3)],
    }
    data_dir = write_tables(tmp_path / "in", **input_tables)
    if stop_at:
        with fail_before_publish(stop_at), pytest.raises(StreamingQueryException):
            profiles.user_profile_upsert(spark, data_dir, target)
        assert profiles.profile_table(spark, target).read().count() == 3
    expected = [
        (1, 9, "newer", None, None, "updated"),
        (2, 6, "ann", None, None, "kept"),
        (3, 3, "ann", None, None, "inserted"),
    ]
    for _ in range(2):
        assert_rows(profiles.user_profile_upsert(spark, data_dir, target), expected)


def test_live_profile_job_reads_capture_files(spark, tmp_path, target, monkeypatch):
    monkeypatch.setattr(profiles, "run_until_stopped", work_off)
    write_lines(tmp_path / "live/tyres/2024/01/11.gz", [make_capture_line(1)])
    profiles.run_profile_updates(
        spark, f"{tmp_path}/live/*/*/*/*.gz", target, every_seconds=0
    )
    assert_rows(
        profiles.profile_table(spark, target).read().select("user_id", "file_day"),
        [(1, day(1))],
    )
