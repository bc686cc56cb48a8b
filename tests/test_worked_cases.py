"""Test report edge cases (ties, nulls and boundaries) against hand-computed results. All rows are synthetic."""

import math
from decimal import Decimal

import pytest

from gleanery.catalog import get_table_jobs
from tests.support import (
    DAY,
    DAY_MS,
    NOMINAL_SIGNAL_REFS,
    NOON,
    NOON_MS,
    assert_rows,
    day,
    item,
    offer,
    second,
    make_sensor_line,
    make_signal_history_row,
    tweet,
    write_tables,
)

MIDNIGHT_MS = NOON_MS + DAY_MS // 2
FEED_FILES = [
    ("one", ";", "Hersteller;EAN;Preis"),
    ("two", "|", "Preis|EAN|Hersteller"),
]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the given tables, prepending sequential IDs to rows of line tables."""

    def run_job(job_name: str, **tables):
        tables_with_ids = {
            table: [(n, *row) for n, row in enumerate(rows)]
            for table, rows in tables.items()
            if "lines" in table
        }
        return get_table_jobs()[job_name](
            spark, write_tables(tmp_path, **tables | tables_with_ids)
        )

    return run_job


def make_tweets_for_day(day_offset: int, tweet_ids, tags, **columns) -> list[dict]:
    return [
        tweet(tweet_id, tags, created_ms=NOON_MS + day_offset * DAY_MS, **columns)
        for tweet_id in tweet_ids
    ]


def test_brand_coverage(run):
    feed_lines = [
        ("one", "good-grip;;"),
        ("one", "good-grip;;"),
        ("two", "|| GOOD_GRIP "),
        ("one", "Listed;;"),
    ]
    feed_lines += [("one", " - ;;"), ("one", ";1;"), ("unknown", "Ghost;;")]
    offers = [
        (shop, NOON, offer(brand="Good Grip"))
        for shop in ("shop_a", "shop_a", "shop_b", "shop_c")
    ]
    offers += [
        ("shop_b", NOON, offer(brand="_sold")),
        ("shop_a", NOON, offer(brand="Old", description="RINNOVATI")),
    ]
    assert_rows(
        run(
            "brand_coverage",
            feed_files=FEED_FILES,
            feed_lines=feed_lines,
            offer_lines=offers,
        ),
        [
            ("GOOD GRIP", 2, 3, 2, 3, "both"),
            ("LISTED", 1, 1, 0, 0, "feeds_only"),
            ("SOLD", 0, 0, 1, 1, "shops_only"),
        ],
    )


def test_brand_daily_buzz(run):
    tweets = [
        tweet(1, ["GoodGrip", "good_grip"]),
        tweet(1, ["goodgrip"]),
        tweet(2, ["_", None]),
    ]
    tweets += [
        tweet(3, ["goodgrip"], created_ms=MIDNIGHT_MS - 1),
        tweet(4, ["goodgrip"], created_ms=MIDNIGHT_MS),
    ]
    brand_item = item(title="Good\N{NO-BREAK SPACE}Grip! beats GOODGRIP")
    rss_lines = [
        (DAY, brand_item),
        (DAY, brand_item),
        (day(2), brand_item),
        (DAY, item(title="go od grip")),
        (DAY, item(link="goodgrip")),
    ]
    feed_lines = [("one", "Good-Grip;;"), ("one", "--;;")]
    assert_rows(
        run(
            "brand_daily_buzz",
            feed_files=FEED_FILES,
            feed_lines=feed_lines,
            tweets=tweets,
            rss_lines=rss_lines,
        ),
        [
            ("goodgrip", DAY, 2, 1),
            ("goodgrip", day(1), 1, 0),
            ("goodgrip", day(2), 0, 1),
        ],
    )


def test_offer_supplier_margins(run):
    feed_lines = [
        ("two", "60.0|1|x"),
        ("one", "x; 1 ;60,00"),
        ("one", "x;1;0"),
        ("one", "x;2;n/a"),
        ("one", "x;;5"),
    ]
    prices = [
        ("shop_a", 0, "50"),
        ("shop_a", 1, "80"),
        ("shop_a", 1, "75"),
        ("shop_b", 0, "59,99 €"),
    ]
    offers = [
        (shop, second(time), offer(ean="EAN: 1", price=price))
        for shop, time, price in prices
    ]
    offers += [("shop_a", NOON, offer(ean="2")), ("shop_a", NOON, offer(ean=""))]
    assert_rows(
        run(
            "offer_supplier_margins",
            feed_files=FEED_FILES,
            feed_lines=feed_lines,
            offer_lines=offers,
        ),
        [("1", "shop_a", Decimal("75.00"), Decimal("60.00"), "one", Decimal("15.00"))]
        + [
            ("1", "shop_b", Decimal("59.99"), Decimal("60.00"), "one", Decimal("-0.01"))
        ],
    )


def test_offer_price_comparison(run):
    prices = [
        ("1", "a", 0, "10"),
        ("1", "a", 1, "90"),
        ("1", "a", 1, "80"),
        ("1", "a", 2, "0"),
        ("1", "b", 0, "80,01 €"),
    ]
    prices += [
        ("2", "a", 0, "5"),
        ("2", "b", 0, "5.00"),
        ("3", "a", 0, "7"),
        ("3", "b", 0, "6"),
        ("3", "b", 1, "1.234,5"),
    ]
    prices += [
        ("4", "a", 0, "1"),
        ("4", "c", 0, "1"),
        ("", "a", 0, "1"),
        ("", "b", 0, "1"),
    ]
    offers = [
        (f"shop_{shop}", second(time), offer(ean=ean, price=price))
        for ean, shop, time, price in prices
    ]
    assert_rows(
        run("offer_price_comparison", offer_lines=offers),
        [
            ("1", 80, Decimal("80.01"), Decimal("-0.01"), "shop_a"),
            ("2", 5, 5, 0, "same"),
            ("3", 7, 6, 1, "shop_b"),
        ],
    )


def test_tyre_size_prices(run):
    cases = [
        ("205/55 R16", "a-b", "10"),
        ("205/55zr16 91V", "A B", "10"),
        ("205/55R16", "c", "10,01"),
    ]
    cases += [
        ("205/55 R16", "c", "99"),
        ("205/55 R16", "d", "0"),
        (" 205/55 R16", "d", "1"),
        ("195/65 R15", "c", "7"),
    ]
    offers = [
        ("shop_a", NOON, offer(size=size, brand=brand, price=price))
        for size, brand, price in cases
    ]
    expected = [(205, 55, 16, 4, 2, 10, 10.005, 99), (195, 65, 15, 1, 1, 7, 7.0, 7)]
    assert_rows(run("tyre_size_prices", offer_lines=offers), expected)


def test_news_top_words(run):
    duplicate_item = item(
        title="Zulu zulu ab", description="c &lt;bold&gt;été9x &lt;kept&#10;&gt;"
    )
    long_title_item = item(
        title=" ".join(f"ww{letter}" for letter in "abcdefghijklmnopqrstu"),
        rss_language="en",
    )
    rss_lines = [
        (DAY, duplicate_item),
        (day(1), duplicate_item),
        (DAY, item(title="ZULU", rss_category="")),
        (DAY, long_title_item),
        (DAY, "<item>cut"),
    ]
    expected = [("", "", 1, "zulu", 2), ("", "", 2, "kept", 1), ("", "", 3, "été", 1)]
    expected += [
        ("en", "", rank, f"ww{letter}", 1)
        for rank, letter in enumerate("abcdefghijklmnopqrst", 1)
    ]
    assert_rows(run("news_top_words", rss_lines=rss_lines), expected)


def test_news_shared_headlines(run):
    headlines = [
        (0, 'It\'s "Wet"', "wire"),
        (0, " it s\twet", "Wire"),
        (2, "IT S WET", "Alpha"),
        (5, "it s wet", ""),
    ]
    headlines += [
        (0, "alone", "wire"),
        (1, "alone", "wire"),
        (0, "''", "wire"),
        (0, "''", "post"),
    ]
    rss_lines = [
        (day(offset), item(title=title, rss_source=source))
        for offset, title, source in headlines
    ]
    assert_rows(
        run("news_shared_headlines", rss_lines=rss_lines),
        [("it s wet", 3, DAY, day(2), "Wire")],
    )


def test_hashtag_daily_top(run):
    tweets = [
        tweet(1, "abcdefghijZz"),
        tweet(1, "z"),
        tweet(2, ["z", None], created_ms=MIDNIGHT_MS - 1),
    ]
    tweets += [tweet(3, None), tweet(4, []), tweet(5, [None], created_ms=MIDNIGHT_MS)]
    expected = [
        (DAY, 1, "z", 2, 0.5),
        *((DAY, rank, tag, 1, 0.25) for rank, tag in enumerate("abcdefghi", 2)),
    ]
    assert_rows(run("hashtag_daily_top", tweets=tweets), expected)


def test_hashtag_spikes(run):
    tweets = make_tweets_for_day(
        0, range(7), ["equal", "expired"]
    ) + make_tweets_for_day(1, range(10, 16), ["above"])
    tweets += make_tweets_for_day(
        6, range(20, 23), ["too early"]
    ) + make_tweets_for_day(7, range(30, 33), ["equal", "Above", "new"])
    tweets += make_tweets_for_day(
        7, [40, 41, 41], ["few", "FEW"]
    ) + make_tweets_for_day(8, range(50, 53), ["expired"])
    expected = [
        ("above", day(7), 3, 6),
        ("new", day(7), 3, 0),
        ("expired", day(8), 3, 0),
    ]
    assert_rows(run("hashtag_spikes", tweets=tweets), expected)


def test_hashtag_top_related(run):
    tweets = [
        *make_tweets_for_day(0, [1, 2], "abcdefg"),
        tweet(3, "abc"),
        tweet(3, "DEFG"),
        *make_tweets_for_day(0, [4, 5], "bx"),
        tweet(6, None),
    ]
    result_df = run("hashtag_top_related", tweets=tweets)
    expected = [("a", rank, tag, 3, 1.0, 15 / 9) for rank, tag in enumerate("cdefg", 1)]
    expected += [("b", rank, tag, 3, 0.6, 1.0) for rank, tag in enumerate("acdef", 1)]
    assert_rows(result_df.filter("tag IN ('a', 'b', 'x')"), expected)


def test_search_monthly_summary(run):
    tweets = [
        tweet(1, "bb"),
        tweet(1, "b"),
        tweet(2, "A", user=None),
        tweet(3, None, user=2, file_day=day(21)),
    ]
    tweets += [
        tweet(1, [None], search_name="rain", file_day=day(22)),
        tweet(3, None, user=None, file_day=day(22)),
    ]
    assert_rows(
        run("search_monthly_summary", tweets=tweets),
        [("tyres", "2024-01", 4, 3, 2, 1, "a"), ("tyres", "2024-02", 1, 1, 0, 0, None)]
        + [("rain", "2024-02", 1, 1, 1, 1, None)],
    )


def test_tweet_capture_delays(run):
    tweets = [
        tweet(1),
        tweet(1, file_day=day(5)),
        tweet(1, search_name="rain", file_day=day(3)),
        tweet(2),
    ]
    tweets += [
        tweet(3, created_ms=MIDNIGHT_MS - 1, file_day=day(1)),
        tweet(4, created_ms=MIDNIGHT_MS),
    ]
    expected = [
        ("tyres", -1, 1, 0.25),
        ("tyres", 0, 2, 0.75),
        ("tyres", 1, 1, 1.0),
        ("rain", 3, 1, 1.0),
    ]
    assert_rows(run("tweet_capture_delays", tweets=tweets), expected)


def test_signal_threshold_backtest(run):
    boundary_rows = [
        make_signal_history_row(1, second(time), s1=15.0, s2=math.nan)
        for time in (0, 0, 1, 2, 9.999)
    ]
    null_rows = [
        make_signal_history_row(2, second(time), s1=None, s2=None)
        for time in (8, 9, 9.999, 10, 11)
    ]
    history = [
        *boundary_rows,
        *null_rows,
        *[make_signal_history_row(3, None, s1=None)] * 9,
    ]
    result_df = run(
        "signal_threshold_backtest",
        signal_history=history,
        signal_refs=NOMINAL_SIGNAL_REFS,
        signal_exclusions=[(2, 2)],
    )
    alert_counts = {
        (25, 2): 2,
        (25, 4): 1,
        (50, 2): 1,
        (75, 2): 1,
        (95, 2): 1,
        (125, 2): 1,
    }
    param_grid = [
        (pct, min_occurs) for pct in (25, 50, 75, 95, 125) for min_occurs in (2, 4, 8)
    ]
    assert_rows(
        result_df,
        [
            (*params, alert_counts.get(params, 0), alert_counts.get(params, 0))
            for params in param_grid
        ],
    )


def test_signal_hourly_stats(run):
    readings = [
        (0, 1.0),
        (0, 1.0),
        (0, 4.0),
        (1, math.nan),
        (1, math.nan),
        (3599.999, -math.inf),
        (3600, None),
    ]
    history = [
        *(
            make_signal_history_row(1, second(time), s1=value)
            for time, value in readings
        ),
        make_signal_history_row(1, None),
    ]
    result_df = run("signal_hourly_stats", signal_history=history)
    assert result_df.count() == 2 * 19
    assert_rows(
        result_df.filter("signal_no = 1"),
        [
            (1, NOON, 1, 2, 2, 1.0, 4.0, 2.5),
            (1, second(3600), 1, 0, 1, None, None, None),
        ],
    )


def test_machine_clock_report(run):
    event_times = [
        second(-600),
        second(-600.001),
        second(600),
        second(601),
        "2024-02-30 12:00:00.000",
    ]
    lines = [
        *((NOON, make_sensor_line(1, time)) for time in event_times),
        (NOON, make_sensor_line(2)),
        (NOON, "3,cut"),
    ]
    expected = [
        (1, 5, 1, 1, 1, -601.0, -0.24975, 600.001),
        (2, 1, 1, 0, 0, None, None, None),
    ]
    assert_rows(run("machine_clock_report", signal_lines=lines), expected)


def test_tweet_repost_cascades(run):
    def tweet_at(
        created_ms: int, tweet_id: int, text: str, screen_name: str | None = "bob"
    ) -> dict:
        return tweet(tweet_id, name=screen_name, text=text, created_ms=created_ms)

    tweets = [
        tweet_at(10, 1, "hi\n", "Ken"),
        tweet_at(30, 2, "hi\n", "ken"),
        tweet_at(30, 3, "hi\n", "ken"),
        tweet_at(35, 4, "hi\n", "Ken"),
    ]
    tweets += [
        tweet_at(5, 10, "RT @ken: hi\n"),
        tweet_at(29, 11, "RT @KEN: hi\n"),
        tweet_at(99, 11, "RT @ken: hi\n"),
    ]
    tweets += [
        tweet_at(30, 13, "RT @ken: hi\n"),
        tweet_at(40, 12, "RT @ken: hi\n", None),
        tweet_at(40, 14, "RT @ken: hi"),
    ]
    tweets += [
        tweet_at(50, 20, "me"),
        tweet_at(60, 21, "me"),
        tweet_at(60, 21, "RT @bob: me"),
        tweet_at(70, 22, " RT @bob: me"),
    ]
    expected_unmatched = [
        (tweet_id, "ken", None, None, None, None) for tweet_id in (10, 14)
    ]
    expected_matched = [
        (11, "KEN", 1, 19, 1, 1),
        (13, "ken", 3, 0, 1, 2),
        (12, "ken", 3, 10, 2, 2),
        (21, "bob", 20, 10, 1, 1),
    ]
    assert_rows(
        run("tweet_repost_cascades", tweets=tweets),
        expected_unmatched + expected_matched,
    )


def test_signal_resample(run):
    readings = [
        (-1.5, 0.0),
        (-1, None),
        (0, math.nan),
        (1, 2.0),
        (1, 5.0),
        (31, 35.0),
        (61.001, 0.0),
        (61.5, 0.0),
        (99, 7.0),
    ]
    history = [
        *(
            make_signal_history_row(1, second(time), s1=value)
            for time, value in readings
        ),
        make_signal_history_row(1, None),
    ]
    expected = [
        (-1, 1.0, 2.5),
        (0, 3.0, 2.5),
        (1, 5.0, 0.0),
        *((t, t + 4.0, 30.0) for t in range(2, 31)),
    ]
    expected += [(31, 35.0, 0.0), (99, 7.0, 0.0)]
    result_df = run("signal_resample", signal_history=history).filter("signal_no = 1")
    assert_rows(result_df, [(1, 1, second(time), *rest) for time, *rest in expected])


def test_signal_drift_report(run):
    history = [
        make_signal_history_row(1, None, s1=value, s2=-0.0, s3=None)
        for value in (1.0, 2.0, 2.0, 3.0, math.inf)
    ]
    lines = [
        (NOON, make_sensor_line(s1=value, s2=0, s4=11, s5=""))
        for value in (2, 4, "NaN", "bad")
    ]
    expected = [
        (1, 4, 2, 2.0, 3.0, 0.5),
        (2, 5, 3, 0.0, 0.0, 0.0),
        (3, 0, 3, None, 10.0, None),
    ]
    expected += [(4, 5, 3, 10.0, 11.0, 1.0), (5, 5, 0, 10.0, None, None)]
    result_df = run("signal_drift_report", signal_history=history, signal_lines=lines)
    assert_rows(result_df.filter("signal_no <= 5").drop("machine_id"), expected)
