"""Tests for the text, product, date and time column expressions."""

import datetime
from decimal import Decimal

from pyspark.sql.functions import array, lit

from gleanery.functions import products, text, times
from gleanery.sources.lines import day_of_path
from gleanery.sources.news import parse_publication_day
from tests.support import DAY, evaluate_column_function, create_dataframe

NBSP = "\N{NO-BREAK SPACE}"


def assert_column_results(
    spark, column_fn, cases: dict, input_type: str = "string"
) -> None:
    assert evaluate_column_function(spark, cases, column_fn, input_type) == cases


def test_tweet_words(spark):
    cases = {
        "Fast, GRIP-tyres: #Wet @ann (it's 4x4!)": [
            "fast",
            "grip",
            "tyres",
            "wet",
            "ann",
            "it",
            "s",
            "x",
        ],
        "a;b c&d e_f \N{AUTOMOBILE} ÉTÉ ШИНА": [
            "a;b",
            "c&d",
            "e_f",
            "\N{AUTOMOBILE}",
            "été",
            "шина",
        ],
        f"a{NBSP}b\N{EM SPACE}c\x85d\N{LINE SEPARATOR}e\\f": [
            "a",
            "b",
            "c",
            "d",
            "e",
            "f",
        ],
        "see http://x.example gone\rtoo\nstays": ["see", "stays"],
        "see htt://x gone": ["see"],
        "see https://x.example kept": ["see", "https", "x", "example", "kept"],
        "HTTP://x kept": ["http", "x", "kept"],
        " 12 ": [],
        None: None,
    }
    assert_column_results(spark, text.tweet_words, cases)
    assert_column_results(
        spark,
        lambda line: text.tweet_words(line, strip_https=True),
        {"see https://x.example gone": ["see"]},
    )


def test_clean_tweet_text_halves_runs_of_spaces(spark):
    assert_column_results(
        spark,
        text.clean_tweet_text,
        {'"a"\t\r\nb': " a  b", "a     b": "a   b", "it's": "it s", None: None},
    )


def test_anchor_label(spark):
    cases = {
        '<a href="http://x.example" rel="nofollow">Desk &amp; Web</a>': "Desk &amp; Web",
        'via <a href="x">A\r</a>!': "via A\r!",
        '<a href="x">A</a> <a href="y">B</a>': "B",
        '<a href="x"></a>': '<a href="x"></a>',
        "web": "web",
    }
    assert_column_results(spark, text.anchor_label, cases)


def test_news_text_cleaning(spark):
    assert_column_results(
        spark,
        text.strip_html_tags,
        {"<p>a</p><br\r/>&amp;": "a&amp;", "<a\nb>c<i>": "<a\nb>c", "1 < 2": "1 < 2"},
    )
    assert_column_results(
        spark, text.clean_news_text, {"a\t\n'\"b\r": "a    b\r", None: None}
    )


def test_fingerprint_distinguishes_nulls_empty_values_and_positions(spark):
    rows = [
        (None, "a", None),
        ("a", None, None),
        ("", "a", None),
        ("", "a", []),
        ("", "a", [None]),
        ("", "a", [""]),
    ]
    digests = create_dataframe(
        spark, rows * 2, "a string, b string, c array<string>"
    ).select(text.fingerprint("a", "b", "c"))
    assert digests.distinct().count() == len(rows)


def test_strips_marketing_text(spark):
    cases = {
        f"PNEUMATICO{NBSP}Acme (MFS) NORDIC  Grip ": "Acme Grip",
        "Acme CON bordo\rdi protezione": "Acme",
        "Acme CON bordo\nGrip": "Acme CON bordo\nGrip",
        "Acme DOPPIE INDICAZIONI 90H *promo\n": "Acme 90H",
        "Acme SCTT": "Acme",
        "Acme SCT 2": "Acme SCT 2",
        "M(F)S pneumatico": "pneumatico",
        "COMPOUND": "",
        None: None,
    }
    assert_column_results(spark, products.without_sales_talk, cases)
    assert_column_results(
        spark,
        products.without_sales_prefix,
        {f"a PNEUMATICO{NBSP}b": "a b", "PNEUMATICO b": "PNEUMATICO b"},
    )


def test_parse_price(spark):
    cases = {
        "82,50 €": Decimal("82.5"),
        "7": Decimal(7),
        "1.234,50 €": None,
        "1,234": None,
        "7\n": None,
        "": None,
    }
    assert_column_results(
        spark,
        lambda price: products.parse_price(products.normalize_price_text(price)),
        cases,
    )


def test_normalizes_brands_article_codes_and_tyre_sizes(spark):
    assert_column_results(
        spark,
        products.feed_brand,
        {" Straße ": "STRASSE", f"a-b{NBSP}": f"A-B{NBSP}", "  ": ""},
    )
    assert_column_results(spark, products.shop_brand, {" good_grip-x": " GOOD GRIP X"})
    assert_column_results(
        spark,
        lambda code: products.normalize_article_code(code, "MPN"),
        {"mpn: a1 ": "A1", "MPN: ": "", "MPN:1": "MPN:1"},
    )
    sizes = {
        "205/55 R16 91V": [205, 55, 16],
        "225/40ZR18": [225, 40, 18],
        " 205/55 R16": [None] * 3,
    }
    assert_column_results(
        spark, lambda size: array(*products.parse_tyre_dimensions(size).values()), sizes
    )


def test_parse_publication_day(spark):
    cases = {
        "Mon, 01 Jan 2024 23:30:00 -0800": datetime.date(2024, 1, 1),
        "Fri, 5 JAN 2024 09:30:00 GMT": datetime.date(2024, 1, 5),
        "Thu, 29 feb 2024": datetime.date(2024, 2, 29),
        "Wed, 29 Feb 2023 09:30:00 GMT": None,
        "Mon, 01 Gen 2024 09:30:00 GMT": None,
        "2024-01-01T09:30:00Z": None,
        "Mon,    ": DAY,
        "": DAY,
        None: DAY,
    }
    assert_column_results(
        spark, lambda pub_date: parse_publication_day(pub_date, lit(DAY)), cases
    )


def test_day_of_path(spark):
    assert_column_results(
        spark,
        day_of_path,
        {
            "/a/2024/01/10.gz": DAY,
            "/a/2024/01/10": DAY,
            "/a/2024/13/10.gz": None,
            "/a.gz": None,
        },
    )


def test_days_and_intervals_ignore_session_time_zone(spark):
    days = {
        0: datetime.date(1970, 1, 1),
        -1: datetime.date(1969, 12, 31),
        86_399_999: datetime.date(1970, 1, 1),
    }
    assert_column_results(spark, times.utc_day, days, "bigint")

    # This hour does not exist in the session time zone because daylight saving time (DST) starts then.
    in_dst_gap = datetime.datetime(2024, 3, 10, 2, 30, 19, 999_999)
    before_epoch = datetime.datetime(1969, 12, 31, 23, 59, 51)
    interval_starts = {
        in_dst_gap: in_dst_gap.replace(second=10, microsecond=0),
        before_epoch: before_epoch.replace(second=50),
    }
    assert_column_results(
        spark, lambda ts: times.interval_start(ts, 10), interval_starts, "timestamp_ntz"
    )
    assert_column_results(
        spark,
        lambda ts: times.from_instant(times.to_instant(ts)),
        {in_dst_gap: in_dst_gap},
        "timestamp_ntz",
    )
