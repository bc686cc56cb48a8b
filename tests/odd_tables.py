"""Small synthetic tables made up mostly of edge cases: nulls, empty values, ties, duplicates and extreme values."""

import json
import math
import random

from tests.support import (
    DAY_MS,
    NOON_MS,
    day,
    item,
    second,
    make_sensor_line,
    make_signal_history_row,
)

NBSP = "\N{NO-BREAK SPACE}"

# The last two names sort in opposite orders by code point and by UTF-16 code unit.
NAMES = [None, "", " ", "al", "ann", "Ann", "ann ", "ÉTÉ", "a\tb\nc"]
NAMES += ["\N{HALFWIDTH WHITE CIRCLE}xy", "\N{AUTOMOBILE}xy"]
TEXTS = [
    *NAMES,
    "null",
    "[1]",
    "wet  grip 'x' \"y\"",
    f"wet{NBSP}grip http://x.example a\r\nacme;",
    "ШИНА " * 3000,
]
TAGS = [*NAMES, "acme", "Good_Grip"]
BRANDS = [
    None,
    "",
    "  ",
    "acme",
    " ACME ",
    "acne",
    "good-grip",
    "Good_Grip",
    "good grip",
    "-",
    f"acme{NBSP}",
]
PRICES = [
    None,
    "",
    "0",
    "80",
    "80,5 €",
    "79.99",
    "1.234,50 €",
    "9999999999,99 €",
    "12345678901",
    "-5",
    "80 € €",
]
DATES = [
    None,
    "",
    "Mon, 01 Jan 2024 09:30",
    "Fri, 5 jan 2024 09:30",
    "Mon, 31 Feb 2024",
    "2024-01-01",
]
IDS = [0, -1, 1, 2, 3, 2**63 - 1, -(2**63)]


def _generate_tweet(choice) -> dict:
    def generate_entities(
        field: str, values: list, **extra_fields: list
    ) -> list | None:
        def generate_entity() -> dict:
            return {"start_pos": choice([None, 1]), field: choice(values)} | {
                name: choice(extra_fields[name]) for name in extra_fields
            }

        return choice(
            [
                None,
                [],
                [None],
                *([generate_entity() for _ in range(size)] for size in (1, 2, 4)),
            ]
        )

    author = {"id": choice([None, *IDS]), "followers": choice([None, -1, 5])}
    author |= {
        field: choice(NAMES)
        for field in ("name", "screen_name", "location", "description")
    }
    return {
        "tweet_id": choice([*IDS, *range(10, 90)]),
        "created_ms": choice(
            [
                -1,
                0,
                *(
                    NOON_MS + half_days * DAY_MS // 2 - choice([0, 1])
                    for half_days in range(-5, 3)
                ),
            ]
        ),
        "author": choice([None, {}, author, author]),
        "text": choice(TEXTS),
        "source": choice(
            [
                None,
                "web",
                '<a href="x">Desk</a>',
                '<a href="x">a\nb</a>',
                "<a href=x></a>",
            ]
        ),
        "lang": choice(NAMES),
        "reply_to": choice(NAMES),
        "hashtags": generate_entities("text", TAGS),
        "mentions": generate_entities("screen_name", NAMES, id=[None, *IDS]),
        "media": generate_entities("url", NAMES),
        "search_name": choice(["tyres", "Tyres", "a/b=c", ""]),
        "file_day": day(choice([-40, -8, -1, 0, 1, 2, 3])),
    }


def _generate_capture_line(choice) -> str:
    tweet = _generate_tweet(choice)
    author = tweet["author"]
    payload = {
        "id": choice([tweet["tweet_id"]] * 9 + [None, "1"]),
        "createdAt": tweet["created_ms"],
        "user": author
        and {
            "id": author["id"],
            "screenName": author["screen_name"],
            "location": author["location"],
        },
        "text": choice([tweet["text"]] * 9 + [7]),
        "source": tweet["source"],
        "lang": tweet["lang"],
        "hashtagEntities": tweet["hashtags"],
    }
    line = json.dumps(payload, ensure_ascii=choice([True, False]))
    return choice(
        [line] * 12 + [f" {line}\t", line[:-1], f"[{line}]", line + line, " \t", NBSP]
    )


def _generate_news_line(choice) -> str:
    elements = {
        "title": choice(
            [
                None,
                "",
                " ",
                "Good  'Grip' wins",
                f"good{NBSP}grip wins",
                "good - grip",
                "ACME&#10;acme",
            ]
        ),
        "link": choice([None, "", " ", "a", "A", "b", "c"]),
        "description": choice(
            [
                None,
                "",
                "&lt;p&gt;",
                "&lt;a&#10;b&gt;wet&lt;i&gt;grip",
                "<![CDATA[<b>été</b>&amp;]]>",
            ]
        ),
        "pubDate": choice(DATES),
        **{
            name: choice([None, "", "x", "X", " x"])
            for name in ("rss_source", "rss_language", "rss_category")
        },
    }
    line = item(**{name: text for name, text in elements.items() if text is not None})
    return choice([line] * 10 + ["", line[:-3], line + "more"])


def _generate_offer_line(choice) -> str:
    payload = {
        "id": choice([None, "", " ", "MPN: ", "mpn: a", "A ", "b", "c", "1"]),
        "ean": choice([None, "", "EAN: ", "EAN: 1", " 1", "2"]),
        "brand": choice(BRANDS),
        "size": choice(
            [
                None,
                "",
                " ",
                "205/55 R16 xl",
                "205/55zr16 MFS",
                "000/00R00",
                "195/65 R15 Rinnovati",
            ]
        ),
        "price": choice(PRICES),
        "description": choice([None, "", "estivi", "invernali", "RINNOVATI"]),
        "product": choice(
            [None, "", f"PNEUMATICO{NBSP}(X) SCT\n", "a CON b *c", f"{NBSP}a  b"]
        ),
    }
    return choice(
        [json.dumps(payload)] * 12 + ["", "{}", "null", json.dumps(payload)[:-1]]
    )


def _generate_feed_line(choice) -> tuple[str, str]:
    feed, separator = choice([("a", ";"), ("B", "|"), ("c", "\t"), ("unknown", ";")])
    fields = [
        choice(BRANDS),
        choice(PRICES),
        choice(["1", "2", None]),
        choice(["5", "1234567890"]),
        "more",
    ][: choice(range(6))]
    csv_fields = (
        choice([field, f'"{field}"', f'"{field}{separator}"""']) if field else ""
        for field in fields
    )
    return feed, separator.join(csv_fields)


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate edge-case rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice

    def generate_with_duplicates(row_factory, n_rows: int = 400) -> list:
        rows = [row_factory() for _ in range(n_rows)]
        return rows + rng.choices(rows[:40], k=n_rows // 3)

    def generate_numbered_rows(row_factory, n_rows: int = 400) -> list[tuple]:
        return [
            (i - 5, *row)
            for i, row in enumerate(generate_with_duplicates(row_factory, n_rows))
        ]

    def generate_timestamp():
        return second(
            choice([0, 9.999999, 10, 11, 12, 13, 40, 70, 130.000001, 3600, -86_400])
        )

    def generate_sensor_line() -> str:
        values = ["", "NaN", "0.5", "19.5", "-0", "+1e2", "1e999", "10"]
        machine_id = choice([1, "001", "9" * 18])
        timestamp = choice(["", generate_timestamp(), generate_timestamp()])
        line = make_sensor_line(
            machine_id, timestamp, s1=choice(values), s2="", s19=choice(values)
        )
        return choice([line] * 9 + [line + ",", "", line + " ", line[:-4]])

    def generate_history_row() -> tuple:
        values = [None, math.nan, math.inf, -math.inf, 0.0, 0.5, 19.5, 7.25, -1e6]
        signals = {f"s{signal_no}": choice(values) for signal_no in (1, 3, 4, 19)}
        return make_signal_history_row(
            choice([1, 1, -1, 2**63 - 1]),
            choice([None, generate_timestamp(), generate_timestamp()]),
            s2=None,
            **signals,
        )

    header = ["Hersteller", "Preis", "EAN", "Bestand"]
    return {
        "tweets": generate_with_duplicates(lambda: _generate_tweet(choice)),
        "tweet_lines": generate_numbered_rows(
            lambda: (
                choice(["tyres", "a/b=c", ""]),
                day(choice([-1, 0, 3])),
                _generate_capture_line(choice),
            )
        ),
        "rss_lines": generate_numbered_rows(
            lambda: (day(choice([-9, -7, -1, 0])), _generate_news_line(choice))
        ),
        "feed_files": [
            (feed, separator, separator.join(header))
            for feed, separator in zip("aBcd", ";|\t;")
        ],
        "feed_lines": generate_numbered_rows(lambda: _generate_feed_line(choice)),
        "offer_lines": generate_numbered_rows(
            lambda: (
                choice(["shop_a", "shop_b", "shop_b", "other"]),
                generate_timestamp(),
                _generate_offer_line(choice),
            ),
            1500,
        ),
        "signal_lines": generate_numbered_rows(
            lambda: (generate_timestamp(), generate_sensor_line())
        ),
        "signal_history": generate_with_duplicates(generate_history_row),
        "signal_refs": [
            (0, 1.0),
            (1, 10.0),
            (2, 10.0),
            (3, -10.0),
            (4, 0.0),
            (20, 1.0),
        ],
        "signal_exclusions": [(1, 3), (1, 3), (1, 0), (-1, 2), (5, 99)],
    }
