"""Cleaning and tokenization of tweet and news text.

The ``(?d)`` regex flag makes line feed the only line terminator, so a dot also matches carriage returns.
Character classes list their members explicitly: Java checks those with one table lookup but tests ranges one by one.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    split,
    struct,
    to_json,
    unhex,
)

# Unicode White_Space characters, for use inside a regex character class.
WHITE_SPACE = r"\t\n\x0B\f\r\x85\p{Z}"

# Patterns that define report output: non-whitespace word delimiters, a URL plus the rest of its
# line (excluding and including HTTPS), a client's HTML anchor, and an HTML tag.
WORD_DELIMITERS = r"""!"#'(),\-./0123456789:?@\\"""
LINK_TAIL = r"(?d)http?://.+"
ANY_LINK_TAIL = r"(?d)htt(?:ps?)?://.+"
HTML_ANCHOR = r"(?d)<a href=.+>(.+)</a>"
HTML_TAG = r"<[^>\n]*+>"


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only ASCII whitespace."""
    return ~line.rlike(r"\S")


def trim_white_space(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace, including no-break spaces."""
    return regexp_replace(
        text, rf"^[{WHITE_SPACE}]+|(?<![{WHITE_SPACE}])[{WHITE_SPACE}]++\z", ""
    )


def replace_line_breaks(text: Column) -> Column:
    """Replace each line feed and carriage return with a space."""
    return regexp_replace(text, r"[\n\r]", " ")


def strip_html_tags(text: Column) -> Column:
    """Remove single-line HTML tags. HTML entities are left unchanged."""
    return regexp_replace(text, HTML_TAG, "")


def clean_news_text(text: Column) -> Column:
    """Replace each tab, line feed and ASCII quote with a space."""
    return regexp_replace(text, r"""[\t\n'"]""", " ")


def clean_tweet_text(text: Column) -> Column:
    """Replace each tab, line break and ASCII quote with a space, then replace each pair of spaces with one."""
    return replace(regexp_replace(text, r"""[\t\n\r'"]""", " "), lit("  "), lit(" "))


def anchor_label(html: Column) -> Column:
    """Replace an HTML anchor with its link text. Input without an anchor is left unchanged."""
    return regexp_replace(html, HTML_ANCHOR, "$1")


def tweet_words(text: Column, strip_https: bool = False) -> Column:
    """Tokenize a tweet into lowercase words, preserving order and duplicates.

    An ``http://`` URL is removed along with the rest of its line. ``strip_https`` extends this to HTTPS URLs.
    """
    without_links = regexp_replace(
        text, ANY_LINK_TAIL if strip_https else LINK_TAIL, ""
    )
    return array_remove(
        split(lower(without_links), f"[{WORD_DELIMITERS}{WHITE_SPACE}]+"), ""
    )


def tokenize_words(text: Column, min_length: int = 1) -> Column:
    """Extract lowercase tokens of at least ``min_length`` Unicode letters, preserving order and duplicates."""
    return regexp_extract_all(lower(text), lit(rf"\p{{L}}{{{min_length},}}"), 0)


def fingerprint(*columns: Column | str) -> Column:
    """Compute a 32-byte SHA-256 digest to shuffle in place of wide columns. Null and empty values hash differently."""
    return unhex(sha2(to_json(struct(*columns)), 256))
