"""Test the JSON, XML and CSV parsers against the Python standard library. All malformed lines are synthetic."""

import csv
import io
import json
import random
from xml.etree import ElementTree

import pytest
from pyspark.sql.functions import size
from pyspark.sql.types import DataType

from gleanery.functions.records import (
    parse_csv_fields,
    parse_json_object,
    parse_strict_json_object,
    parse_xml_children,
)
from tests.support import evaluate_column_function

SCHEMA = "id bigint, text string, user struct<name: string>, tags array<struct<text: string>>"

NON_SINGLE_OBJECT_LINES = [
    "",
    "  ",
    "null",
    "17",
    '"text"',
    "[]",
    '[{"id": 1}]',
    '{"id": 1',
    '{"id": 1}}',
    '{"id": 1} trailing',
    '{"id": 1}{"id": 2}',
    '{"id": 1},{"id": 2}',
    '{"id": 1},',
    '{"id": 1}],"x":[1',
    '{"id": 1}],"complete":true} junk',
    '{"id": 1},{}],"x":[{}',
    '{"id": 1},null]} junk',
    '{}],"records":[{"id": 1}',
    '{"id": 1,}',
    "{'id': 1}",
    "{id: 1}",
    '{"other": NaN}',
    '{"text": "raw\ttab"}',
    r'{"text": "\x"}',
    "503 Service Unavailable",
]

TYPE_MISMATCH_LINES = [
    '{"id": "1"}',
    '{"id": ""}',
    '{"id": 1.5}',
    '{"id": true}',
    '{"id": 99999999999999999999}',
    '{"text": 5}',
    '{"text": -1.5e300}',
    '{"text": 1e999}',
    '{"text": false}',
    '{"text": ["a"]}',
    '{"text": {"a": 1}}',
    '{"user": "ann"}',
    '{"user": ""}',
    '{"user": []}',
    '{"user": {"name": 5}}',
    '{"tags": "a"}',
    '{"tags": {"text": "a"}}',
    '{"tags": ["a"]}',
    '{"tags": [{"text": "a"}, {"text": 7}]}',
]


def test_json_must_be_exactly_one_object(spark):
    actual = evaluate_column_function(
        spark,
        NON_SINGLE_OBJECT_LINES,
        lambda line: parse_json_object(line, DataType.fromDDL(SCHEMA)),
    )
    assert actual == dict.fromkeys(NON_SINGLE_OBJECT_LINES)


def test_strict_json_fields_must_match_schema_types(spark):
    lines = TYPE_MISMATCH_LINES + NON_SINGLE_OBJECT_LINES
    actual = evaluate_column_function(
        spark,
        lines,
        lambda line: parse_strict_json_object(line, DataType.fromDDL(SCHEMA)),
    )
    assert actual == dict.fromkeys(lines)


def test_strict_json_accepts_strings_resembling_other_types(spark):
    texts = ["5", "true", "[1]", '{"a": 1}', "null", "", " ", "é\n\N{AUTOMOBILE}", None]
    text_by_line = {
        json.dumps(
            {"extra": [1], "text": text, "id": 2**62 + 1, "tags": [None, {}]}
        ): text
        for text in texts
    }
    actual = evaluate_column_function(
        spark,
        text_by_line,
        lambda line: parse_strict_json_object(line, DataType.fromDDL(SCHEMA)),
    )
    assert actual == {
        line: (2**62 + 1, text, None, [None, (None,)])
        for line, text in text_by_line.items()
    }


XML_LINES = [
    "",
    "<item/>",
    "<item></item>",
    " <item><a>x</a></item> ",
    '<?xml version="1.0"?><item><a>x</a></item>',
    "<other><a>x</a></other>",
    "<item><a>x</a></item><!-- done -->",
    "<item><a>x</a></item>trailing",
    "<item><a>x</a></item><item><a>y</a></item>",
    "<item><a>x</a></item><item/>",
    "<item><a>x</a></item></item>",
    "<item/><item/>",
    "leading<item><a>x</a></item>",
    "<item><a>x</b></item>",
    "<item><A>x</A></item>",
    "<item><A id='1'>x</A ><a><![CDATA[<A>y</A>]]></a><B/></item>",
    "<item><c><a>deep</a></c></item>",
    "<item>loose<a>x</a>text</item>",
    '<item lang="en"><a href="x>y">x</a><b rel="z"/></item>',
    "<item><a x=1>x</a></item>",
    "<item><c>&nbsp;</c></item>",
    "<item><a>&#0;</a></item>",
    "<item><a>\x01</a></item>",
    "<item><a>null</a><b>NULL</b></item>",
    "<item><a>" + "long <i>text</i> " * 3000 + "</a></item>",
]

XML_FRAGMENTS = [
    *(
        "word",
        " ",
        "\t",
        "é\N{AUTOMOBILE}",
        "'\"",
        ">",
        "]",
        "&lt;p&gt;",
        "&amp;amp;",
        "&#10;",
        "&#13;",
        "&#xA0;",
    ),
    *(
        "<![CDATA[<p>raw &amp; </p>]]>",
        "<![CDATA[a]b]]>",
        "<![CDATA[]]>",
        "<![CDATA[</item>]]>",
    ),
    *("<i>inner</i>", "<br/>", "<a>inner</a>", "<!-- <b> -->", "<?note <b>?>"),
]


def _generate_random_xml(rng: random.Random) -> str:
    def generate_child() -> str:
        tag = rng.choice("abc")
        content = "".join(rng.choices(XML_FRAGMENTS, k=rng.choice([0, 1, 1, 2, 3])))
        return (
            f"<{tag}>{content}</{tag}>"
            if content or rng.random() < 0.5
            else f"<{tag}/>"
        )

    line = f"<item>{''.join(generate_child() for _ in range(rng.randrange(4)))}</item>"
    offset = rng.randrange(len(line))
    return rng.choice(
        [line] * 6
        + [
            line[:offset],
            line[:offset] + "&" + line[offset:],
            line[:offset] + line[offset + 1 :],
        ]
    )


def _parse_child_texts(line: str):
    try:
        root = ElementTree.fromstring(line)
    except ElementTree.ParseError:
        return None
    return root.findtext("a"), root.findtext("b")


def test_xml_parsing_matches_standard_library(spark):
    rng = random.Random(1)
    lines = XML_LINES + [_generate_random_xml(rng) for _ in range(3000)]
    actual = evaluate_column_function(
        spark, lines, lambda line: parse_xml_children(line, ["a", "b"])
    )
    assert [
        (line, actual[line], _parse_child_texts(line))
        for line in actual
        if actual[line] != _parse_child_texts(line)
    ] == []


@pytest.mark.parametrize("separator", ";|\t,^")
def test_csv_round_trip(spark, separator):
    rng = random.Random(2)
    fields_by_line = {}
    for _ in range(300):
        chars = ["a", " ", '"', separator, "\\", "ü"]
        fields = [
            "".join(rng.choices(chars, k=rng.randrange(4)))
            for _ in range(rng.randrange(1, 6))
        ]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(
            buffer, delimiter=separator, quoting=quoting, lineterminator=""
        ).writerow(fields)
        fields_by_line[buffer.getvalue()] = fields
    assert (
        evaluate_column_function(
            spark, fields_by_line, lambda line: parse_csv_fields(line, separator)
        )
        == fields_by_line
    )


def test_csv_splits_fields_with_unbalanced_quotes(spark):
    assert evaluate_column_function(
        spark, ['a;"b;c', '16";b'], lambda line: size(parse_csv_fields(line, ";"))
    ) == {'a;"b;c': 3, '16";b': 2}
