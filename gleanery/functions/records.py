"""Parsers for single-line JSON, XML and CSV records.

Spark's parsers stop after the first record and ignore trailing content. To detect it, the JSON and XML
parsers here add a sentinel that is only reached if the record spans the entire line.
"""

import secrets
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    exists,
    from_json,
    from_xml,
    get,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    schema_of_variant,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

_CORRUPT_RECORD_COLUMN = "parser_error"
_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
_XML_OPTIONS = {
    "ignoreSurroundingSpaces": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

# Envelope field name. Randomized so that an input line cannot close the envelope and inject another.
_SENTINEL = f"seal_{secrets.token_hex(8)}"

# Matches a JSON array, object, boolean or number that Spark has coerced to a string.
_NON_STRING_JSON_PATTERN = (
    r"^(?:[\[{]|(?:true|false|\"?-?(?:Infinity|[0-9][0-9.eE+-]*)\"?)\z)"
)

# Marks the start of a nested element. This is a Unicode noncharacter, reserved for internal use.
_CHILD_MARK = chr(0xFDD0)
_UNTIL_START_TAG = (
    r"(?:[^<]++|</|<!\[CDATA\[.*?(?:]]>|\z)|<!--.*?(?:-->|\z)|<\?.*?(?:\?>|\z)|<!)*+"
)
_BETWEEN_START_TAGS = rf"(?s)(?:^{_UNTIL_START_TAG}|\G(?!^))<{_UNTIL_START_TAG}(?=<)"
_AFTER_ROOT = r"(?:[ \t\r\n]++|<!--.*?-->|<\?.*?\?>)*+\z"
_LAST_END_TAG = rf"(?s)</[^<>]++>{_AFTER_ROOT}"
_EMPTY_ROOT = rf"(?s)^{_UNTIL_START_TAG}<[^<>]+/>{_AFTER_ROOT}"


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if it is referenced multiple times."""
    return transform(array(value), func)[0]


def parse_json_object(line: Column, schema: StructType | MapType) -> Column:
    """Parse a line as JSON, returning null unless it is exactly one object matching ``schema``.

    Non-string values in string fields are coerced to their JSON text; `parse_strict_json_object` rejects them.
    Use a map of strings as the schema to accept arbitrary field names.
    """
    is_struct = isinstance(schema, StructType)
    element_schema = (
        StructType([*schema, StructField(_SENTINEL, StringType())])
        if is_struct
        else schema
    )
    envelope_schema = (
        StructType()
        .add(_SENTINEL, ArrayType(element_schema))
        .add(_CORRUPT_RECORD_COLUMN, "string")
    )
    wrapped_line = concat(
        lit(f'{{"{_SENTINEL}":['), line, lit(f',{{"{_SENTINEL}":"end"}}]}}')
    )

    def extract_record(parsed: Column) -> Column:
        record = get(parsed[_SENTINEL], 0)
        sentinel_record = get(parsed[_SENTINEL], 1)
        is_valid = (
            parsed[_CORRUPT_RECORD_COLUMN].isNull()
            & sentinel_record[_SENTINEL].isNotNull()
        )
        return when(is_valid, record.dropFields(_SENTINEL) if is_struct else record)

    return _bind_once(
        from_json(wrapped_line, envelope_schema, _JSON_OPTIONS), extract_record
    )


def parse_strict_json_object(line: Column, schema: StructType) -> Column:
    """Parse like `parse_json_object`, but also return null if a string field contains a non-string value.

    A line is reparsed to verify its types only if one of its strings looks like another JSON type.
    """
    has_type_mismatch = _bind_once(
        parse_json_object(line, _strings_as_variants(schema)),
        lambda record: _any_string_matches(
            record,
            schema,
            lambda value: ~schema_of_variant(value).isin("STRING", "VOID"),
        ),
    )

    def validate_types(record: Column) -> Column:
        needs_type_check = _any_string_matches(
            record, schema, lambda text: text.rlike(_NON_STRING_JSON_PATTERN)
        )
        return when(~(needs_type_check & has_type_mismatch), record)

    return _bind_once(parse_json_object(line, schema), validate_types)


def _strings_as_variants(dtype: DataType) -> DataType:
    if isinstance(dtype, StructType):
        return StructType(
            [
                StructField(field.name, _strings_as_variants(field.dataType))
                for field in dtype
            ]
        )
    if isinstance(dtype, ArrayType):
        return ArrayType(_strings_as_variants(dtype.elementType))
    return VariantType() if isinstance(dtype, StringType) else dtype


def _any_string_matches(
    value: Column, dtype: DataType, predicate: Callable[[Column], Column]
) -> Column:
    """Check whether any part of ``value`` that ``dtype`` declares as a string satisfies ``predicate``. Never null."""
    found = lit(False)
    if isinstance(dtype, StringType):
        return coalesce(predicate(value), found)
    if isinstance(dtype, ArrayType):
        return coalesce(
            exists(
                value,
                lambda item: _any_string_matches(item, dtype.elementType, predicate),
            ),
            found,
        )
    if isinstance(dtype, StructType):
        for field in dtype:
            if not isinstance(field.dataType, NumericType):
                found |= _any_string_matches(
                    value[field.name], field.dataType, predicate
                )
    return found


def _is_flat_xml(line: Column, tag_pattern: str) -> Column:
    """Check whether the root element spans the line and each child contains only text or one CDATA section."""
    name_pattern = rf"(?:{tag_pattern}|(?!(?i:{tag_pattern})\b)\w+)"
    content_pattern = r"(?:<!\[CDATA\[(?>[^\]]*)]]>|(?>[^<]*))"
    return line.rlike(
        rf"^<(\w+)>(?:<{name_pattern}(?:/>|>{content_pattern}</\w+>))*+</\1>\z"
    )


def _add_xml_markers(line: Column, tag_pattern: str) -> Column:
    """Insert a marker before each nested element and an ``end_of_line`` sentinel before the last closing tag.

    Spark would match ``<Title>`` to ``<title>``, so a tag name that differs from a requested one only by case
    is doubled to keep the two distinct.
    """
    non_tag_pattern = r"<!\[CDATA\[.*?(?:]]>|\z)|<!--.*?(?:-->|\z)|<\?.*?(?:\?>|\z)"
    case_mismatch_pattern = (
        rf"(?!(?:{tag_pattern})[\s/>])((?i:{tag_pattern}))(?=[\s/>])"
    )
    line = regexp_replace(
        line, rf"(?s)({non_tag_pattern})|(</?){case_mismatch_pattern}", "$1$2$3$3"
    )
    line = regexp_replace(line, _BETWEEN_START_TAGS, "$0" + _CHILD_MARK)
    return regexp_replace(line, _LAST_END_TAG, "<end_of_line/>$0")


def parse_xml_children(line: Column, tags: Sequence[str]) -> Column:
    """Return a struct with the text of the root's first child for each tag, or null if the XML is malformed.

    Text is decoded, left untrimmed and truncated at the first nested element. A missing child yields null
    and an empty one ``''``. Nearly all lines are flat and skip marker insertion, which costs more than parsing.
    """
    tag_pattern = "|".join(tags)
    marked_line = _add_xml_markers(line, tag_pattern)
    schema = ", ".join(
        [
            *(f"`{tag}` array<string>" for tag in tags),
            "end_of_line string",
            f"{_CORRUPT_RECORD_COLUMN} string",
        ]
    )

    def extract_child_texts(root: Column, is_flat: Column) -> Column:
        is_fully_parsed = (
            is_flat | root["end_of_line"].isNotNull() | line.rlike(_EMPTY_ROOT)
        )
        texts = (
            substring_index(get(root[tag], 0), _CHILD_MARK + "<", 1).alias(tag)
            for tag in tags
        )
        return when(
            root[_CORRUPT_RECORD_COLUMN].isNull() & is_fully_parsed, struct(*texts)
        )

    def parse_line(is_flat: Column) -> Column:
        parsed = from_xml(
            when(is_flat, line).otherwise(marked_line), schema, _XML_OPTIONS
        )
        return _bind_once(parsed, lambda root: extract_child_texts(root, is_flat))

    return _bind_once(_is_flat_xml(line, tag_pattern), parse_line)


def parse_csv_fields(line: Column, separator: str) -> Column:
    """Split a CSV line into an array of strings. Fields may be double-quoted, with ``""`` as an escaped quote.

    ``from_csv`` pads or truncates records to fit its schema, so it cannot report the original field count.
    """
    escaped_sep = separator if separator.isalnum() else "\\" + separator
    pattern = f'("(?:[^"]++|"")*+"|[^{escaped_sep}]*+){escaped_sep}'
    raw_fields = regexp_extract_all(concat(line, lit(separator)), lit(pattern), 1)

    def unquote(field: Column) -> Column:
        unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(field.like('"%"'), unescaped).otherwise(field)

    return when(line.contains('"'), transform(raw_fields, unquote)).otherwise(
        split(line, escaped_sep)
    )
