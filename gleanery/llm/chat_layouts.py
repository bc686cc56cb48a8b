"""Normalise chat records with different layouts into canonical turns.

A record is a JSON object. Its *fingerprint* is a hash of the set of its nested field paths, such as
``messages[].role``. The fingerprint selects one of the declared layouts, which specifies how to extract the turns. To
support a new dataset, declare a `Layout`. `summarise_layouts` shows which fingerprints have no matching layout yet.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from types import MappingProxyType
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    isnull,
    length,
    lit,
    make_valid_utf8,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    transform,
)
from xxhash import xxh3_128_hexdigest

from gleanery.llm.batches import apply_row_udf
from gleanery.llm.rows import with_struct_fields
from gleanery.operators.joins import lookup_join
from gleanery.operators.sequences import with_running_total
from gleanery.workspace import materialize_with_count

MAPPED_TYPE = (
    "fingerprint string, layout string, turns array<struct<role: string, text: string>>"
)
ARRAY_WILDCARD = "[]"
# Maximum number of fingerprints cached per task. Records that use data as field names can each have a unique one.
MAX_CACHE_SIZE = 100_000


def _get_path_values(node: Any, path: str) -> list[Any]:
    """Return the non-null values at ``path``. ``[]`` matches every element of a list."""
    nodes = [node]
    for segment in filter(
        None, path.replace(ARRAY_WILDCARD, f".{ARRAY_WILDCARD}").split(".")
    ):
        if segment == ARRAY_WILDCARD:
            nodes = [
                element
                for parent in nodes
                if isinstance(parent, list)
                for element in parent
            ]
        else:
            nodes = [
                parent.get(segment) for parent in nodes if isinstance(parent, dict)
            ]
    return [value for value in nodes if value is not None]


def _join_path_values(node: Any, paths: Sequence[str]) -> str:
    values = (
        value
        for path in paths
        for value in _get_path_values(node, path)
        if not isinstance(value, list | dict)
    )
    texts = (value if isinstance(value, str) else json.dumps(value) for value in values)
    # JSON can contain unpaired surrogates, which cannot be encoded as UTF-8.
    return "\n\n".join(filter(None, texts)).encode(errors="replace").decode()


class TurnSpec(NamedTuple):
    """Specifies how to extract a single turn.

    :param text: paths whose non-empty values are joined with blank lines.
    :param role: a fixed role; if empty, the role is read from ``role_path``. ``aliases`` can remap the result.
    :param optional: whether to skip the turn when its text is empty.
    """

    text: tuple[str, ...]
    role: str = ""
    role_path: str = ""
    aliases: Mapping[str, str] = MappingProxyType({})
    optional: bool = False

    def read(self, node: Any) -> Iterator[tuple[str, str]]:
        role = self.role or _join_path_values(node, [self.role_path])
        text = _join_path_values(node, self.text)
        if text or not self.optional:
            yield self.aliases.get(role, role), text


class TurnListSpec(NamedTuple):
    """Specifies the turns to extract from each element of a list."""

    path: str
    turns: tuple[TurnSpec, ...]

    def read(self, node: Any) -> Iterator[tuple[str, str]]:
        for element in _get_path_values(node, self.path + ARRAY_WILDCARD):
            for turn_spec in self.turns:
                yield from turn_spec.read(element)


class Layout(NamedTuple):
    """Turn extraction rules for records that contain all the ``required`` paths."""

    name: str
    required: tuple[str, ...]
    steps: tuple[TurnSpec | TurnListSpec, ...]


SYSTEM_TURN = TurnSpec(("system",), "system", optional=True)

# Order matters: the first matching layout is used.
LAYOUTS = (
    Layout(
        "turns",
        ("turns[].role", "turns[].text"),
        (TurnListSpec("turns", (TurnSpec(("text",), role_path="role"),)),),
    ),
    Layout(
        "messages",
        ("messages[].role", "messages[].content"),
        (
            SYSTEM_TURN,
            TurnListSpec(
                "messages", (TurnSpec(("content", "content[].text"), role_path="role"),)
            ),
        ),
    ),
    Layout(
        "from_value",
        ("conversations[].from", "conversations[].value"),
        (
            SYSTEM_TURN,
            TurnListSpec(
                "conversations",
                (
                    TurnSpec(
                        ("value",),
                        role_path="from",
                        aliases={"human": "user", "gpt": "assistant"},
                    ),
                ),
            ),
        ),
    ),
    Layout(
        "instruction",
        ("instruction", "output"),
        (
            SYSTEM_TURN,
            TurnSpec(("instruction", "input"), "user"),
            TurnSpec(("output",), "assistant"),
        ),
    ),
    Layout(
        "instruction_response",
        ("instruction", "response"),
        (
            SYSTEM_TURN,
            TurnSpec(("instruction", "context"), "user"),
            TurnSpec(("response",), "assistant"),
        ),
    ),
    Layout(
        "prompt",
        ("prompt", "completion"),
        (
            SYSTEM_TURN,
            TurnSpec(("prompt",), "user"),
            TurnSpec(("completion",), "assistant"),
        ),
    ),
    Layout(
        "prompt_response",
        ("prompt", "response"),
        (
            SYSTEM_TURN,
            TurnListSpec(
                "history",
                (TurnSpec(("prompt",), "user"), TurnSpec(("response",), "assistant")),
            ),
            TurnSpec(("prompt",), "user"),
            TurnSpec(("response",), "assistant"),
        ),
    ),
)


def collect_field_paths(node: Any, path: str = "") -> set[str]:
    """Return the paths of all fields in a JSON value, including null and non-leaf fields."""
    if isinstance(node, list):
        return set().union(
            *(collect_field_paths(element, path + ARRAY_WILDCARD) for element in node)
        )
    if not isinstance(node, dict):
        return set()
    fields = {f"{path}.{name}" if path else name: value for name, value in node.items()}
    return set(fields).union(
        *(
            collect_field_paths(value, field_path)
            for field_path, value in fields.items()
        )
    )


class TurnMapper:
    """Converts records to canonical turns, caching the matching layout for each fingerprint."""

    def __init__(self, layouts: Sequence[Layout]):
        self._layouts, self._selected = layouts, {}

    def canonical_turns(
        self, record: str
    ) -> tuple[str | None, str | None, list[tuple[str, str]] | None]:
        """Return a record's fingerprint, layout name and turns, with None for any that cannot be determined."""
        try:
            node = json.loads(record)
            paths = collect_field_paths(node)
        except (ValueError, RecursionError):
            return None, None, None
        fingerprint = xxh3_128_hexdigest(json.dumps(sorted(paths)).encode())
        if fingerprint not in self._selected:
            if len(self._selected) == MAX_CACHE_SIZE:
                self._selected.clear()
            matching_layouts = (
                layout for layout in self._layouts if paths.issuperset(layout.required)
            )
            self._selected[fingerprint] = next(matching_layouts, None)
        if (layout := self._selected[fingerprint]) is None:
            return fingerprint, None, None
        return (
            fingerprint,
            layout.name,
            [turn for step in layout.steps for turn in step.read(node)],
        )


def record_text() -> Column:
    """Return ``record`` as valid UTF-8 so that Python can decode it, replacing null with an empty string."""
    return make_valid_utf8(coalesce(col("record"), lit("")))


def with_turns(records: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """Add the ``fingerprint``, matching ``layout`` name and extracted ``turns`` of each JSON ``record``.

    Null roles and texts become empty strings. Records that match no layout are kept, with null layout and turns.
    Records that are null or invalid JSON also get a null fingerprint.
    """
    return with_struct_fields(
        records,
        apply_row_udf(TurnMapper(layouts).canonical_turns, MAPPED_TYPE, record_text()),
    )


def summarise_layouts(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Return one row per ``fingerprint`` with its ``layout``, ``n_records`` and shortest record as an ``example``."""
    example = F.min(struct(length("record"), "record"))["record"]
    fingerprinted = with_turns(records.select("record"), layouts)
    return fingerprinted.groupBy("fingerprint", "layout").agg(
        count("*").alias("n_records"), example.alias("example")
    )


def records_from_rows(df: DataFrame, max_turns: int = 10_000) -> DataFrame:
    """Aggregate rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one JSON ``record`` per conversation.

    Each row is one turn, and duplicates are kept. Turns are sorted by turn number (nulls last), then by role and text.
    Rows with a null ``conv_id`` form one conversation. A conversation longer than ``max_turns`` is ranked across tasks
    and split into several records, so that no task has to hold all of it. These records are flagged with ``is_split``
    and numbered from 0 in ``part``.
    """
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    turn = struct(isnull("turn").alias("unnumbered"), "turn", role, text)
    turns = df.select(struct("conv_id").alias("key"), turn.alias("turn"))
    turn_counts = turns.groupBy("key").agg(count("*").alias("n_turns"))
    long_convs, n_long_convs = materialize_with_count(
        turn_counts.filter(col("n_turns") > max_turns)
    )

    def aggregate_turns(turns: DataFrame, part: Column, is_split: bool) -> DataFrame:
        ordered = transform(
            sort_array(collect_list("turn")),
            lambda turn: turn.dropFields("unnumbered", "turn"),
        )
        record = to_json(struct(ordered.alias("turns")))
        records = turns.groupBy("key", part.cast("long").alias("part")).agg(
            record.alias("record")
        )
        return records.select(
            "key.conv_id", "part", lit(is_split).alias("is_split"), "record"
        )

    if not n_long_convs:
        return aggregate_turns(turns, lit(0), False)
    short_df, long_df = (
        lookup_join(turns, long_convs, ["key"], how, "n_turns")
        for how in ("left_anti", "left_semi")
    )
    long_df = long_df.withColumn("origin", spark_partition_id())
    ranked_df = with_running_total(long_df, ["key"], ["turn", "origin"], lit(1))
    part = expr(f"(running_total - 1) div {max_turns}")
    return aggregate_turns(short_df, lit(0), False).union(
        aggregate_turns(ranked_df, part, True)
    )
