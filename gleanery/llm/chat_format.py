"""Render canonical turns as training text with a loss mask, and parse that text back into turns."""

import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from gleanery.llm.batches import apply_row_udf, iter_slices
from gleanery.llm.chat_layouts import (
    LAYOUTS,
    MAPPED_TYPE,
    Layout,
    TurnMapper,
    record_text,
)
from gleanery.llm.rows import with_struct_fields

ESCAPE = "\N{SYMBOL FOR ESCAPE}"
# Control strings of widely used chat models, which a tokenizer might turn into special tokens.
RESERVED_TOKENS = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

AUDIT_SCHEMA = """
    conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint
"""
AUDIT_BATCH_ROWS = 1000


class ChatTemplate:
    """Renders a turn as ``role_start``, the role, ``role_end``, a newline, the text, ``turn_end`` and a newline.

    Markers and ``reserved`` strings inside a role or text are escaped by inserting `ESCAPE` after their first
    character. Existing `ESCAPE` characters are doubled, so escaping is always reversible.
    """

    def __init__(
        self,
        role_start: str = "<|",
        role_end: str = "|>",
        turn_end: str = "</s>",
        reserved: Sequence[str] = RESERVED_TOKENS,
        loss_roles: Sequence[str] = ("assistant",),
    ):
        control_tokens = (role_start, role_end, turn_end, *reserved)
        if any(len(token) < 2 or ESCAPE in token for token in control_tokens):
            raise ValueError(
                "a control string needs two characters or more, and must not hold the escape character"
            )
        self.role_start = role_start
        self.role_end = role_end
        self.turn_end = turn_end
        self.loss_roles = loss_roles
        first_char_patterns = (
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in control_tokens
        )
        self._unsafe = re.compile("|".join([ESCAPE, *first_char_patterns]))
        self._turn = re.compile(
            "(?s){}(.*?){}\n(.*?){}\n".format(*map(re.escape, control_tokens[:3]))
        )

    def escape(self, text: str, marker: str) -> str:
        """Escape control strings in ``text``, including any that would extend into the ``marker`` that follows it."""
        escaped = self._unsafe.sub(
            lambda match: match[0] + ESCAPE * (match.start() < len(text)), text + marker
        )
        return escaped.removesuffix(marker)

    @staticmethod
    def unescape(text: str) -> str:
        """Restore the original text from the output of `escape`."""
        return re.sub(f"{ESCAPE}({ESCAPE}?)", r"\1", text)

    def render(
        self, turns: Iterable[tuple[str, str]]
    ) -> tuple[str, list[tuple[int, int]]]:
        """Return the formatted text and its loss spans, as half-open ranges of code points."""
        rendered_turns, loss_spans, offset = [], [], 0
        for role, text in turns:
            header = (
                f"{self.role_start}{self.escape(role, self.role_end)}{self.role_end}\n"
            )
            body = self.escape(text, self.turn_end)
            if role in self.loss_roles:
                loss_spans.append(
                    (offset + len(header), offset + len(header) + len(body))
                )
            rendered_turns.append(f"{header}{body}{self.turn_end}\n")
            offset += len(rendered_turns[-1])
        return "".join(rendered_turns), loss_spans

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse text produced by `render` back into the original turns."""
        return [
            (self.unescape(role), self.unescape(text))
            for role, text in self._turn.findall(formatted)
        ]


DEFAULT_TEMPLATE = ChatTemplate()


def format_chats(
    records: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    layouts: Sequence[Layout] = LAYOUTS,
) -> DataFrame:
    """Add the `with_turns` columns, the ``formatted`` text and its ``loss_spans`` for each JSON ``record``.

    Rows are formatted independently, without a shuffle. The text and spans are null if no layout matches the record.
    """
    mapper = TurnMapper(layouts)

    def format_chat(record: str) -> tuple:
        fingerprint, layout, turns = mapper.canonical_turns(record)
        return (
            fingerprint,
            layout,
            turns,
            *((None, None) if turns is None else template.render(turns)),
        )

    return_type = f"{MAPPED_TYPE}, formatted string, loss_spans array<struct<start: bigint, end: bigint>>"
    return with_struct_fields(
        records, apply_row_udf(format_chat, return_type, record_text())
    )


def _audit_conversation(
    conv_id: int | None, parts: Iterable[dict], template: ChatTemplate
) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = 0
    loss_chars = 0
    formatted_chars = 0
    for part in parts:
        formatted = part["formatted"] or ""
        formatted_chars += len(formatted)
        for role, text in template.parse(formatted):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in part["loss_spans"] or ():
            text = template.unescape(formatted[span["start"] : span["end"]])
            loss_hash.update(text.encode())
            loss_chars += len(text)
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )


def audit_chats(
    chats: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Compute counts and SHA-256 digests per conversation, using only the formatted text and its loss mask.

    ``chats`` holds formatted records from `records_from_rows`. Each turn is hashed as role, newline, text, newline.
    Loss spans are unescaped and hashed without a separator. The parts of a split conversation are streamed in order.
    """
    schema = to_arrow_schema(DataType.fromDDL(AUDIT_SCHEMA))

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (
            row
            for batch in batches
            for batch_slice in iter_slices(batch)
            for row in batch_slice.to_pylist()
        )
        audits = (
            _audit_conversation(conv_id, group, template)
            for conv_id, group in groupby(parts, itemgetter("conv_id"))
        )
        while rows := list(islice(audits, AUDIT_BATCH_ROWS)):
            yield pa.record_batch(list(map(list, zip(*rows))), schema)

    unsplit_df, split_df = (
        chats.where(col("is_split") == is_split).select(
            "conv_id", "part", "formatted", "loss_spans"
        )
        for is_split in (False, True)
    )
    sorted_df = split_df.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return unsplit_df.mapInArrow(audit_partition, AUDIT_SCHEMA).union(
        sorted_df.mapInArrow(audit_partition, AUDIT_SCHEMA)
    )
