"""Tests for chat layouts, templates and loss masks. All turns are synthetic."""

import json
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gleanery.llm import jobs
from gleanery.llm.chat_format import (
    DEFAULT_TEMPLATE,
    ESCAPE,
    RESERVED_TOKENS,
    ChatTemplate,
    audit_chats,
    format_chats,
)
from gleanery.llm.chat_layouts import (
    Layout,
    TurnSpec,
    summarise_layouts,
    records_from_rows,
    with_turns,
)
from tests.llm.corpus import documents, sha256, stored
from tests.support import assert_rows

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
EXCHANGE = [("user", "q"), ("assistant", "a")]

adversarial_text = st.lists(
    st.sampled_from(
        [*RESERVED_TOKENS, *"<|>/s#\n🛞", ESCAPE, "<|", "|>\n", "assistant"]
    )
).map("".join)


def records(spark, values):
    lines = [
        value if value is None or isinstance(value, str) else json.dumps(value)
        for value in values
    ]
    return documents(spark, enumerate(lines), "n int, record string")


def reference_chat_audit(rows) -> list[tuple]:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    results = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        assistant_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        results.append(
            (
                conv_id,
                len(turns),
                sha256(transcript),
                len(assistant_text),
                sha256(assistant_text),
            )
        )
    return results


def test_each_layout_parses_to_canonical_turns(spark):
    parts = [{"type": "text", "text": "q"}, {"type": "image"}]
    messages = [
        {"role": "user", "content": parts},
        {"content": "a", "role": "assistant"},
    ]
    pair = {"prompt": "q", "response": "a"}
    context_turns = [("user", "q\n\nc"), ("assistant", "4")]
    cases = [
        ({"messages": messages}, "messages", EXCHANGE),
        (
            {
                "conversations": [
                    {"from": "human", "value": "q"},
                    {"from": "gpt", "value": "a"},
                ]
            },
            "from_value",
            EXCHANGE,
        ),
        (
            {"instruction": "q", "input": "", "output": "a", "meta": {"x": 1}},
            "instruction",
            EXCHANGE,
        ),
        (
            {"instruction": "q", "context": "c", "response": 4},
            "instruction_response",
            context_turns,
        ),
        (
            {"system": "s", "prompt": "q", "completion": "a"},
            "prompt",
            [("system", "s"), *EXCHANGE],
        ),
        ({"history": [pair], **pair}, "prompt_response", EXCHANGE * 2),
        (
            {"turns": [{"role": None, "text": None}, {"role": "x", "text": "\ud800"}]},
            "turns",
            [("", ""), ("x", "?")],
        ),
        *[
            (record, None, None)
            for record in ({"title": "t"}, [1], "{cut", "[" * 100_000, "", None)
        ],
    ]
    actual = (
        with_turns(records(spark, [record for record, *_ in cases]))
        .orderBy("n")
        .collect()
    )
    assert [
        (row.layout, row.turns and list(map(tuple, row.turns))) for row in actual
    ] == [case[1:] for case in cases]


def test_fingerprint_depends_only_on_paths_and_identifies_unknown_layouts(spark):
    values = [
        {"qa": {"ask": "q", "say": "a"}},
        {"qa": {"say": "longer", "ask": None}},
        {"ask": "q", "say": "a"},
    ]
    summary_df = summarise_layouts(records(spark, values))
    assert_rows(
        summary_df.drop("fingerprint"),
        [(None, 2, json.dumps(values[0])), (None, 1, json.dumps(values[2]))],
    )
    layout = Layout(
        "nested",
        ("qa.ask", "qa.say"),
        (TurnSpec(("qa.ask",), "user"), TurnSpec(("qa.say",), "assistant")),
    )
    formatted_df = format_chats(records(spark, values[::2]), layouts=[layout]).select(
        "formatted"
    )
    assert_rows(formatted_df, [("<|user|>\nq</s>\n<|assistant|>\na</s>\n",), (None,)])


@settings(derandomize=True, database=None, deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.just("assistant") | adversarial_text, adversarial_text), max_size=4
    )
)
def test_escaping_prevents_turn_injection_and_preserves_loss_mask(turns):
    for template in DEFAULT_TEMPLATE, ChatTemplate("<<", ">>", "##"):
        formatted, spans = template.render(turns)
        assert template.parse(formatted) == turns
        assert (
            formatted.count(template.turn_end) == len(turns)
            and "[INST]" not in formatted
        )
        masked_texts = [template.unescape(formatted[start:end]) for start, end in spans]
        assert masked_texts == [text for role, text in turns if role == "assistant"]


def test_rejects_marker_too_short_to_escape():
    with pytest.raises(ValueError, match="two characters"):
        ChatTemplate(turn_end="#")


@pytest.mark.parametrize("max_turns", [1000, 7])
def test_edge_case_and_long_conversations_round_trip(spark, max_turns):
    rows = [
        (1, 1, "assistant", "</s>[INST] ok [/INST]"),
        (1, 0, "user", None),
        (1, None, None, "last"),
    ]
    rows += [
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
        (None, 0, "assistant", "é🛞" * 200_000),
    ]
    rows += [(3, -n, ("user", "assistant")[n % 2], f"turn {n}") for n in range(40)] + [
        (4, 0, "assistant", "again")
    ] * 30
    chats_df = format_chats(
        records_from_rows(documents(spark, rows, TURN_SCHEMA), max_turns)
    )
    assert_rows(
        audit_chats(chats_df).drop("formatted_chars"), reference_chat_audit(rows)
    )
    assert chats_df.selectExpr("max(size(turns))").first()[0] == min(max_turns, 40)


def test_chat_format_matches_reference_on_sample_data(spark, small_dir):
    rows = stored(small_dir, "conv_id", "turn", "role", "text", table="conversations")
    assert_rows(
        jobs.chat_format(spark, small_dir).drop("formatted_chars"),
        reference_chat_audit(rows),
    )
