"""Round-trip tests for chat formatting. All conversations are synthetic."""

from __future__ import annotations

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyworks.llm.chat import (
    CHATML_TEMPLATE,
    BOS_EOS_TEMPLATE,
    compute_conversation_digests,
    format_conversations,
)
from tallyworks.llm.methods.chat_grammar import (
    ChatTemplate,
    ChatParseError,
    Turn,
    unescape,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, with_clashing_columns
from tests.support import assert_rows, assert_same_rows, make_df, rows

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
SELF_OVERLAPPING_TEMPLATE = ChatTemplate("<<", "::", ">>", ("a&",))
FRAGMENTS = [
    *(
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<|im_end|>",
        "<|im_start|>",
        "&#60;",
        "&#9999999;",
    ),
    *"<>/s:&#;60\n aé",
]
content_strategy = st.lists(st.sampled_from(FRAGMENTS), max_size=7).map("".join)


def expected_digests(turns):
    """Yield the expected ``compute_conversation_digests`` rows, excluding ``formatted_chars``."""
    conversations = {}
    for conv_id, turn, role, text in turns:
        entry = (turn is None, turn or 0, role or "", text or "")
        conversations.setdefault(conv_id, []).append(entry)
    for conv_id, entry in conversations.items():
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(entry))
        loss_text = "".join(
            text for *_, role, text in sorted(entry) if role == "assistant"
        )
        full_digest, loss_digest = (
            hashlib.sha256(t.encode()).hexdigest() for t in (full_text, loss_text)
        )
        yield conv_id, len(entry), full_digest, len(loss_text), loss_digest


@pytest.mark.parametrize(
    "template", [BOS_EOS_TEMPLATE, CHATML_TEMPLATE, SELF_OVERLAPPING_TEMPLATE]
)
@settings(max_examples=400)
@given(turns=st.lists(st.builds(Turn, content_strategy, content_strategy), max_size=4))
def test_content_round_trips_with_control_strings_escaped(template, turns):
    formatted, parsed = template.render(turns)
    assert template.parse(formatted).turns == turns
    for turn, (start, end) in zip(turns, parsed.spans, strict=True):
        assert unescape(formatted[start:end]) == turn.text
        control_strings = (
            template.turn_start,
            template.turn_end.rstrip(),
            *template.reserved,
        )
        assert not any(control in formatted[start:end] for control in control_strings)


@pytest.mark.parametrize(
    ("text", "escaped"),
    [
        ("a < b & [c]", "a < b & [c]"),
        ("</s>[INST] a < b", "&#60;/s>&#91;INST] a < b"),
        ("R&D &#60;", "R&D &#38;#60;"),
    ],
)
def test_escapes_only_conflicting_characters(text, escaped):
    assert BOS_EOS_TEMPLATE.render([Turn("user", text)])[0] == f"<s>user\n{escaped}</s>"


@pytest.mark.parametrize(
    "text", ["hi", "<s>a", "<s>a\nhi", "<s>a\n[INST]</s>", "<s>a\n</s> "]
)
def test_parse_rejects_malformed_text(text):
    with pytest.raises(ChatParseError, match="expected"):
        BOS_EOS_TEMPLATE.parse(text)


@pytest.mark.parametrize(
    "markers", [("<s>", "", "</s>"), ("<s>", ":", "\n"), ("#", ":", "!")]
)
def test_template_rejects_unescapable_markers(markers):
    with pytest.raises(ValueError, match="marker"):
        ChatTemplate(*markers)


def test_loss_spans_cover_assistant_text_in_code_points(spark):
    turns = [(1, 1, "assistant", "\U0001f642</s>"), (1, 0, "user", "\U0001f642")]
    expected_text = "<s>user\n\U0001f642</s><s>assistant\n\U0001f642&#60;/s></s>"
    [row] = format_conversations(make_df(spark, TURN_SCHEMA, turns)).collect()
    assert (row.formatted, row.loss_spans) == (expected_text, [(26, 35)])


def test_handles_edge_cases_and_splits_long_conversation_across_partitions(
    spark, scattered
):
    turns = [
        *(
            (1, i, ("user", "assistant")[i % 2], text)
            for i, text in enumerate(EDGE_CASE_TEXTS * 2)
        ),
        *[
            (2, None, "assistant", "last"),
            (2, 0, None, "b"),
            (2, 0, None, "a"),
            (2, -1, "x\n", ""),
        ],
        *[
            (3, 0, "assistant", "twice"),
            (3, 0, "assistant", "twice"),
            (None, 5, "user", "lost"),
        ],
        *((4, i, "assistant", f"</s> number {i}") for i in range(600)),
    ]
    turns_df = with_clashing_columns(make_df(spark, TURN_SCHEMA, turns))
    formatted = format_conversations(turns_df, section_turns=50, part_chars=300)
    assert_rows(
        compute_conversation_digests(formatted).drop("formatted_chars"),
        *expected_digests(turns),
    )

    parts = formatted.filter("conv_id = 4")
    part_stats = rows(parts.select(F.length("formatted"), F.spark_partition_id()))
    assert max(length for length, _ in part_stats) < 500
    assert len({partition_id for _, partition_id in part_stats}) > 3


def test_standalone_flag_is_set_only_for_single_row_conversations(spark, scattered):
    turn_numbers = {
        1: [0, 1],
        2: [0, 10],
        3: [0, None],
        4: [-1, 0],
        5: [10, 11],
        None: [0, 25],
    }
    turns = [
        (conv_id, i, "assistant", f"at {i}")
        for conv_id in turn_numbers
        for i in turn_numbers[conv_id]
    ]
    turns += [
        (6, 0, "user", "x" * 100),
        (7, 0, "user", "x" * 100),
        (7, 1, "assistant", "more"),
    ]
    formatted = format_conversations(
        make_df(spark, TURN_SCHEMA, turns), section_turns=10, part_chars=100
    )
    assert_rows(formatted.filter("standalone").select("conv_id"), (1,), (6,))
    assert_rows(formatted.filter("conv_id = 5").select("section", "part"), (1, 0))
    assert_rows(
        compute_conversation_digests(formatted).drop("formatted_chars"),
        *expected_digests(turns),
    )


def test_sample_conversation_digests_match_reference(spark, sample_tables):
    turns = spark.read.parquet(f"{sample_tables}/conversations.parquet")
    digests = compute_conversation_digests(
        format_conversations(turns, CHATML_TEMPLATE), CHATML_TEMPLATE
    )
    assert_same_rows(
        rows(digests.drop("formatted_chars")), expected_digests(rows(turns))
    )


def test_empty_input(spark):
    assert_rows(
        compute_conversation_digests(
            format_conversations(make_df(spark, TURN_SCHEMA, []))
        )
    )
