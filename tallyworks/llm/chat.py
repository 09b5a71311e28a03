"""Render conversations as training text with a loss mask, validated by round-trip parsing.

A literal ``</s>`` in user input must not end a turn. Each turn is rendered, parsed and compared
with its source, and escaped further until the two match. The mask is derived from the same parse.
"""

from __future__ import annotations

import hashlib
from collections.abc import Collection, Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.ordering import ascending
from tallyworks.llm.common.tasks import map_rows
from tallyworks.llm.methods.chat_grammar import ChatTemplate, Turn, unescape
from tallyworks.sources.scratch import materialize

BOS_EOS_TEMPLATE = ChatTemplate(
    "<s>", "\n", "</s>", ("[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
)
CHATML_TEMPLATE = ChatTemplate("<|im_start|>", "\n", "<|im_end|>\n", ("<|endoftext|>",))

_PART_SCHEMA = """conv_id long, section long, part long, formatted string,
    loss_spans array<struct<start long, end long>>"""
_TOTALS_SCHEMA = """totals struct<n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,
    formatted_chars long>"""


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = BOS_EOS_TEMPLATE,
    trained_roles: Collection[str] = ("assistant",),
    section_turns: int = 4096,
    part_chars: int = 1 << 22,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as ``formatted`` conversations.

    ``loss_spans`` are the code point ranges that cover the text of the ``trained_roles``.

    A typical conversation produces one row, flagged ``standalone``. Longer ones are split at turn
    boundaries into multiple rows, ordered by ``section`` and ``part``. Each range of
    ``section_turns`` turn numbers is processed independently, and a part ends once it reaches
    ``part_chars`` characters. Only a row in section 0 can be standalone.

    A null role or text is treated as empty. Rows are sorted by turn (nulls last), then by role and
    text. Duplicate rows are kept as separate turns, and rows with a null ``conv_id`` form one
    conversation.
    """
    normalized_df = turns_df.select(
        F.col("conv_id").cast("long"),
        F.floor(F.col("turn") / section_turns).alias("section"),
        "turn",
        *(
            F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
            for name in Turn._fields
        ),
    )

    def render_conversations(sorted_rows: Iterable[tuple]) -> Iterator[tuple]:
        for (conv_id, section), section_rows in groupby(sorted_rows, itemgetter(0, 1)):
            turns = (Turn(role, text) for *_, role, text in section_rows)
            first_turn = next(turns)
            has_sentinel = first_turn.role is None
            parts = _split_into_parts(
                turns if has_sentinel else chain([first_turn], turns), part_chars
            )
            for part_index, (part, is_last) in enumerate(parts):
                formatted, parsed = template.render(part)
                spans = [
                    span for turn, span in zip(*parsed) if turn.role in trained_roles
                ]
                is_standalone = (
                    section == part_index == 0 and is_last and not has_sentinel
                )
                yield conv_id, section, part_index, formatted, spans, is_standalone

    # A leading sentinel row with a null role tells section 0 that other sections exist.
    other_sections_df = normalized_df.filter(~F.col("section").eqNullSafe(0))
    sentinels_df = other_sections_df.select(
        "conv_id", F.lit(0).alias("section")
    ).distinct()
    sections_df = normalized_df.unionByName(
        sentinels_df, allowMissingColumns=True
    ).repartition("conv_id", "section")
    sorted_df = sections_df.sortWithinPartitions(
        "conv_id",
        "section",
        F.col("role").isNotNull(),
        ascending("turn"),
        *Turn._fields,
    )
    return map_rows(
        sorted_df, render_conversations, f"{_PART_SCHEMA}, standalone boolean"
    )


def compute_conversation_digests(
    formatted_df: DataFrame, template: ChatTemplate = BOS_EOS_TEMPLATE
) -> DataFrame:
    """Parse formatted conversations and return control totals for reconciliation with the source.

    ``turns_sha256`` hashes role, newline, text, newline for each of the ``n_turns`` turns.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text within the loss spans.

    Standalone rows are hashed without a shuffle. Only the parts of other conversations are
    shuffled, and they are hashed incrementally to avoid holding a whole conversation in memory.
    """

    def digest_standalone(rows: Iterable[tuple]) -> Iterator[tuple]:
        for *part_key, text, spans, is_standalone in rows:
            if is_standalone:
                yield *part_key, None, None, _compute_control_totals(
                    [(text, spans)], template
                )
            else:
                yield *part_key, text, spans, None

    def digest_multipart(sorted_rows: Iterable[tuple]) -> Iterator[tuple]:
        for conv_id, parts in groupby(sorted_rows, itemgetter(0)):
            yield conv_id, _compute_control_totals(
                ((text, spans) for *_, text, spans in parts), template
            )

    sort_keys = ["conv_id", "section", "part"]
    parts_df = formatted_df.select(*sort_keys, "formatted", "loss_spans", "standalone")
    digested_df = materialize(
        map_rows(parts_df, digest_standalone, f"{_PART_SCHEMA}, {_TOTALS_SCHEMA}")
    )
    standalone_df = digested_df.filter(F.col("totals").isNotNull()).select(
        "conv_id", "totals"
    )
    pending_df = digested_df.filter(F.col("formatted").isNotNull()).drop("totals")
    sorted_df = pending_df.repartition("conv_id").sortWithinPartitions(
        *map(ascending, sort_keys)
    )
    multipart_df = map_rows(
        sorted_df, digest_multipart, f"conv_id long, {_TOTALS_SCHEMA}"
    )
    return standalone_df.union(multipart_df).select("conv_id", "totals.*")


def _compute_control_totals(
    parts: Iterable[tuple[str, list[dict]]], template: ChatTemplate
) -> tuple:
    """Compute one conversation's control totals from the text and loss spans of its parts."""
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for text, spans in parts:
        turns = template.parse(text).turns
        loss_text = "".join(
            unescape(text[span["start"] : span["end"]]) for span in spans
        )
        turns_hash.update(
            "".join(f"{turn.role}\n{turn.text}\n" for turn in turns).encode()
        )
        loss_hash.update(loss_text.encode())
        n_turns += len(turns)
        loss_chars += len(loss_text)
        formatted_chars += len(text)
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )


def _split_into_parts(
    turns: Iterable[Turn], part_chars: int
) -> Iterator[tuple[list[Turn], bool]]:
    """Group turns into parts of about ``part_chars`` characters, yielding ``(part, is_last)``."""
    part, char_count = [], 0
    for turn in turns:
        if part and char_count >= part_chars:
            yield part, False
            part, char_count = [], 0
        part.append(turn)
        char_count += len(turn.role) + len(turn.text) + 1
    if part:
        yield part, True
