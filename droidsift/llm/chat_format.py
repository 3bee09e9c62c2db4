"""Conversations as training texts with a loss mask, built from column expressions only.

A conversation's turns are collected as structs and sorted; neighbouring turns of one role
share a frame, and the frames are joined into one text:

    <|im_start|>user<|im_sep|>first question<|im_sep|>second question<|im_end|>

The text is kept as pieces with a flag each, which is the loss mask: only the words of the
learned role are flagged, never the marks around them. `formatted_text` joins the pieces,
and `read_turns` takes a formatted text apart again.

Texts may hold control strings themselves. Each gets an invisible character after its first
one, so neither a reader nor a tokenizer takes it for a mark; the character is doubled where
a text has it already, which makes the change reversible.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# WORD JOINER: no width, and no line break at its place.
ESCAPE = "\u2060"


@dataclass(frozen=True)
class ChatTemplate:
    """Marks around turns. `others` are control strings of tokenizers that texts must not form either."""

    start: str = "<|im_start|>"
    part: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    learned_role: str = "assistant"
    others: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|endoftext|>")

    def controls(self) -> str:
        """Pattern of the first character of every control string."""
        marks = (self.start, self.part, self.end, *self.others)
        return "|".join(f"{re.escape(mark[0])}(?={_quoted(mark[1:])})" for mark in marks)


def _quoted(text: str) -> str:
    return rf"\Q{text}\E"


def escaped(text: Column, template: ChatTemplate) -> Column:
    """`text` without control strings; null counts as empty."""
    doubled = F.replace(F.coalesce(text, F.lit("")), F.lit(ESCAPE), F.lit(2 * ESCAPE))
    return F.regexp_replace(doubled, f"({template.controls()})", f"$1{ESCAPE}")


def unescaped(text: Column) -> Column:
    """The text that `escaped` was given."""
    return F.regexp_replace(text, f"{ESCAPE}({ESCAPE}?)", "$1")


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Per conv_id, its formatted text as `pieces` (array of text and learned).

    `turns` needs conv_id, turn, role and text; other columns are ignored. Turns are sorted
    by turn, nulls first, and equal ones by role and text; repeated rows are turns like any
    other. A null role counts as an unnamed one, a null text as empty, and rows without
    conv_id form one conversation. No rows give no conversations.

    A conversation becomes one row, so it has to fit into a task; long ones cost time in
    proportion to their length.
    """
    turn = F.struct("turn", escaped(F.col("role"), template).alias("role"), escaped(F.col("text"), template).alias("text"))
    collected = turns.select("conv_id", turn.alias("turn")).groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))

    def framed(all_turns: Column) -> Column:
        def pieces(this: Column, at: Column) -> Column:
            before = F.get(all_turns, at - 1)["role"]
            opening = F.concat(F.lit(template.start), this["role"], F.lit(template.part))
            mark = (
                F.when(at == 0, opening)
                .when(before == this["role"], F.lit(template.part))
                .otherwise(F.concat(F.lit(template.end), opening))
            )
            return F.array(_piece(mark, F.lit(False)), _piece(this["text"], this["role"] == template.learned_role))

        return F.concat(F.flatten(F.transform(all_turns, pieces)), F.array(_piece(F.lit(template.end), F.lit(False))))

    # The one-element array binds the sorted turns, so they are sorted once and not per turn.
    return collected.select("conv_id", F.get(F.transform(F.array("turns"), framed), F.lit(0)).alias("pieces"))


def _piece(text: Column, learned: Column) -> Column:
    return F.struct(text.alias("text"), learned.alias("learned"))


def formatted_text(pieces: Column) -> Column:
    """The whole training text."""
    return F.array_join(F.transform(pieces, lambda piece: piece["text"]), "")


def learned_text(pieces: Column) -> Column:
    """What the loss mask covers, unescaped and in order, with nothing between."""
    return F.array_join(F.transform(F.filter(pieces, lambda piece: piece["learned"]), lambda piece: unescaped(piece["text"])), "")


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Turns (role, text) of a formatted text, merged ones apart again."""

    def turns_of(frame: Column) -> Column:
        parts = F.split(F.substring(frame, len(template.start) + 1, 2**31 - 1), _quoted(template.part))

        def named(parts: Column) -> Column:
            role = unescaped(F.get(parts, F.lit(0)))
            texts = F.slice(parts, F.lit(2), F.size(parts) - 1)
            return F.transform(texts, lambda text: F.struct(role.alias("role"), unescaped(text).alias("text")))

        return F.get(F.transform(F.array(parts), named), F.lit(0))

    frames = F.filter(F.split(formatted, _quoted(template.end)), lambda frame: frame != "")
    return F.flatten(F.transform(frames, turns_of))
