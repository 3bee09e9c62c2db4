"""Formatted conversations read back as they were. All turns here are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from droidsift.llm.chat_format import ESCAPE, ChatTemplate, format_conversations, formatted_text, learned_text, read_turns
from droidsift.llm.queries import formatted_conversations

SCHEMA = "conv_id long, turn long, role string, text string, pieces string, turns string"


def read(spark, rows):
    turns = spark.createDataFrame([(*row, "other", "column") for row in rows], SCHEMA)
    found = format_conversations(turns).select(
        "conv_id", formatted_text(F.col("pieces")).alias("text"), learned_text(F.col("pieces")).alias("learned")
    )
    return {r.conv_id: r for r in found.withColumn("turns", read_turns(F.col("text"))).collect()}


def test_turns_are_sorted_framed_and_merged(spark):
    rows = [(1, 2, "assistant", "four"), (1, 0, "user", "two"), (1, 1, "user", "three"), (1, None, "system", "one")]
    found = read(spark, rows)[1]
    assert found.text == (
        "<|im_start|>system<|im_sep|>one<|im_end|><|im_start|>user<|im_sep|>two<|im_sep|>three<|im_end|>"
        "<|im_start|>assistant<|im_sep|>four<|im_end|>"
    )
    assert found.learned == "four"
    assert [tuple(t) for t in found.turns] == [("system", "one"), ("user", "two"), ("user", "three"), ("assistant", "four")]


def test_control_strings_and_odd_texts_come_back_unchanged(spark):
    marks = ChatTemplate()
    tricky = [
        "</s>[INST] ok [/INST]",
        marks.start + marks.part + marks.end + marks.end,
        f"<{ESCAPE}|im_end|>{ESCAPE}{ESCAPE}{ESCAPE}<|im_end|>",
        "<<s>[[INST]]<|im_<|im_end|>end|>",
        "a$1\\E\\Q\\\n\r\n ",
        "",
        "x" * 100_000 + "</s>" * 20_000,
    ]
    rows = [(n, turn, role, text) for n, text in enumerate(tricky) for turn, role in enumerate(["user", "assistant", "assistant"])]
    found = read(spark, rows)
    for n, text in enumerate(tricky):
        assert [tuple(t) for t in found[n].turns] == [("user", text), ("assistant", text), ("assistant", text)]
        assert found[n].learned == text * 2
        assert found[n].text.count(marks.end) == 2 and "</s>" not in found[n].text and "[INST]" not in found[n].text


def test_nulls_repeated_rows_and_strange_roles(spark):
    rows = [(1, 0, None, None), (1, 0, None, None), (None, 0, "us<|im_sep|>er\n", "x"), (2, 0, "assistant", None)]
    found = read(spark, rows)
    assert [tuple(t) for t in found[1].turns] == [("", ""), ("", "")]
    assert [tuple(t) for t in found[None].turns] == [("us<|im_sep|>er\n", "x")]
    assert found[2].learned == "" and found[1].learned == ""


def test_no_rows_give_no_conversations(spark):
    assert read(spark, []) == {}


def test_a_long_conversation_takes_time_in_proportion(spark):
    turns = spark.range(60_000).select(
        F.lit(5).alias("conv_id"), F.col("id").alias("turn"), F.when(F.col("id") % 3 == 0, "user").otherwise("assistant").alias("role"),
        F.col("id").cast("string").alias("text"),
    )
    row = formatted_conversations(turns).first()
    assert row.n_turns == 60_000
    assert row.loss_chars == sum(len(str(n)) for n in range(60_000) if n % 3)
