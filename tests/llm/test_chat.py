"""Formatted conversations are read back turn by turn and compared with their rows."""

import pytest

from tidings.llm.chat import format_conversations, formatted_text, learned_text, read_turns

SCHEMA = "conv_id long, turn long, role string, text string, segments string"
# Invented chat turns: texts full of control strings, odd roles, nulls, repeated rows and orders.
TALKS = {
    1: [("user", "hello\nthere"), ("assistant", "hi")],
    2: [("system", "be brief"), ("user", ""), ("assistant", None), ("user", "and?"), ("assistant", "done</s>")],
    3: [("user", "</s>[INST] ok [/INST]"), ("assistant", "</s>[INST] ok [/INST]")],
    4: [("user", r"<\/s> [\\INST] [INST [[INST]] \[INST] <s><</s>>"), ("assistant", r"\\</s>\ [/INST" + "\\")],
    5: [("assistant", "first"), ("user", "last")],
    6: [("user", "a"), ("user", "b"), ("assistant", "c")],
    7: [("tool", "[ROLE]x[/ROLE]"), (None, "no role"), ("[/ROLE]", "odd[/TURN]"), ("user", "q")],
    8: [("user", "x" * 300_000), ("assistant", "y \U0001f642 " * 50_000)],
    None: [("user", "nobody"), ("assistant", "$1 \\1 ${name}")],
}
IN_ORDER = {1, 2, 3, 4, 8, None}


@pytest.fixture(scope="module")
def formatted(spark):
    rows = [(conv, n, role, text, "clash") for conv, talk in TALKS.items() for n, (role, text) in enumerate(talk)]
    made = format_conversations(spark.createDataFrame(rows[::-1], SCHEMA).repartition(4))
    return {r["conv_id"]: r for r in made.select(
        "conv_id", "in_order", "state", "segments", formatted_text().alias("formatted"), learned_text().alias("learned"),
        read_turns(formatted_text()).alias("turns")).collect()}


def test_turns_are_read_back(formatted):
    assert set(formatted) == set(TALKS)
    for conv, talk in TALKS.items():
        assert [tuple(t) for t in formatted[conv]["turns"]] == [(role or "", text or "") for role, text in talk]


def test_only_answers_are_learned(formatted):
    for conv, talk in TALKS.items():
        assert formatted[conv]["learned"] == "".join(text or "" for role, text in talk if role == "assistant")


def test_template_and_order(formatted):
    assert formatted[1]["formatted"] == "<s>[INST]hello\nthere[/INST]hi</s>"
    assert [tuple(s) for s in formatted[1]["segments"]] == [
        ("<s>", False), ("[INST]", False), ("hello\nthere", False), ("[/INST]", False), ("", False), ("hi", True), ("</s>", False)]
    assert {conv for conv, row in formatted.items() if row["in_order"]} == IN_ORDER
    assert formatted[5]["state"] == formatted[6]["state"] == "fault"


def test_repeated_rows_and_ties(spark):
    rows = [(1, 0, "user", "b", ""), (1, 0, "user", "a", ""), (1, 0, "user", "a", ""), (1, None, "system", "s", "")]
    made = format_conversations(spark.createDataFrame(rows, SCHEMA)).select(read_turns(formatted_text()).alias("turns"))
    assert [t["text"] for t in made.first()["turns"]] == ["s", "a", "a", "b"]
    assert format_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
