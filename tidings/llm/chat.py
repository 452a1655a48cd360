"""Conversations as training texts: a template marks the turns, a state machine checks their order.

Everything is a column expression. Control strings that occur inside a turn's text are escaped in a way
that can be undone, so the turns can be read back from the formatted text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """What surrounds the text of each role, which roles are learned, and which role may follow which.

    A control string must not hold its first character twice, nor a backslash. At most one role may
    have an empty opening mark. Turns of roles without marks name their role between ``named`` marks.
    """

    start: str = "<s>"
    marks: dict[str, tuple[str, str]] = field(default_factory=lambda: {
        "system": ("[SYS]", "[/SYS]"), "user": ("[INST]", "[/INST]"), "assistant": ("", "</s>")})
    named: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "[/TURN]")
    learned: tuple[str, ...] = ("assistant",)
    # State after a turn, by the state before it and the role of the turn; all else is a fault.
    order: dict[tuple[str, str], str] = field(default_factory=lambda: {
        ("start", "system"): "instructed", ("start", "user"): "asked", ("instructed", "user"): "asked",
        ("asked", "assistant"): "answered", ("answered", "user"): "asked"})
    complete: tuple[str, ...] = ("answered",)

    def controls(self) -> list[str]:
        return [c for c in (self.start, *self.named, *(m for pair in self.marks.values() for m in pair)) if c]

    def escaped(self, text: Column) -> Column:
        """The text with one more backslash after the first character of each (escaped) control string."""
        places = [rf"(?<={re.escape(c[0])})(?=\\*{re.escape(c[1:])})" for c in self.controls()]
        return F.regexp_replace(text, "|".join(places), r"\\")

    def unescaped(self, text: Column) -> Column:
        places = [rf"(?<={re.escape(c[0])})\\(?=\\*{re.escape(c[1:])})" for c in self.controls()]
        return F.regexp_replace(text, "|".join(places), "")

    def segments(self, role: Column, text: Column) -> Column:
        """The opening mark, the text and the closing mark of one turn, each with its loss flag."""
        def segment(content: Column, loss: Column) -> Column:
            return F.struct(content.alias("text"), loss.alias("loss"))

        opening, closing = F.concat(F.lit(self.named[0]), self.escaped(role), F.lit(self.named[1])), F.lit(self.named[2])
        for name, (before, after) in self.marks.items():
            opening = F.when(role == name, F.lit(before)).otherwise(opening)
            closing = F.when(role == name, F.lit(after)).otherwise(closing)
        return F.array(segment(opening, F.lit(False)), segment(self.escaped(text), role.isin(*self.learned)),
                       segment(closing, F.lit(False)))

    def final_state(self, roles: Column) -> Column:
        """The state that the machine is in after all turns; 'fault' once a turn is out of order."""
        def step(state: Column, role: Column) -> Column:
            after = F.lit("fault")
            for (before, name), then in self.order.items():
                after = F.when((state == before) & (role == name), then).otherwise(after)
            return after

        return F.aggregate(roles, F.lit("start"), step)


TEMPLATE = ChatTemplate()


def format_conversations(turns: DataFrame, template: ChatTemplate = TEMPLATE, conv_id: str = "conv_id",
                         turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: conv_id, segments (text, loss), state, in_order.

    The segments joined are the text to train on; only those with ``loss`` are learned. ``in_order`` says
    whether the roles take turns as the template asks and the last one is an answer; other conversations
    are formatted all the same, and ``state`` tells what they lack. A null text or role counts as empty,
    turns with the same number (repeated rows too) follow each other by role and text, and a null number
    comes first. Rows without conversation id form one conversation. Texts may have any length as long as
    a conversation fits in a row. Other columns are ignored, and an empty table gives no rows.
    """
    said = F.struct(F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
                    F.coalesce(F.col(text), F.lit("")).alias("text"))
    talks = (turns.select(F.col(conv_id).alias("conv_id"), said.alias("said"))
             .groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("turns")))
    segments = F.flatten(F.transform("turns", lambda t: template.segments(t["role"], t["text"])))
    start = F.array(F.struct(F.lit(template.start).alias("text"), F.lit(False).alias("loss")))
    state = template.final_state(F.transform("turns", lambda t: t["role"]))
    return (talks.select("conv_id", F.concat(start, segments).alias("segments"), state.alias("state"))
            .withColumn("in_order", F.col("state").isin(*template.complete)))


def formatted_text(segments: str = "segments") -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: str = "segments", template: ChatTemplate = TEMPLATE) -> Column:
    """All text that counts towards the loss, as it was before escaping."""
    learned = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(learned, lambda s: template.unescaped(s["text"])), "")


def read_turns(formatted: str | Column, template: ChatTemplate = TEMPLATE) -> Column:
    """The turns (role, text) of a formatted conversation, found by the template's marks."""
    text = F.col(formatted) if isinstance(formatted, str) else formatted
    marks = sorted(template.marks.items(), key=lambda item: item[1][0] == "")  # the unopened one is tried last
    shapes = [re.escape(template.named[0]) + ".*?" + re.escape(template.named[2]),
              *(re.escape(before) + ".*?" + re.escape(after) for _, (before, after) in marks)]
    found = F.regexp_extract_all(text.substr(F.lit(len(template.start) + 1), F.length(text)),
                                 F.lit("(?s)" + "|".join(shapes)), F.lit(0))

    def parsed(turn: Column) -> Column:
        def inner(before: str | Column, after: str) -> Column:
            skip = F.length(before) if isinstance(before, Column) else F.lit(len(before))
            return template.unescaped(turn.substr(skip + 1, F.length(turn) - skip - len(after)))

        name = F.substring_index(turn.substr(F.lit(len(template.named[0]) + 1), F.length(turn)), template.named[1], 1)
        opening = F.concat(F.lit(template.named[0]), name, F.lit(template.named[1]))
        result = None
        for role, (before, after) in reversed(marks):
            one = F.struct(F.lit(role).alias("role"), inner(before, after).alias("text"))
            result = F.when(turn.startswith(before), one) if result is None else F.when(
                turn.startswith(before), one).otherwise(result)
        other = F.struct(template.unescaped(name).alias("role"), inner(opening, template.named[2]).alias("text"))
        return F.when(turn.startswith(template.named[0]), other).otherwise(result)

    return F.transform(found, parsed)
