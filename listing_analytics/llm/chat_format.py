"""Formats conversations as training text with a mark on what the model should learn.

A template says how each role's turns begin and end and which roles count for
the loss. A finite-state machine over the roles checks the order of the turns.
Everything is done with DataFrame functions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """Marks around the turns of each role, and the order in which roles may follow one another.

    A role that isn't in ``turns`` is written between the ``other`` marks, its
    name first. ``next_roles`` gives the machine's moves; its state is the last role, at first "".
    """

    turns: dict[str, tuple[str, str]] = field(default_factory=lambda: {
        "system": ("<<SYS>>", "<</SYS>>"), "user": ("[INST] ", " [/INST]"), "assistant": ("<s>", "</s>")})
    other: tuple[str, str, str] = ("<<TURN>>", "<<TEXT>>", "<</TURN>>")
    learned: tuple[str, ...] = ("assistant",)
    next_roles: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    last_roles: tuple[str, ...] = ("assistant",)

    def controls(self) -> list[str]:
        """The strings that must not stand in a text as they are."""
        return sorted({mark.strip() for marks in [*self.turns.values(), self.other] for mark in marks}, key=len, reverse=True)


def escape(text: Column, template: Template) -> Column:
    """``text`` with a backslash more in each control string, after its first character.

    Control strings that hold backslashes there already get one more as well, so ``unescape`` restores any text.
    """
    return F.regexp_replace(text, "|".join(
        f"(?<={re.escape(c[0])})(?=\\\\*{re.escape(c[1:])})" for c in template.controls()), r"\\")


def unescape(text: Column, template: Template) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, "|".join(
        f"(?<={re.escape(c[0])})\\\\(?=\\\\*{re.escape(c[1:])})" for c in template.controls()), "")


def _moves(template: Template) -> Column:
    return F.array(*[F.lit(f"{a}>{b}") for a, following in template.next_roles.items() for b in following])


def format_conversations(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """One row for each conversation, its turns in order of ``turn`` as segments of training text.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored. Returns ``conv_id``, ``segments`` (a list of ``text`` and
    ``loss``; joined, they are the formatted conversation), ``valid`` (the
    machine accepts the roles) and ``bad_turn`` (the place, from 0, of the first
    turn out of order, else null). Conversations out of order are formatted too.

    A null role or text counts as empty. Turns without a number come first;
    turns with the same number are ordered by role and text, and repeated rows
    are repeated turns. Rows with a null ``conv_id`` form one conversation.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    listed = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        F.col("turn"), role.alias("role"), text.alias("text")))).alias("turns"))

    def segments(turn: Column) -> Column:
        body = escape(turn["text"], template)
        piece = lambda text, loss=False: F.struct(text.alias("text"), F.lit(loss).alias("loss"))
        first, middle, last = map(F.lit, template.other)
        out = F.array(piece(F.concat(first, escape(turn["role"], template), middle)), piece(body), piece(last))
        for name, (begin, end) in template.turns.items():
            marked = F.array(piece(F.lit(begin)), piece(body, name in template.learned), piece(F.lit(end)))
            out = F.when(turn["role"] == name, marked).otherwise(out)
        return out

    roles = F.transform("turns", lambda turn: turn["role"])
    moves = F.zip_with(F.concat(F.array(F.lit("")), F.slice(roles, 1, F.size(roles) - 1)), roles,
                       lambda before, now: F.concat(before, F.lit(">"), now))
    wrong = F.transform(moves, lambda move: ~F.array_contains(_moves(template), move))
    bad_turn = F.array_position(wrong, True) - 1
    checked = listed.select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"),
                            F.when(bad_turn >= 0, bad_turn).alias("bad_turn"),
                            F.element_at(roles, -1).isin(*template.last_roles).alias("_ended"))
    return checked.select("conv_id", "segments", (F.col("bad_turn").isNull() & F.col("_ended")).alias("valid"), "bad_turn")


def formatted_text(segments: Column) -> Column:
    """The whole formatted conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column, template: Template = Template()) -> Column:
    """What the model learns from, one text after another, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"], template)), "")


def read_turns(formatted: Column, template: Template = Template()) -> Column:
    """The turns (``role``, ``text``) read back from a formatted conversation."""
    first, middle, last = map(re.escape, template.other)
    marks = {name: (re.escape(a), re.escape(b)) for name, (a, b) in template.turns.items()}
    shapes = [f"{a}.*?{b}" for a, b in marks.values()] + [f"{first}.*?{last}"]

    def read(turn: Column) -> Column:
        part = lambda pattern, group: F.regexp_extract(turn, f"(?s)^{pattern}$", group)
        made = lambda role, text: F.struct(role.alias("role"), unescape(text, template).alias("text"))
        out = made(unescape(part(f"{first}(.*?){middle}(.*){last}", 1), template), part(f"{first}(.*?){middle}(.*){last}", 2))
        for name, (a, b) in marks.items():
            out = F.when(turn.startswith(template.turns[name][0]), made(F.lit(name), part(f"{a}(.*){b}", 1))).otherwise(out)
        return out

    return F.transform(F.regexp_extract_all(formatted, F.lit("(?s)" + "|".join(shapes)), F.lit(0)), read)
