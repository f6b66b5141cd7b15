"""Repairs the turn order of conversations with the cheapest edits, found by interval parsing.

A good conversation is nothing, or an optional system turn followed by pairs of
a user and an assistant turn. The repair grammar is in Chomsky normal form: a
nonterminal ``pq`` stands for any stretch of turns that leads from place p of
this pattern to place q, and is either one edited turn or ``pr`` followed by
``rq``. As this holds wherever a stretch is cut, each span of turns is built
from its two halves only, bottom-up by length. A cell holds the least (cost,
audit) of its nonterminal; turns may be inserted at either end of each cell.

Conversations are sorted as one table, so a long one spreads over many tasks.
Spans of at most SPAN_TURNS turns are parsed where they lie, then joined; only
a conversation's audit, one letter for each edit, is put together in one task.
"""

from __future__ import annotations

from math import inf
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listing_analytics.session import checkpoint_dir

SPAN_TURNS = 1024
WHITE_SPACE = " \t\n\x0b\x0c\r"
TRUNCATED, RELABELLED, DELETED, INSERTED = 1, 2, 3, 2
#: Places in the pattern: at the start, after a system, a user or an assistant turn, each with the turns that may follow.
FOLLOWS = {"0": "su", "s": "u", "u": "a", "a": "u"}
GOOD_ENDS = "0a"
PAIRS = [(p, q) for p in FOLLOWS for q in FOLLOWS if q != "0" or p == "0"]
#: For each nonterminal, its rules: the cells of the two halves.
RULES = [[(PAIRS.index((p, r)), PAIRS.index((r, q))) for r in FOLLOWS if (p, r) in PAIRS and (r, q) in PAIRS] for p, q in PAIRS]

Cells = list[tuple[float, str]]


def join_spans(left: Cells, right: Cells) -> Cells:
    """The cells of two neighbouring spans taken as one."""
    return [min((left[i][0] + right[j][0], left[i][1] + right[j][1]) for i, j in rules) for rules in RULES]


def _inserted() -> Cells:
    """The cells of a span without turns: the cheapest insertions that lead from one place to another."""
    cells = [(0.0, "") if p == q else (float(INSERTED), "I") if q in FOLLOWS[p].replace("s", "") else (inf, "") for p, q in PAIRS]
    while (closed := join_spans(cells, cells)) != cells:
        cells = closed
    return cells


def _edited(turn: str) -> Cells:
    """The cells of one turn: ``b`` (blank) and ``d`` (duplicate) must go; others are a role's initial, in upper case if truncated."""
    extra = TRUNCATED * turn.isupper()
    def cell(p: str, q: str) -> tuple[float, str]:
        ways = [(float(DELETED), "D")] if p == q else []
        if turn not in "bd" and q in FOLLOWS[p]:
            ways += [(float(extra), "K")] * (turn.lower() == q) + [(float(RELABELLED + extra), "R")] * (q != "s")
        return min(ways, default=(inf, ""))
    return join_spans(join_spans(_inserted(), [cell(p, q) for p, q in PAIRS]), _inserted())


TURN_CELLS = {turn: _edited(turn) for turn in "suaxSUAXbd"}


def join_all(cells: list[Cells]) -> Cells:
    """The cells of several neighbouring spans, by halves of halves."""
    while len(cells) > 1:
        cells = [join_spans(*cells[i : i + 2]) if i + 1 < len(cells) else cells[i] for i in range(0, len(cells), 2)]
    return cells[0]


def _parse(kinds: pd.Series) -> pd.Series:
    return kinds.map(lambda span: [{"cost": c, "audit": a} for c, a in join_all([TURN_CELLS[t] for t in span])])


def _steps(kinds: str, places: list[int], audit: str) -> list[dict]:
    """What each edit gives: the turn it is about (none if inserted) and its role's initial (none if deleted)."""
    steps, at, before = [], 0, "0"
    for edit in audit:
        role = None if edit == "D" else kinds[at].lower() if edit == "K" else FOLLOWS[before][-1]
        before = role or before
        steps.append({"place": None if edit == "I" else places[at], "edit": edit, "role": role})
        at += edit != "I"
    return steps


def _choose(spans: pd.Series, initials: pd.Series, kinds: pd.Series, places: pd.Series) -> pd.DataFrame:
    rows = []
    for cells, roles, turns, at in zip(spans, initials, kinds, places):
        whole = join_all([[(c["cost"], c["audit"]) for c in span] for span in cells])
        cost, audit = min(whole[PAIRS.index(("0", end))] for end in GOOD_ENDS)
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
        rows.append((int(cost), audit, illegal, _steps(turns, at, audit)))
    return pd.DataFrame(rows, columns=["cost", "audit", "illegal", "steps"])


class Repair(NamedTuple):
    """``reports`` has one row for each conversation, ``turns`` one for each turn of the repaired ones."""

    reports: DataFrame
    turns: DataFrame


def _in_order(turns: DataFrame) -> DataFrame:
    """The stored turns with ``place``, a number that grows in the order of conversations and turns."""
    checkpoint_dir(turns.sparkSession)
    text = lambda name: F.coalesce(F.col(name), F.lit(" ")).alias(name)
    # The row's own number splits equal rows among tasks too.
    keys = ["conv_id", "turn", "role", "text", "_row"]
    rows = turns.select("conv_id", "turn", text("role"), text("text"), F.monotonically_increasing_id().alias("_row"))
    stored = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("_row").checkpoint()
    return stored.withColumn("place", F.monotonically_increasing_id())


def _with_faults(rows: DataFrame) -> DataFrame:
    """The turns with their first ``fault``, if any: blank, duplicate or truncated."""
    said = rows.withColumn("said", F.md5("text"))
    repeated = (said.groupBy("conv_id", "role", "said").agg(F.min("place").alias("first"), F.count("*").alias("n"))
                .filter("n > 1").drop("n"))
    end = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    fault = (F.when(end == "", "blank").when(F.col("place") > F.col("first"), "duplicate")
             .when(~end.isin(".", "!", "?"), "truncated"))
    return said.join(repeated, ["conv_id", "role", "said"], "left").withColumn("fault", fault).drop("said", "first")


def _initial(role: Column) -> Column:
    first = F.left(role, F.lit(1))
    return F.when(first.isin("s", "u", "a"), first).otherwise("x")


def repair_conversations(turns: DataFrame) -> Repair:
    """Finds the cheapest edits that bring each conversation into a good order, and applies them.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. A conversation's turns are taken by ``turn``, null ones first, those
    with the same number by role and text. A null role or text is one space.

    The first of these faults counts for a turn: ``blank`` (no text but white
    space), ``duplicate`` (its role and text came before), ``truncated`` (it
    doesn't end in a full stop, exclamation or question mark). Blank and
    duplicate turns are deleted. Edits are K (keep), R (make it a user or
    assistant turn, 2), D (delete, 3) and I (insert an empty user or assistant
    turn, 2); a truncated turn that stays costs 1 more. Of equally cheap
    repairs the one whose audit, the letters in order, comes first is taken.

    ``reports``: ``conv_id``, ``gaps`` (turn numbers that are missing between the least and
    the greatest), ``blank``, ``duplicate``, ``truncated``, ``illegal`` (neighbouring turns
    whose roles may not follow one another), ``cost`` and ``audit``. ``turns``: ``conv_id``,
    ``position`` (from 0, with gaps where turns were deleted), ``edit``, ``role``, ``text``.
    An empty table gives empty ones.
    """
    parse = F.pandas_udf(_parse, "array<struct<cost: double, audit: string>>")
    choose = F.pandas_udf(_choose, "cost long, audit string, illegal long, steps array<struct<place: long, edit: string, role: string>>")
    rows = _in_order(turns)
    initial = _initial(F.col("role"))
    kind = (F.when(F.col("fault") == "blank", "b").when(F.col("fault") == "duplicate", "d")
            .when(F.col("fault") == "truncated", F.upper(initial)).otherwise(initial))
    # Numbers of different partitions differ in their high bits, so a span lies in one partition.
    told = _with_faults(rows).select("conv_id", "place", F.floor(F.col("place") / SPAN_TURNS).alias("span"),
                                     kind.alias("kind"), initial.alias("initial"))
    spans = (told.groupBy("conv_id", "span").agg(F.array_sort(F.collect_list(F.struct("place", "kind", "initial"))).alias("of"))
             .select("conv_id", "span", "of.place", F.array_join("of.kind", "").alias("kind"), F.array_join("of.initial", "").alias("initial")))
    whole = (spans.withColumn("cells", parse("kind")).groupBy("conv_id")
             .agg(F.array_sort(F.collect_list(F.struct("span", "place", "kind", "initial", "cells"))).alias("of"))
             .select("conv_id", "of.cells", F.flatten("of.place").alias("places"),
                     *[F.array_join(F.col("of")[name], "").alias(name) for name in ("kind", "initial")]))
    chosen = whole.select("conv_id", "kind", choose("cells", "initial", "kind", "places").alias("of")).select("conv_id", "kind", "of.*").checkpoint()

    numbers = rows.groupBy("conv_id", "turn").count().groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps"))
    count = lambda letters: F.regexp_count("kind", F.lit(letters)).cast("long")
    reports = numbers.join(chosen, "conv_id").select(
        "conv_id", "gaps", count("b").alias("blank"), count("d").alias("duplicate"), count("[A-Z]").alias("truncated"),
        "illegal", "cost", "audit")

    steps = chosen.select("conv_id", F.posexplode("steps").alias("position", "step")).filter("step.role is not null")
    said = rows.select(F.col("place").alias("at"), F.col("role").alias("said_by"), "text")
    role = F.when(F.col("step.edit") == "K", F.col("said_by")).when(F.col("step.role") == "u", "user").otherwise("assistant")
    repaired = steps.join(said, F.col("step.place") == F.col("at"), "left").select(
        "conv_id", "position", F.col("step.edit").alias("edit"), role.alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return Repair(reports, repaired)
