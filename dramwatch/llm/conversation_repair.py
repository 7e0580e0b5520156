"""Repair of conversations whose turns are missing, repeated, cut off or out of order.

A conversation is well formed if it is empty, or an optional system turn followed
by pairs of a user and an assistant turn.  Weighted CYK parsing finds the cheapest
edits that make it so.  The grammar is in Chomsky normal form: a nonterminal [p, q]
stands for edits that lead from role p to role q, [p, q] becomes [p, r] [r, q] or the
edit of one turn, and the insertions that fit around a turn are part of its cell.  A
cell holds the least cost and, among equals, the least edit letters.  Cells of spans
are combined bottom-up by span length.  Any place to split a span gives the same
cells here, so each span is split once and long conversations stay cheap.

Turns are put in order by range, so a conversation may lie in many partitions.  Only
two letters and a number of each turn come together to be parsed, never the texts.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dramwatch.llm.texts import store

KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 3, 4, 3, 3   # costs; a cut-off turn that stays adds one
LEGAL = ("su", "ua", "au")
BLOCK = 12          # turns are gathered in blocks of 2**12 places before conversations are

# Roles that can follow a role; "" is the start of the conversation.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLE = {"u": "user", "a": "assistant"}

Cells = dict[tuple[str, str], tuple[int, str]]


def combine(left: Cells, right: Cells) -> Cells:
    """Cells of two neighbouring spans taken together."""
    out: Cells = {}
    for (p, r), (cost, edits) in left.items():
        for q in NEXT:
            if (r, q) not in right:
                continue
            more, then = right[r, q]
            known = out.get((p, q))
            if known is None or cost + more < known[0] or (
                    cost + more == known[0] and edits + then < known[1]):
                out[p, q] = cost + more, edits + then
    return out


def _insertions() -> Cells:
    """Fewest inserted turns that lead from one role to another; none to stay where one is."""
    steps = {(p, q): (INSERT, "I") for p in NEXT for q in NEXT[p] if q in ROLE}
    cells = {(p, p): (0, "") for p in NEXT}
    for _ in NEXT:
        cells = combine(cells, steps | {(p, p): (0, "") for p in NEXT})
    return cells


_INSERTED = _insertions()


@lru_cache(maxsize=None)
def turn_cells(turn: str) -> Cells:
    """Cells of one turn, given by its role's initial and the initial of its fault or a full stop."""
    role, fault = turn
    cells = {(p, p): (DELETE, "D") for p in NEXT}
    if fault not in "bd":
        more = CUT_OFF if fault == "t" else 0
        for p, after in NEXT.items():
            cells |= {(p, q): (REROLE + more, "R") for q in after if q in ROLE}
            if role in after:
                cells[p, role] = KEEP + more, "K"
    return combine(combine(_INSERTED, cells), _INSERTED)


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and letters (Keep, Rerole, Delete, Insert) of the best repair; two letters a turn."""
    spans = [turn_cells(turns[i:i + 2]) for i in range(0, len(turns), 2)]
    while len(spans) > 1:
        last = spans[len(spans) & ~1:]
        spans = [combine(a, b) for a, b in zip(spans[::2], spans[1::2])] + last
    return min(spans[0][end] for end in (("", ""), ("", "a")) if end in spans[0]) if spans else (0, "")


@lru_cache(maxsize=1 << 14)
def usual_edits(turns: str) -> tuple[int, str]:
    """``cheapest_edits`` of short conversations, of which many have the same letters."""
    return cheapest_edits(turns)


def edited(turns: str, places: list[int], edits: str) -> list[tuple[int | None, str | None]]:
    """Place (None if inserted) and new role (None if kept) of each turn of the repaired conversation."""
    out, role, at = [], "", 0
    for edit in edits:
        place = None if edit == "I" else places[at]
        if edit == "K":
            role = turns[2 * at]
            out.append((place, None))
        elif edit != "D":
            role = NEXT[role][-1]
            out.append((place, ROLE[role]))
        at += edit != "I"
    return out


PLAN = "struct<illegal:bigint,cost:bigint,audit:string,turns:array<struct<place:bigint,role:string>>>"


def _plans(turns: Column, places: Column) -> Column:
    @F.arrow_udf(PLAN)
    def plan(shapes: pa.Array, own: pa.Array) -> pa.Array:
        out = []
        for shape, at in zip(shapes.to_pylist(), own):
            cost, audit = usual_edits(shape) if len(shape) <= 64 else cheapest_edits(shape)
            roles = shape[::2]
            out.append({"illegal": sum(a + b not in LEGAL for a, b in zip(roles, roles[1:])),
                        "cost": cost, "audit": audit,
                        "turns": [{"place": p, "role": r} for p, r in edited(shape, at.as_py(), audit)]})
        return pa.array(out, pa.struct([
            ("illegal", pa.int64()), ("cost", pa.int64()), ("audit", pa.string()),
            ("turns", pa.list_(pa.struct([("place", pa.int64()), ("role", pa.string())])))]))

    return plan(turns, places)


def order_turns(turns: DataFrame) -> DataFrame:
    """Store ``conv_id``, ``turn``, ``role`` and ``text`` with each turn's ``place`` and state.

    Places grow by conversation, turn (null first), role and text.  Null roles and
    texts read as empty.
    """
    rows = turns.where("conv_id is not null").select("conv_id", F.col("turn").cast("long").alias("turn"),
                        *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    spread = (rows.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 32))
              .sortWithinPartitions("conv_id", "turn", "role", "text"))
    return store(spread.select(
        "*", F.monotonically_increasing_id().alias("place"), F.unhex(F.sha2("text", 256)).alias("digest"),
        (~F.col("text").rlike(r"[^\x20\x09-\x0D]")).alias("blank"),
        (~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")).alias("cut_off")), "conversation-turns")


def plan_repairs(ordered: DataFrame) -> DataFrame:
    """One row per conversation: its faults and the cheapest repair.

    ``gaps`` is how many turn numbers are missing; ``blank``, ``duplicate`` (role and
    text seen earlier) and ``truncated`` (no full stop, question or exclamation mark at
    the end) count turns by their first fault; ``illegal`` counts neighbours whose roles
    can't follow each other.  ``audit`` has a letter for each edit and ``turns`` the
    place and new role of each turn that the repaired conversation has.
    """
    first = (ordered.groupBy("conv_id", "role", "digest").agg(F.min("place").alias("place"))
             .select("place", F.lit(True).alias("first")))
    fault = (F.when(F.col("blank"), "b").when(F.col("first").isNull(), "d")
             .when(F.col("cut_off"), "t").otherwise("."))
    initial = F.substring("role", 1, 1)
    letters = F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("-"), fault)
    rows = (ordered.select("conv_id", "place", "role", "blank", "cut_off").join(first, "place", "left")
            .select("conv_id", "place", fault.alias("fault"), letters.alias("letters")))
    blocks = (rows.groupBy("conv_id", F.shiftright("place", BLOCK).alias("block"))
              .agg(F.array_sort(F.collect_list(F.struct("place", "letters"))).alias("own"),
                   *(F.count_if(F.col("fault") == k[0]).alias(k) for k in ("blank", "duplicate", "truncated")))
              .withColumn("letters", F.array_join("own.letters", "")).withColumn("places", F.col("own.place")))
    whole = blocks.groupBy("conv_id").agg(
        *(F.sum(k).alias(k) for k in ("blank", "duplicate", "truncated")),
        F.array_sort(F.collect_list(F.struct("block", "letters", "places"))).alias("own"))
    plans = whole.select("conv_id", "blank", "duplicate", "truncated", _plans(
        F.array_join("own.letters", ""), F.flatten("own.places")).alias("plan"))
    gaps = ordered.groupBy("conv_id").agg(F.coalesce(
        F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))
    return plans.join(gaps, "conv_id").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "plan.*")


def repaired_turns(ordered: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of all repaired conversations: ``conv_id``, ``line`` from 0, ``role`` and ``text``.

    Inserted turns have an empty text.
    """
    lines = (plans.select("conv_id", F.posexplode("turns").alias("line", "own"))
             .select("conv_id", "line", "own.place", F.col("own.role").alias("new_role")))
    inserted = lines.where("place is null").select("conv_id", "line", F.col("new_role").alias("role"),
                                                   F.lit("").alias("text"))
    stayed = lines.where("place is not null").join(ordered.select("place", "role", "text"), "place")
    return stayed.select("conv_id", "line", F.coalesce("new_role", "role").alias("role"), "text").unionByName(inserted)


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The report of ``plan_repairs`` and the repaired turns of a table of conversation turns.

    A table without rows gives two empty results.  Turns without a conversation id are
    left out, as nothing says which turns they belong to.
    """
    ordered = order_turns(turns)
    plans = store(plan_repairs(ordered), "conversation-plans")
    return plans.drop("turns"), repaired_turns(ordered, plans)
