"""Repair the turn structure of chat conversations with the cheapest edits.

A sound conversation is an optional system turn and then user and assistant turns in
alternation, ending with an assistant turn.  Turns can be kept (K), deleted (D), given
another role (R), and empty turns inserted (I).  Iterative-deepening A* finds the
cheapest edits: a depth-first search tries the edits in alphabetical order and gives up
where the cost so far and a lower bound of the rest exceed the limit; then the limit
rises to the least cost that was cut off.  What a failed state has shown to cost at
least is remembered, so no state is searched twice under one limit.  The first way
that reaches the end is the cheapest, and the first in the alphabet among equals.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEGAL_PAIRS = {"su", "ua", "au"}
DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
ROLES = {"u": "user", "a": "assistant"}
REPAIR_TYPE = ("struct<blank: bigint, duplicate: bigint, truncated: bigint, illegal: bigint, cost: bigint, audit: string, "
               "steps: array<struct<row: int, role: string>>>")


@dataclass
class Turn:
    """What the search needs to know of a turn: its role's first letter, and whether it must go or is cut short."""
    initial: str
    useless: bool = False
    truncated: bool = False


def least_costs(turns: list[Turn]) -> list[int]:
    """For each turn a lower bound of what it and all later ones cost.

    Useless turns must be deleted, and a truncated one costs at least the penalty.  Of
    two neighbours that may not follow each other one must change, or a turn must come
    between; each turn counts in one such pair at most.
    """
    forced, bounds = 0, [0] * (len(turns) + 1)
    following: Turn | None = None
    here = after_next = 0  # for clashing pairs, from the following useful turn on and from the one after it
    for i in range(len(turns) - 1, -1, -1):
        turn = turns[i]
        if turn.useless:
            forced += DELETE
        else:
            forced += TRUNCATED * turn.truncated
            clash = 0
            if following and turn.initial + following.initial not in LEGAL_PAIRS:
                clash = DELETE - TRUNCATED if turn.truncated or following.truncated else min(DELETE, INSERT, REROLE)
            here, after_next = max(here, clash + after_next), here
            following = turn
        bounds[i] = forced + here
    return bounds


def cheapest_edits(turns: list[Turn]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits; of equally cheap ones those first in the alphabet."""
    n, bounds = len(turns), least_costs(turns)
    known: dict[tuple[int, str], int] = {}  # by turn and last role: what is left costs at least this

    def edits(i: int, last: str) -> list[tuple[str, int, tuple[int, str]]]:
        wanted = "a" if last == "u" else "u"
        found = [("I", INSERT, (i, wanted))]
        if i < n:
            turn = turns[i]
            found.insert(0, ("D", DELETE, (i + 1, last)))
            if not turn.useless:
                extra = TRUNCATED * turn.truncated
                if turn.initial == wanted or turn.initial == "s" and not last:
                    found.append(("K", extra, (i + 1, turn.initial)))
                found.append(("R", REROLE + extra, (i + 1, wanted)))
        return found

    start = (0, "")
    while True:
        limit = known.get(start, bounds[0])
        way = [[start, limit, iter(edits(*start)), None, ""]]  # state, what may be spent, edits to try, least cost cut off, letter
        while way:
            state, left, untried, cut, _ = way[-1]
            if state[0] == n and state[1] in ("", "a"):
                return limit, "".join(step[4] for step in way)
            for letter, cost, reached in untried:
                needed = cost + known.get(reached, bounds[reached[0]])
                if needed <= left:
                    way.append([reached, left - cost, iter(edits(*reached)), None, letter])
                    break
                cut = needed if cut is None else min(cut, needed)
                way[-1][3] = cut
            else:
                known[state] = cut
                way.pop()
                if way:
                    needed = way[-1][1] - left + cut
                    way[-1][3] = needed if way[-1][3] is None else min(way[-1][3], needed)


def steps_of(turns: list[Turn], audit: str) -> list[dict[str, int | str | None]]:
    """The repaired turns: the row each comes from (-1: inserted), and its role if that is new."""
    steps, row, last = [], 0, ""
    for letter in audit:
        if letter == "K":
            last = turns[row].initial
            steps.append({"row": row, "role": None})
        elif letter in "IR":
            last = "a" if last == "u" else "u"
            steps.append({"row": row if letter == "R" else -1, "role": ROLES[last]})
        row += letter != "I"
    return steps


def _repair(rows: list[dict]) -> dict:
    turns, seen, counts = [], set(), {"blank": 0, "duplicate": 0, "truncated": 0}
    for row in rows:
        fault = "blank" if row["blank"] else "duplicate" if row["content"] in seen else "truncated" if row["truncated"] else ""
        seen.add(row["content"])
        if fault:
            counts[fault] += 1
        turns.append(Turn(row["initial"], fault in ("blank", "duplicate"), fault == "truncated"))
    illegal = sum(a.initial + b.initial not in LEGAL_PAIRS for a, b in zip(turns, turns[1:], strict=False))
    cost, audit = cheapest_edits(turns)
    return counts | {"illegal": illegal, "cost": cost, "audit": audit, "steps": steps_of(turns, audit)}


def _repairs(conversations: pa.Array) -> pa.Array:
    step = pa.struct([("row", pa.int32()), ("role", pa.string())])
    counts = [(name, pa.int64()) for name in ("blank", "duplicate", "truncated", "illegal", "cost")]
    return pa.array([_repair(c.as_py()) for c in conversations], pa.struct([*counts, ("audit", pa.string()), ("steps", pa.list_(step))]))


def repair_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """One row per conversation with what was wrong, the cheapest edits and the repaired turns.

    ``gaps`` counts turn numbers missing between the first and the last.  A turn counts
    as ``blank``, else as ``duplicate`` of an earlier one (same role and text), else as
    ``truncated`` (no closing ``.``, ``!`` or ``?``).  ``illegal`` counts neighbours
    whose roles may not follow each other.  ``audit`` has a letter for each edit, and
    ``repaired`` the role and text of every turn that is left.

    Turns are taken by number, null ones first, equal ones by role and text.  A null
    role or text counts as empty, and rows with a null id form one conversation.
    Only marks of turns go to Python, not their texts.  A conversation is one value:
    its turns must fit into the memory of one task.
    """
    def column(name: str) -> Column:
        return F.col("`" + name.replace("`", "``") + "`")

    role, text = (F.coalesce(column(c), F.lit("")) for c in (role_col, text_col))
    rows = turns.select(column(id_col).alias("id"), column(turn_col).alias("turn"), role.alias("role"), text.alias("text"))
    marked = rows.select("id", F.struct(
        "turn", "role", "text",
        F.substring("role", 1, 1).alias("initial"),
        (~F.col("text").rlike(r"[^\x20\x09-\x0D]")).alias("blank"),
        F.col("text").rlike(r"[^.!?\x20\x09-\x0D][\x20\x09-\x0D]*\z").alias("truncated"),
        F.sha2(F.concat(F.length("role"), F.lit(":"), "role", "text"), 256).alias("content"),
    ).alias("row"))
    whole = marked.groupBy("id").agg(
        F.sort_array(F.collect_list("row")).alias("rows"), (F.max("row.turn") - F.min("row.turn") + 1).alias("span"))
    numbers = F.array_distinct(F.filter("rows.turn", lambda t: t.isNotNull()))
    gaps = F.coalesce(F.col("span") - F.size(numbers), F.lit(0)).cast("bigint").alias("gaps")
    marks = F.transform("rows", lambda r: F.struct(r["initial"].alias("initial"), r["blank"].alias("blank"),
                                                   r["truncated"].alias("truncated"), r["content"].alias("content")))
    found = whole.withColumn("found", F.arrow_udf(_repairs, REPAIR_TYPE)(marks))
    repaired = F.transform("found.steps", lambda s: F.struct(
        F.coalesce(s["role"], F.get("rows", s["row"])["role"]).alias("role"),
        F.coalesce(F.get(F.col("rows"), s["row"])["text"], F.lit("")).alias("text")))
    return found.select(F.col("id").alias(id_col), gaps, *[f"found.{c}" for c in ("blank", "duplicate", "truncated", "illegal", "cost", "audit")],
                        repaired.alias("repaired"))
