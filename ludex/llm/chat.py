"""Renders conversations as chat text, repairing the order of roles at the least cost.

A legal conversation may begin with a system turn, and then user and assistant
take turns, the user first.  Where the turns break that order, dynamic
programming over the last role picks the cheapest mix of repairs: merging a turn
into the one before, giving it another role, or inserting an empty turn.

A conversation is dealt in parts of ``PART`` turn numbers.  A part first reports
what it costs from each role before it to each role after it.  Folding these
small tables gives every part its first and last role, and with them each part
is repaired and rendered on its own.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART = 256
ROWS_PER_GROUP = 4000

ROLES = ("system", "user", "assistant")
START = len(ROLES)
#: Roles that may follow each role, and the start.
LEGAL = {0: (1,), 1: (2,), 2: (1,), START: (0, 1)}
MERGE, RELABEL, INSERT = 1, 2, 3
#: A conversation of system turns alone gets an empty user turn, so it does not end in one.
ENDS = (INSERT, 0, 0, 0)

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"


def render_conversations(turns: DataFrame) -> DataFrame:
    """Rendered text of each conversation, in parts.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``.  Turns are ordered by
    ``turn``, ties by role and text, and null turns come last.  Roles are read
    without regard to case or outer blanks; an unknown or null role counts as
    one that must be changed.  A null text is empty.  Rows that are repeated as
    a whole count once, and rows without ``conv_id`` are left out.  Chat markers
    within a text are broken by a blank, so a text cannot start a turn.

    Returns ``conv_id``, ``part`` (from 0; only conversations with turn numbers
    of 256 or more have several, to be joined in order), ``text``, ``cost``, and
    how many turns were ``merged``, ``relabelled`` and ``inserted``.
    """
    turns = turns.select("conv_id", F.col("turn").cast("long"), F.lower(F.trim("role")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = turns.where("conv_id is not null").distinct()
    turns = turns.withColumn("part", F.coalesce(F.floor(F.col("turn") / PART), F.lit((1 << 62) - 1)))
    groups = turns.count() // ROWS_PER_GROUP + 1
    group = F.pmod(F.xxhash64("conv_id", "part"), F.lit(groups))
    dealt = turns.withColumn("group", group)
    costs = dealt.groupBy("group").applyInPandas(_part_costs, "conv_id long, part long, costs array<long>")
    paths = costs.groupBy(F.pmod(F.xxhash64("conv_id"), F.lit(groups))).applyInPandas(_paths, "conv_id long, part long, number long, first int, last int, final boolean")
    paths = paths.withColumn("group", group)
    out = "conv_id long, part long, text string, cost long, merged long, relabelled long, inserted long"
    return dealt.groupBy("group").cogroup(paths.groupBy("group")).applyInPandas(_render, out)


def repair(roles: list[str | None], first: int = START, last: int | None = None) -> tuple[int, list[tuple[int, str, int | None]]]:
    """The least cost and, for each turn, its role, how it is joined (``new``, ``merge`` or ``insert``) and what is inserted before it.

    ``first`` is the role before the turns, ``last`` the role they must end with.
    """
    costs, steps = _walk(roles, first)
    role = int(np.argmin(costs + np.array(ENDS))) if last is None else last
    total, path = int(costs[role]), []
    for before in reversed(steps):
        previous, how, inserted = before[role]
        path.append((role, how, inserted))
        role = previous
    return total, path[::-1]


FAR = 1 << 40


def _step(before: int, after: int) -> tuple[int, str, int | None]:
    """Cost and way to put a turn of role ``after`` behind the role ``before``."""
    if after in LEGAL[before]:
        return 0, "new", None
    if after == before:
        return MERGE, "merge", None
    between = [role for role in LEGAL[before] if after in LEGAL[role]]
    return (INSERT, "insert", between[0]) if between else (FAR, "new", None)


STEPS = {(before, after): _step(before, after) for before in LEGAL for after in range(START)}


def _walk(roles: list[str | None], first: int) -> tuple[np.ndarray, list[dict[int, tuple]]]:
    costs, steps = [FAR] * (START + 1), []
    costs[first] = 0
    for role in roles:
        best, chosen = [FAR] * (START + 1), {}
        for after in range(START):
            change = 0 if role == ROLES[after] else RELABEL
            options = [(costs[before] + STEPS[before, after][0] + change, before) for before in LEGAL]
            best[after], before = min(options)
            chosen[after] = (before, *STEPS[before, after][1:])
        costs = best
        steps.append(chosen)
    return np.array(costs), steps


def _sorted(rows: pd.DataFrame) -> pd.DataFrame:
    return rows.sort_values(["conv_id", "part", "turn", "role", "text"], na_position="last")


def _part_costs(rows: pd.DataFrame) -> pd.DataFrame:
    """For each part, the least cost from each role before it to each role after it, as one list."""
    out = []
    for (conversation, part), some in _sorted(rows).groupby(["conv_id", "part"], sort=False):
        roles = some["role"].tolist()
        out.append((conversation, part, np.concatenate([_walk(roles, first)[0] for first in range(START + 1)])))
    return pd.DataFrame(out, columns=["conv_id", "part", "costs"])


def _paths(rows: pd.DataFrame) -> pd.DataFrame:
    """The role before and after each part on the cheapest way through its conversation."""
    out = []
    for conversation, parts in rows.sort_values(["conv_id", "part"]).groupby("conv_id", sort=False):
        costs, ways = np.full(START + 1, FAR), []
        costs[START] = 0
        for table in parts["costs"]:
            through = costs[:, None] + np.reshape(table, (START + 1, START + 1))
            ways.append(through.argmin(0))
            costs = through.min(0)
        last, found = int(np.argmin(costs + np.array(ENDS))), []
        for way in reversed(ways):
            found.append((int(way[last]), last))
            last = int(way[last])
        for number, (part, (first, last)) in enumerate(zip(parts["part"], reversed(found))):
            out.append((conversation, part, number, first, last, number == len(parts) - 1))
    return pd.DataFrame(out, columns=["conv_id", "part", "number", "first", "last", "final"])


def _render(rows: pd.DataFrame, paths: pd.DataFrame) -> pd.DataFrame:
    known = {(path.conv_id, path.part): path for path in paths.itertuples()}
    out = []
    for key, some in _sorted(rows).groupby(["conv_id", "part"], sort=False):
        path = known[key]
        roles = some["role"].tolist()
        cost, steps = repair(roles, path.first, path.last)
        pieces, opened = [], path.first != START
        for (role, how, inserted), text in zip(steps, some["text"]):
            if how == "merge":
                pieces.append("\n")
            else:
                pieces.append(CLOSE if opened else "")
                pieces.append("" if inserted is None else f"{OPEN}{ROLES[inserted]}\n{CLOSE}")
                pieces.append(f"{OPEN}{ROLES[role]}\n")
            pieces.append(text.replace("<|", "< |"))
            opened = True
        if path.final:
            pieces.append(CLOSE)
            if path.last == 0:
                pieces.append(f"{OPEN}user\n{CLOSE}")
                cost += INSERT
        ways = [how for _, how, _ in steps]
        changed = sum(role != ROLES[step[0]] for role, step in zip(roles, steps))
        out.append((key[0], path.number, "".join(pieces), cost, ways.count("merge"), changed, ways.count("insert") + (path.final and path.last == 0)))
    return pd.DataFrame(out, columns=["conv_id", "part", "text", "cost", "merged", "relabelled", "inserted"])
