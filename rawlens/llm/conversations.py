"""Repair the structure of conversations with the cheapest edits.

A sound conversation is empty, or has an optional system turn and then turns of user
and assistant in alternation, ending with the assistant. Damaged ones are repaired by
edits: keep a turn (K), give it another role (R), delete it (D) or insert an empty one (I).

All ways to edit a conversation form a lattice: turns read so far, and what has been
put out last. Two Dijkstra searches, from its start and from its end, meet halfway. They
go on until every crossing of the least cost is settled. Of all cheapest paths through these,
the one whose edits spell the least text is taken.

Only a letter for role and fault of each turn goes into that search. Texts stay in
Spark's tables, so a very long conversation costs its task a few bytes a turn.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from rawlens.llm.text import WHITE_SPACE

#: What each edit costs. A truncated turn that stays costs more.
RENAME, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: After nothing, a system turn, a user turn and an assistant turn: the role that comes next, and the state it leads to.
STATES = 4
WANTED, THEN = ("u", "u", "a", "u"), (2, 2, 3, 2)
BEFORE = ((), (0,), (0, 1, 3), (2,))
COMPLETE = (0, 3)
ROLES = {"u": "user", "a": "assistant"}
#: Letters for the first fault of a turn.
SOUND, BLANK, REPEATED, CUT = "-", "b", "d", "t"

Edge = tuple[str, int, int]


def _edits(initials: str, faults: str, node: int) -> Iterator[Edge]:
    """Edits from a node of the lattice, as letter, cost and the node each leads to."""
    turn, state = divmod(node, STATES)
    following = turn * STATES + THEN[state]
    if turn < len(initials):
        yield "D", DELETE, node + STATES
        if faults[turn] not in (BLANK, REPEATED):
            extra = TRUNCATED if faults[turn] == CUT else 0
            if initials[turn] == WANTED[state]:
                yield "K", extra, following + STATES
            else:
                yield "R", RENAME + extra, following + STATES
                if initials[turn] == "s" and state == 0:
                    yield "K", extra, (turn + 1) * STATES + 1
    yield "I", INSERT, following


def _edits_into(initials: str, faults: str, node: int) -> Iterator[Edge]:
    """Edits that lead to a node, with the node each comes from."""
    turn, state = divmod(node, STATES)
    sources = [turn * STATES + before for before in BEFORE[state]]
    if turn:
        sources += [source - STATES for source in sources] + [node - STATES]
    for source in sources:
        for letter, cost, target in _edits(initials, faults, source):
            if target == node:
                yield letter, cost, source


def cheapest_edits(initials: str, faults: str) -> tuple[int, str, list[tuple[int | None, str | None]]]:
    """Cost, edits, and the turns that result.

    ``initials`` and ``faults`` have a letter for each turn. A resulting turn is the number of its
    source, if any, and its role, if that is new.
    """
    last = len(initials) * STATES
    heaps = [(0, 0)], [(0, last + state) for state in COMPLETE]
    settled: tuple[dict[int, int], dict[int, int]] = {}, {}
    best = INSERT * 2 + DELETE * len(initials)  # more than deleting all turns
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best:
        side = min((0, 1), key=lambda s: (heaps[s][0][0], len(settled[s])))
        cost, node = heapq.heappop(heaps[side])
        if node in settled[side]:
            continue
        settled[side][node] = cost
        other_side = settled[1 - side]
        best = min(best, cost + other_side.get(node, best))
        for _, price, other in (_edits_into if side else _edits)(initials, faults, node):
            best = min(best, cost + price + other_side.get(other, best))
            if other not in settled[side]:
                heapq.heappush(heaps[side], (cost + price, other))
    ahead, behind = settled
    # Cost still to come at each node of a cheapest path, from the crossings back to the start.
    left: dict[int, int] = {}
    waiting = [node for node, cost in ahead.items() if any(
        cost + price + behind.get(other, best + 1) == best for _, price, other in _edits(initials, faults, node))]
    while waiting:
        node = waiting.pop()
        if node not in left:
            left[node] = best - ahead[node]
            waiting += [source for _, price, source in _edits_into(initials, faults, node) if ahead.get(source, -1 - price) + price == ahead[node]]
    node, rest, audit, out = 0, best, [], []
    while rest or node < last or node - last not in COMPLETE:
        letter, price, following = min(edge for edge in _edits(initials, faults, node)
                                       if rest - edge[1] in (left.get(edge[2]), behind.get(edge[2])))
        turn, state = divmod(node, STATES)
        if letter != "D":
            out.append((None if letter == "I" else turn, None if letter == "K" else ROLES[WANTED[state]]))
        audit.append(letter)
        node, rest = following, rest - price
    return best, "".join(audit), out


def _plan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        cost, audit, turns = zip(*map(cheapest_edits, batch["initials"], batch["faults"]))
        yield batch.assign(cost=cost, audit=audit, turns=turns)


def number_turns(turns: DataFrame) -> DataFrame:
    """``turns(conv_id, turn, role, text)`` with each turn's ``place`` in its conversation, from 0, and its ``fault``.

    Turns are taken by number, NULL first, and by role and text where numbers repeat. NULL
    roles and texts count as a space. The first fault that fits is given: blank (no character but white
    space), repeated (role and text stood earlier in the conversation), or cut off (not
    closed by ``.``, ``!`` or ``?``).
    """
    filled = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    alike = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    bare = F.rtrim("text", F.lit(WHITE_SPACE))
    fault = (F.when(bare == "", BLANK).when(F.row_number().over(alike) > 1, REPEATED)
             .when(~F.right(bare, F.lit(1)).isin(".", "!", "?"), CUT).otherwise(SOUND))
    return filled.withColumn("place", F.row_number().over(in_order) - 1).withColumn("fault", fault)


def plan_repairs(numbered: DataFrame) -> DataFrame:
    """One row per conversation of :func:`number_turns`: how to repair it.

    Columns: ``conv_id``; ``initials`` and ``faults``, a letter for each turn; ``cost`` and
    ``audit`` of the cheapest edits; and ``turns``, the resulting ones with ``place`` (of the source, NULL if
    inserted) and ``role`` (NULL if kept).
    """
    initial = F.left("role", F.lit(1))
    letters = F.array_sort(F.collect_list(F.struct("place", F.when(initial.isin("s", "u", "a"), initial).otherwise("-").alias("initial"), "fault")))
    joined = lambda field: F.array_join(F.transform("letters", lambda x: x[field]), "")
    coded = numbered.groupBy("conv_id").agg(letters.alias("letters")).select("conv_id", joined("initial").alias("initials"), joined("fault").alias("faults"))
    shape = (f"conv_id {coded.schema['conv_id'].dataType.simpleString()}, initials string, faults string, cost long, audit string, "
             "turns array<struct<place:int,role:string>>")
    return coded.mapInPandas(_plan, shape)


def repaired_turns(numbered: DataFrame, plans: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` of all conversations after their repair, with turns numbered from 0."""
    planned = plans.select(F.col("conv_id").alias("conv"), F.posexplode("turns").alias("turn", "new"))
    same = F.col("conv").eqNullSafe(F.col("conv_id")) & (F.col("new.place") == F.col("place"))
    return planned.join(numbered.drop("turn"), same, "left").select(
        F.col("conv").alias("conv_id"), "turn", F.coalesce("new.role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
