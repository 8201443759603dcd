"""Conversation repair, against a plain search from the end. All turns are made up."""

import random
import re

from rawlens.llm.conversations import cheapest_edits, number_turns, plan_repairs, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, place string"


def best_edits(initials: str, faults: str) -> tuple[int, str]:
    """Least cost and then least text of all ways to edit, over turns and states: nothing, s, u or a came last."""
    wanted, then, n = "uuau", (2, 2, 3, 2), len(initials)
    best = {(n, s): (0, "") if s in (0, 3) else (1000, "") for s in range(4)}
    for i in range(n, -1, -1):
        for s in range(4) if i < n else ():
            ways = {"D": (2, (i + 1, s))}
            if faults[i] in "-t":
                extra = 5 * (faults[i] == "t")
                ways["R"] = (1 + extra, (i + 1, then[s]))
                if initials[i] == wanted[s] or (initials[i] == "s" and s == 0):
                    ways["K"] = (extra, (i + 1, 1 if initials[i] == "s" else then[s]))
            best[i, s] = min((cost + best[to][0], letter + best[to][1]) for letter, (cost, to) in ways.items())
        for _ in range(3):  # insertions stay at a turn
            for s in range(4):
                cost, audit = best[i, then[s]]
                best[i, s] = min(best[i, s], (cost + 5, "I" + audit))
    return best[0, 0]


def test_edits_are_the_cheapest_and_spell_least():
    draw = random.Random(7)
    for _ in range(5000):
        n = draw.randrange(12)
        initials, faults = "".join(draw.choices("sua-", [2, 8, 8, 1], k=n)), "".join(draw.choices("-bdt", [6, 1, 1, 1], k=n))
        cost, audit, turns = cheapest_edits(initials, faults)
        assert (cost, audit) == best_edits(initials, faults)
        roles = "".join((role or initials[place])[0] for place, role in turns)
        assert re.fullmatch("(s?(ua)+)?", roles) and len(turns) == len(audit) - audit.count("D")


def test_a_long_conversation_takes_few_steps():
    assert cheapest_edits("ua" * 50_000 + "u", "-" * 100_001)[:2] == (2, "K" * 100_000 + "D")


def test_repair_of_a_table(spark):
    turns = spark.createDataFrame([
        (1, 0, "user", "What is it?", ""), (1, 1, "user", "A tree.", ""), (1, 1, "user", "A tree.", ""), (1, 3, "user", "Thanks!", ""),
        (None, None, "user", "Who?", None), (None, 5, "assistant", "Me.", None), (3, 0, None, None, "x"), (4, 0, "system", "Be kind", "")], SCHEMA)
    numbered = number_turns(turns)
    assert sorted((row.conv_id or 0, row.place, row.fault) for row in numbered.collect()) == [
        (0, 0, "-"), (0, 1, "-"), (1, 0, "-"), (1, 1, "-"), (1, 2, "d"), (1, 3, "-"), (3, 0, "b"), (4, 0, "t")]
    plans = plan_repairs(numbered)
    assert {row.conv_id: (row.cost, row.audit) for row in plans.collect()} == {1: (5, "DKDR"), None: (0, "KK"), 3: (2, "D"), 4: (2, "D")}
    rows = sorted((row.conv_id or 0, row.turn, row.role, row.text) for row in repaired_turns(numbered, plans).collect())
    assert rows == [(0, 0, "user", "Who?"), (0, 1, "assistant", "Me."), (1, 0, "user", "A tree."), (1, 1, "assistant", "Thanks!")]
    none = number_turns(turns.limit(0))
    assert repaired_turns(none, plan_repairs(none)).collect() == []
