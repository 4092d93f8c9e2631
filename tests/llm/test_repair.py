"""Conversation repair against a search over all edits, on small made-up conversations."""

from __future__ import annotations

import random
import re
from hashlib import sha256
from itertools import product

from wardflow.llm import repair

SCHEMA = "conv_id long, turn long, role string, text string, part string, cost string"


def plain_repair(kinds: list[str]) -> tuple[int, str]:
    """The least (cost, audit) over all edits with at most two insertions in a row."""
    best = None
    for edits in product(*[[i * "I" + e for i in range(3) for e in ("D", "K", "Ru", "Ra")] for _ in kinds], ["", "I", "II"]):
        for inserted in product("ua", repeat=sum(e.count("I") for e in edits)):
            roles, cost, new = "", 0, iter(inserted)
            for kind, edit in zip([*kinds, None], edits):
                for _ in range(edit.count("I")):
                    roles, cost = roles + next(new), cost + 5
                edit = edit.lstrip("I")
                if edit == "D":
                    cost += 2
                elif edit:
                    if kind[1:] in ("blank", "duplicate"):
                        break
                    roles += kind[0] if edit == "K" else edit[1]
                    cost += (edit != "K") + 5 * (kind[1:] == "truncated")
            else:
                if re.fullmatch("(s?(ua)+)?", roles):
                    audit = "".join(e.replace("Ru", "R").replace("Ra", "R") for e in edits)
                    best = min(best or (cost, audit), (cost, audit))
    return best


def test_cheapest_edits_match_a_search_over_all():
    draw = random.Random(2)
    for _ in range(40):
        kinds = [draw.choice("suua?a") + draw.choice(["", "", *repair.FAULTS]) for _ in range(draw.randrange(4))]
        cost, chosen = repair.join_parts([repair.part_moves(kinds)])
        assert (cost, "".join(a for _, a in chosen)) == plain_repair(kinds), kinds


def test_parts_together_equal_the_whole():
    draw = random.Random(3)
    kinds = [draw.choice("suaua?") + draw.choice(["", "", *repair.FAULTS]) for _ in range(300)]
    whole = repair.join_parts([repair.part_moves(kinds)])
    for size in (1, 7, 100):
        cost, chosen = repair.join_parts([repair.part_moves(kinds[i:i + size]) for i in range(0, 300, size)])
        assert (cost, "".join(a for _, a in chosen)) == (whole[0], whole[1][0][1])


def test_reports_on_odd_conversations(spark):
    # Made-up turns: out of order, missing, repeated, empty and without a number, role or text.
    turns = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 3, "assistant", "Hi!"), (1, 3, "assistant", "Hi!"),
             (2, 1, "assistant", "First."), (2, 2, "assistant", "Second."), (3, 5, "user", " "), (3, None, None, None),
             (None, 1, "user", "No id."), (None, 2, "assistant", "None at all. \n"), (5, 0, "user", "Cut off"),
             *[(6, n, "user" if n % 2 else "assistant", f"{n}.") for n in range(1, 5001)]]
    rows = spark.createDataFrame([(*t, "x", "y") for t in turns], SCHEMA)
    ids = spark.createDataFrame([(i,) for i in (1, 2, 3, None, 4, 5, 6, 6)], "conv_id long")
    found = {r.conv_id: r for r in repair.conversation_reports(rows, ids).collect()}

    def digest(*lines: str) -> str:
        return sha256("\n".join(lines).encode()).hexdigest()

    assert tuple(found[1])[1:] == (1, 0, 1, 0, 1, 2, "KKKD", digest("system:Be brief.", "user:Hello?", "assistant:Hi!"))
    assert tuple(found[2])[1:] == (0, 0, 0, 0, 1, 1, "RK", digest("user:First.", "assistant:Second."))
    assert tuple(found[3])[1:] == (0, 2, 0, 0, 1, 4, "DD", digest(""))
    assert tuple(found[4])[1:] == (0, 0, 0, 0, 0, 0, "", digest(""))
    assert tuple(found[5])[1:] == (0, 0, 0, 1, 0, 2, "D", digest(""))
    assert found[None].repaired_sha256 == digest("user:No id.", "assistant:None at all. \n")
    assert (found[6].cost, found[6].audit) == (0, "K" * 5000) and len(found) == 7
    assert repair.repair_conversations(rows.limit(0)).count() == 0
