"""Conversation repair against trying all edits, on chat turns made up for the tests."""

import itertools
import random
import re

import pytest

from gridscout.llm import repair

SCHEMA = "conv_id long, turn int, role string, text string, row string, block int"


def _cheapest(turns, faults):
    """The least (cost, edits) over every combination of edits, with up to three inserted turns at each place."""
    best = None
    steps = [[("D", "", 4)] + ([("K", t, 3 * (f == "t"))] + [("R", r, 3 + 3 * (f == "t")) for r in "ua"] if f in ".t" else [])
             for t, f in zip(turns, faults)]
    inserts = [[("I", r, 3) for r in p] for n in range(3) for p in itertools.product("ua", repeat=n)]
    for own in itertools.product(*steps):
        for between in itertools.product(inserts, repeat=len(turns) + 1):
            path = [*between[0], *(e for step, more in zip(own, between[1:]) for e in (step, *more))]
            if re.fullmatch("(s?(ua)+)?", "".join(role for _, role, _ in path)):
                found = sum(cost for *_, cost in path), "".join(edit for edit, *_ in path)
                best = min(best or found, found)
    return best


def test_cheapest_edits_equal_trying_all():
    cases = [(t, f) for n in range(3) for t in itertools.product("suax", repeat=n) for f in itertools.product(".tb", repeat=n)]
    for turns, faults in cases + [("aus", "..."), ("uus", "t.d"), ("sau", ".t.")]:
        assert repair.cheapest_edits("".join(turns), "".join(faults)) == _cheapest(turns, faults), (turns, faults)


@pytest.mark.parametrize("size", [7, 40, 100])
def test_stretches_change_nothing(size):
    rnd = random.Random(size)
    for _ in range(30):
        turns = "".join(rnd.choice("uuaasx") for _ in range(size))
        faults = "".join(rnd.choice("....tbd") for _ in range(size))
        whole = repair.cheapest_edits(turns, faults)
        assert all(repair.cheapest_edits(turns, faults, stretch) == whole for stretch in (1, 3, 32))


def test_repair(spark):
    chat = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Hello."),  # in order
            (2, 5, "user", "One."), (2, 5, "user", "One."), (2, 8, "user", "Two"), (2, None, None, None),
            (3, None, "assistant", " \n"), (3, None, "tool", "x!\n"),
            (4, 0, "user", ""), (None, 1, "user", "Yes!")]
    chat += [(5, k, "ua"[k % 2] + "x", f"Turn {k}.") for k in range(600)]
    table = spark.createDataFrame([(*r, "clash", 1) for r in chat], SCHEMA)
    faults, turns = repair.repair(table)
    found = {r.conv_id: tuple(r)[1:] for r in faults.collect()}
    assert found == {1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 1, 1, 1, 3, 14, "DKDR"), 3: (0, 1, 0, 0, 1, 8, "DD"), 4: (0, 1, 0, 0, 0, 4, "D"),
                     None: (0, 0, 0, 0, 0, 3, "KI"), 5: (0, 0, 0, 0, 0, 0, "K" * 600)}
    rows = {}
    for r in turns.orderBy("conv_id", "place").collect():
        rows.setdefault(r.conv_id, []).append((r.role, r.text))
    assert rows.pop(5) == [(r[2], r[3]) for r in chat[-600:]]
    assert rows == {1: [(r[2], r[3]) for r in chat[:3]], 2: [("user", "One."), ("assistant", "Two")], None: [("user", "Yes!"), ("assistant", "")]}
    assert [t.count() for t in repair.repair(table.limit(0))] == [0, 0]
