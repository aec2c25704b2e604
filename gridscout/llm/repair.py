"""Conversations brought back to the order of turns that chat training expects.

A well-formed conversation is an optional system turn and then pairs of a user
and an assistant turn. Turns can be kept, given another role, deleted or
inserted, each at a cost. The cheapest way is the lightest derivation of a
weighted hypergraph: its items are beginnings of a repaired conversation, and
each edit derives a new item from one at hand. The agenda hands out items by
(cost, edits so far). Every edit makes an item heavier, so that an item is final
when it is first handed out, and the search ends with the first complete one.

Long conversations are searched in stretches: each yields an item for every
role it can begin after and end with, and those combine by the same rule.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from gridscout.scratch import Scratch

BLOCK_TURNS = 256  # turns of one conversation that are numbered and searched together
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3
# the role that may follow: after nothing, a system, a user or an assistant turn
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
COMPLETE = ("", "a")
ROLES = {"u": "user", "a": "assistant"}

Item = tuple[int, str]  # cost and edits
_ANY = r"[^\x20\x09-\x0D]"


def lightest(start: Item, place: tuple, derive: Callable[[Item, tuple], Iterator[tuple[Item, tuple]]],
             is_goal: Callable[[tuple], bool]) -> dict[tuple, Item]:
    """Places with their final items, in the order they became final, up to the first goal."""
    agenda, final = [(*start, place)], {}
    while agenda:
        cost, edits, place = heapq.heappop(agenda)
        if place in final:
            continue
        final[place] = cost, edits
        if is_goal(place):
            break
        for item, following in derive((cost, edits), place):
            if following not in final:
                heapq.heappush(agenda, (*item, following))
    return final


def _edits(turns: str, faults: str) -> Callable:
    """The edits that may follow a beginning (turns read, last role)."""
    def derive(item: Item, place: tuple) -> Iterator[tuple[Item, tuple]]:
        (cost, edits), (k, last) = item, place
        follows = FOLLOWS[last]
        if k < len(turns):
            yield (cost + DELETE, edits + "D"), (k + 1, last)
            if faults[k] in ".t":  # neither blank nor a duplicate
                more = TRUNCATED * (faults[k] == "t")
                if turns[k] in follows:
                    yield (cost + KEEP + more, edits + "K"), (k + 1, turns[k])
                if turns[k] != follows[-1]:
                    yield (cost + REROLE + more, edits + "R"), (k + 1, follows[-1])
        yield (cost + INSERT, edits + "I"), (k, follows[-1])

    return derive


def cheapest_edits(turns: str, faults: str, stretch: int = BLOCK_TURNS) -> Item:
    """Cost and edits of one conversation, given the initial and the fault of each turn.

    Edits are K (keep), R (other role), D (delete) and I (insert), the least in
    ASCII of equally cheap ones.
    """
    if len(turns) <= stretch:
        found = lightest((0, ""), (0, ""), _edits(turns, faults), lambda place: place[0] == len(turns) and place[1] in COMPLETE)
        return list(found.values())[-1]
    through = []
    for start in range(0, len(turns), stretch):
        own = turns[start:start + stretch]
        ends: dict[str, list[tuple[Item, str]]] = {}
        for before in FOLLOWS:
            found = lightest((0, ""), (0, before), _edits(own, faults[start:start + stretch]), lambda place: False)
            ends[before] = [(item, last) for (k, last), item in found.items() if k == len(own)]
        through.append(ends)

    def derive(item: Item, place: tuple) -> Iterator[tuple[Item, tuple]]:
        (cost, edits), (k, last) = item, place
        if k < len(through):
            for (more, further), end in through[k][last]:
                yield (cost + more, edits + further), (k + 1, end)

    found = lightest((0, ""), (0, ""), derive, lambda place: place[0] == len(through) and place[1] in COMPLETE)
    return list(found.values())[-1]


def repaired_turns(turns: str, edits: str) -> Iterator[tuple[int | None, str | None]]:
    """(turn, new role) of each turn of the result; an inserted one has no turn, one that is kept no new role."""
    k, last = 0, ""
    for edit in edits:
        if edit != "D":
            last = turns[k] if edit == "K" else FOLLOWS[last][-1]
            yield None if edit == "I" else k, None if edit == "K" else ROLES[last]
        k += edit != "I"


def _initial(role: Column) -> Column:
    """The first letter of a role as it is judged; any other than s, u and a is x."""
    first = F.substring(role, 1, 1)
    return F.when(first.isin("s", "u", "a"), first).otherwise("x")


def number_turns(rows: DataFrame, scratch: Scratch) -> DataFrame:
    """(conv, block, row, role, text, initial, fault) of rows (conv, turn, role, text).

    ``row`` counts from 0 in each block of turn numbers. Turns without a number
    come first; of equal numbers the order is by role and text. ``fault`` is b
    (blank), d (a duplicate of an earlier turn), t (truncated) or a dot.
    """
    block = F.coalesce(F.floor(F.col("turn") / BLOCK_TURNS), F.lit(-(1 << 60)))
    order = [F.col("turn").asc_nulls_first(), "role", "text"]
    # each distinct turn's first mention, found without gathering a conversation
    seen = W.partitionBy("conv", "role", F.xxhash64("text"), F.sha2("text", 256)).orderBy(F.col("turn").asc_nulls_first())
    fault = (F.when(~F.col("text").rlike(_ANY), "b").when(F.col("again") > 1, "d")
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "t").otherwise("."))
    rows = rows.withColumn("again", F.row_number().over(seen)).withColumn("block", block)
    row = F.row_number().over(W.partitionBy("conv", "block").orderBy(*order, "again")) - 1
    return scratch.keep(rows.select("conv", "block", row.alias("row"), "turn", "role", "text", _initial(F.col("role")).alias("initial"),
                                    fault.alias("fault")))


def repair(conversations: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
           text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """The faults and cheapest repair of each conversation, and the repaired turns.

    The first table has a row for each conversation: conv_col, gaps (missing turn
    numbers), blank, duplicate and truncated (turns by their first fault), illegal
    (neighbours whose roles may not follow each other), cost and audit (the edits
    in order). The second has conv_col, place (from 0), role and text.

    Null roles and texts count as one blank, and so does a null conversation as
    one of its own. Tables without rows give tables without rows. Other columns
    are not read.
    """
    scratch = Scratch(conversations.sparkSession, "repair")
    rows = conversations.select(F.col(conv_col).alias("conv"), F.col(turn_col).cast("long").alias("turn"),
                                F.coalesce(role_col, F.lit(" ")).alias("role"), F.coalesce(text_col, F.lit(" ")).alias("text"))
    conv_type = rows.schema["conv"].dataType.simpleString()
    rows = number_turns(rows, scratch)
    marks = F.sort_array(F.collect_list(F.struct("row", "initial", "fault")))
    blocks = rows.groupBy("conv", "block").agg(
        marks.alias("m"), F.min("turn").alias("low"), F.max("turn").alias("high"), F.count_distinct("turn").alias("turns"),
        *[F.count_if(F.col("fault") == letter).alias(name) for letter, name in (("b", "blank"), ("d", "duplicate"), ("t", "truncated"))])
    # a block has whole turn numbers, so that distinct ones add up
    found = blocks.groupBy("conv").agg(
        F.sort_array(F.collect_list(F.struct("block", F.array_join("m.initial", "").alias("turns"), F.array_join("m.fault", "").alias("faults")))).alias("blocks"),
        F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("turns"), F.lit(0)).alias("gaps"),
        *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")])
    letters = F.array_join("blocks.turns", "")
    legal = F.regexp_count(letters, F.lit("(?=su|ua|au)"))
    found = found.withColumn("illegal", F.greatest(F.length(letters) - 1 - legal, F.lit(0)).cast("long"))
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items = [cheapest_edits(*("".join(b[c] for b in blocks) for c in ("turns", "faults")))
                     for blocks in batch.column("blocks").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([cost for cost, _ in items], pa.int64()), pa.array([edits for _, edits in items], pa.string())],
                names=[*batch.schema.names, "cost", "audit"])

    schema = found.select("*", F.lit(0).cast("long").alias("cost"), F.lit("").alias("audit")).schema
    found = scratch.keep(found.mapInArrow(run, schema))

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv", "place", "block", "row", "new_role"]
        for batch in batches:
            for at, (blocks, edits) in enumerate(zip(batch.column("blocks").to_pylist(), batch.column("audit").to_pylist())):
                of_turn = [(b["block"], row) for b in blocks for row in range(len(b["turns"]))]
                made = [(*(of_turn[k] if k is not None else (None, None)), role)
                        for k, role in repaired_turns("".join(b["turns"] for b in blocks), edits)]
                block, row, role = zip(*made) if made else ((), (), ())
                conv = pa.repeat(batch.column("conv")[at], len(made))
                yield pa.RecordBatch.from_arrays([conv, pa.array(range(len(made)), pa.int64()), pa.array(block, pa.int64()),
                                                  pa.array(row, pa.int32()), pa.array(role, pa.string())], names=names)

    turns = found.select("conv", "blocks", "audit").mapInArrow(
        rebuild, f"conv {conv_type}, place long, block long, row int, new_role string").alias("n")
    same = F.col("n.conv").eqNullSafe(F.col("r.conv")) & (F.col("n.block") == F.col("r.block")) & (F.col("n.row") == F.col("r.row"))
    repaired = turns.join(rows.alias("r"), same, "left").select(
        F.col("n.conv").alias(conv_col), "place", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return found.select(F.col("conv").alias(conv_col), *counts, "cost", "audit"), repaired
