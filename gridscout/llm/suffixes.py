"""Passages that repeat an earlier one, by difference-cover suffix sorting.

All strings of 100 bytes that are equal share the same anchor: of their 32-byte
pieces, the one with the least hash. The stretches of text around anchors that
occur once can't repeat and drop out. Of equal stretches all but the earliest
repeat as a whole, which their hashes show before any text moves. The distinct
ones left are dealt out by anchor, and each task sorts the suffixes of its
stretches: those at two of three places by triples, named and sorted
recursively, then the remaining ones by merging. In suffix order, equal strings
are neighbours; all but the earliest of each are repeats.

A phrase that very many texts hold in different surroundings would gather too
many stretches in one task. The strings around it are grouped one by one instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridscout.scratch import Scratch
from gridscout.llm.textblocks import PLAIN_CODE, blocks, hash_ranges, text_column

GRAM = 32
SORTED_BYTES = 2_000_000  # text sorted at once, unless the stretches of one anchor are longer
MOST_STRETCHES = 100_000  # distinct stretches of one anchor that one task sorts
NO_ID = 2**63 - 1


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The suffixes of a sequence of positive numbers in order."""
    n = len(text)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: text[i:].tolist()), np.int64)
    t = np.concatenate([text.astype(np.int64), np.zeros(3, np.int64)])
    ones, twos = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)
    sample = np.concatenate([ones, twos])
    base = int(t.max()) + 1
    if base < 2**20:
        keys = (t[sample] * base + t[sample + 1]) * base + t[sample + 2]
    else:  # name the first two numbers before adding the third
        _, pairs = np.unique(t[sample] * base + t[sample + 1], return_inverse=True)
        keys = pairs * base + t[sample + 2]
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    names = np.empty(len(sample), np.int64)
    names[order] = np.cumsum(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    if names[order[-1]] < len(sample):
        order = suffix_array(names)
        names[order] = np.arange(1, len(sample) + 1)
    rank = np.zeros(n + 4, np.int64)
    rank[sample] = names
    sorted_sample = sample[order]
    if n % 3 == 1:
        sorted_sample = sorted_sample[sorted_sample < n]
    rest = np.arange(0, n, 3)
    wide = len(sample) + 2
    by_one = lambda i: t[i] * wide + rank[i + 1]
    rest = rest[np.argsort(by_one(rest), kind="stable")]
    # merge: against places 1 mod 3 one number and a rank decide, against 2 mod 3 two numbers and a rank
    first, second = sorted_sample[sorted_sample % 3 == 1], sorted_sample[sorted_sample % 3 == 2]
    _, heads = np.unique(np.concatenate([t[rest] * base + t[rest + 1], t[second] * base + t[second + 1]]), return_inverse=True)
    rest_two, second_two = heads[:len(rest)] * wide + rank[rest + 2], heads[len(rest):] * wide + rank[second + 2]
    result = np.empty(n, np.int64)
    place = np.arange(len(rest)) + np.searchsorted(by_one(first), by_one(rest)) + np.searchsorted(second_two, rest_two)
    result[place] = rest
    free = np.ones(n, bool)
    free[place] = False
    result[free] = sorted_sample
    return result


def anchored(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """(row, first start, number of starts, anchor hash, anchors, hash of the whole stretch) of runs of strings.

    A run is consecutive ``size``-byte strings with one anchor hash, a stretch the text that they cover."""
    n = len(data)
    none = tuple(np.zeros(0, np.int64) for _ in range(6))
    if n < size:
        return none
    starts = np.arange(n - GRAM + 1)
    grams = hash_ranges(data, starts, starts + GRAM, PLAIN_CODE)
    least = (grams & ~np.uint64(2**30 - 1)) | starts.astype(np.uint64)  # the hash, then the place
    width, wanted = 1, size - GRAM + 1
    while 2 * width <= wanted:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < wanted:
        least = np.minimum(least[:len(least) - (wanted - width)], least[wanted - width:])
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(least)]
    inside = np.flatnonzero(np.arange(len(least)) + size <= offsets[row + 1])
    if not len(inside):
        return none
    place = (least[inside] & np.uint64(2**30 - 1)).astype(np.int64)
    anchor, row = grams[place].view(np.int64), row[inside]
    new = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])])
    first = np.flatnonzero(new)
    moved = np.concatenate([[True], place[1:] != place[:-1]]) | new
    count = np.diff(first, append=len(new))
    stretch = hash_ranges(data, inside[first], inside[first] + count + size - 1, PLAIN_CODE).view(np.int64)
    return (row[first], inside[first] - offsets[row[first]], count, anchor[first],
            np.add.reduceat(moved.astype(np.int64), first), stretch)


def repeats(stretches: list[bytes], starts: np.ndarray, size: int) -> np.ndarray:
    """Which of the first starts[k] strings of each stretch k occur earlier, stretches being in order."""
    lengths = np.array([len(s) for s in stretches])
    begin = np.cumsum(lengths + 1) - lengths - 1
    data = np.frombuffer(b"\0".join(stretches) + b"\0", np.uint8)
    text = data.astype(np.int64) + len(stretches) + 1
    text[begin + lengths] = np.arange(1, len(stretches) + 1)  # every end differs from all others
    wanted = np.repeat(begin - np.cumsum(starts) + starts, starts) + np.arange(starts.sum())
    asked = np.full(len(text), -1, np.int64)
    asked[wanted] = np.arange(len(wanted))
    order = suffix_array(text)
    order = order[asked[order] >= 0]
    prefix = hash_ranges(data, order, order + size, PLAIN_CODE)
    group = np.flatnonzero(np.concatenate([[True], prefix[1:] != prefix[:-1]]))
    earliest = np.minimum.reduceat(order, group)
    again = np.ones(len(wanted), bool)
    again[asked[earliest]] = False
    return again


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 100,
                   most_stretches: int = MOST_STRETCHES) -> DataFrame:
    """(id_col, n_bytes, n_removed, spans, kept), one row per row of ``docs``.

    A byte is removed when a string of ``size`` bytes that covers it also starts
    earlier: in a document of smaller id, or before in the same one. spans are the
    maximal removed byte ranges of the UTF-8 text and kept the other bytes, joined.

    Null and empty texts have no bytes. Rows without an id come last. Rows that
    repeat an id are ordered by a hash of their texts; rows equal in both count as
    one and get the same result. Other columns of ``docs`` are not read.

    ``most_stretches`` bounds what one task sorts and has no effect on the result.
    """
    scratch = Scratch(docs.sparkSession, "repeats")
    row = ["id", "text_key"]
    docs = docs.select(F.col(id_col).alias(id_col), F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"),
                       F.coalesce(text_col, F.lit("")).alias("text")).withColumn("text_key", F.xxhash64("text"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, offsets in blocks(text_column(batch, "text")):
                at, start, n, anchor, places, stretch = anchored(data, offsets, size)
                own = batch.slice(lo, hi - lo).select(row).take(pa.array(at))
                yield pa.RecordBatch.from_arrays(
                    [*own.columns, pa.array(anchor), pa.array(stretch),
                     *(pa.array(x.astype(np.int32)) for x in (start, n, places))],
                    names=[*row, "anchor", "stretch", "start", "n", "places"])

    once = docs.select(*row, "text").filter(F.octet_length("text") >= size)
    place, same = F.struct(*row, "start"), ["anchor", "stretch", "n"]
    runs = scratch.keep(once.mapInArrow(
        find, "id long, text_key long, anchor long, stretch long, start int, n int, places int"))
    shared = runs.groupBy("anchor").agg(F.sum("places").alias("m")).filter("m > 1").select("anchor")
    shared_runs = scratch.keep(runs.join(shared, "anchor", "left_semi"))
    scratch.drop(runs)
    firsts = scratch.keep(shared_runs.groupBy(*same).agg(
        F.min(place).alias("first"), F.count("*").alias("copies"), F.any_value("places").alias("places")))
    copies = (shared_runs.join(firsts.filter("copies > 1").select(*same, "first"), same).filter(place != F.col("first"))
              .select(*row, "start", F.expr(f"start + n + {size - 1}").alias("end")))

    anchors = (firsts.groupBy("anchor").agg(F.sum("places").alias("m"), F.count("*").alias("distinct")).filter("m > 1")
               .select("anchor", (F.col("distinct") > most_stretches).alias("many")))
    marked = (firsts.join(anchors, "anchor").groupBy(F.col("first.id").alias("id"), F.col("first.text_key").alias("text_key"))
              .agg(F.collect_list(F.struct("first.start", "n", "anchor", "many")).alias("runs")))
    stretches = scratch.keep(
        once.join(marked, row).select(*row, F.encode("text", "UTF-8").alias("text"), F.explode("runs").alias("run"))
        .select(*row, "run.*", F.expr(f"substring(text, run.start + 1, run.n + {size - 1})").alias("bytes")))

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.column("n").to_numpy().astype(np.int64)
            data = np.frombuffer(b"".join(batch.column("bytes").to_pylist()), np.uint8)
            owner = np.repeat(np.arange(len(n)), n)
            offset = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
            begin = (np.cumsum(n + size - 1) - n - size + 1)[owner] + offset
            start = batch.column("start").to_numpy()[owner] + offset
            own = batch.select([*row, "anchor"]).take(pa.array(owner))
            string = hash_ranges(data, begin, begin + size, PLAIN_CODE).view(np.int64)
            yield pa.RecordBatch.from_arrays([*own.columns, pa.array(start.astype(np.int32)), pa.array(string)],
                                             names=[*row, "anchor", "start", "string"])

    single = scratch.keep(stretches.filter("many").mapInArrow(
        strings, "id long, text_key long, anchor long, start int, string long"))
    earliest = single.groupBy("anchor", "string").agg(F.min(place).alias("first"), F.count("*").alias("m")).filter("m > 1")
    again = (single.join(earliest, ["anchor", "string"]).filter(place != F.col("first"))
             .select(*row, "start", F.expr(f"start + {size}").alias("end")))

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, held_bytes = [], 0

        def result() -> pa.RecordBatch:
            table = pa.Table.from_batches(held).sort_by([(c, "ascending") for c in (*row, "start")])
            keys = [table[c].to_numpy() for c in (*row, "start")]
            other = np.any([np.diff(k) != 0 for k in keys], axis=0)  # repeated rows bring the same stretch again
            table = table.filter(pa.array(np.concatenate([[True], other])))
            n, start = table["n"].to_numpy().astype(np.int64), table["start"].to_numpy()
            again = repeats(table["bytes"].to_pylist(), n, size)
            owner = np.repeat(np.arange(len(n)), n)
            place = start[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
            owner, place = owner[again], place[again]
            new = np.concatenate([[True], (np.diff(owner) > 0) | (np.diff(place) > 1)])[:len(owner)]
            first = np.flatnonzero(new)
            last = np.append(first[1:], len(owner)) - 1 if len(first) else first
            own = table.select(row).take(pa.array(owner[first])).combine_chunks()
            spans = [pa.array(x.astype(np.int32)) for x in (place[first], place[last] + size)]
            return pa.RecordBatch.from_arrays([*(c.combine_chunks() for c in own.columns), *spans],
                                              names=[*row, "start", "end"])

        for batch in batches:  # sorted by anchor
            anchor = batch.column("anchor").to_numpy()
            cuts = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
            total = np.cumsum(batch.column("n").to_numpy().astype(np.int64) + size)
            lo = 0
            for cut in cuts:
                before = held_bytes + (total[cut - 1] if cut else 0) - (total[lo - 1] if lo else 0)
                if before >= SORTED_BYTES and (cut or held and held[-1].column("anchor")[-1].as_py() != anchor[0]):
                    if cut > lo:
                        held.append(batch.slice(lo, cut - lo))
                    yield result()
                    held, held_bytes, lo = [], 0, int(cut)
            held.append(batch.slice(lo))
            held_bytes += int(total[-1] - (total[lo - 1] if lo else 0))
        if held:
            yield result()

    dealt = stretches.filter("NOT many").drop("many").repartition("anchor").sortWithinPartitions("anchor")
    found = scratch.keep(dealt.mapInArrow(sort, "id long, text_key long, start int, end int").union(copies).union(again)
                         .groupBy(*row).agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("found")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, spans, kept = [], [], [], []
            for text, found in zip(batch.column("text"), batch.column("found").to_pylist()):
                raw, merged = text.as_py().encode(), []
                for span in found or ():
                    if merged and span["start"] <= merged[-1]["end"]:
                        merged[-1]["end"] = max(merged[-1]["end"], span["end"])
                    else:
                        merged.append(span)
                edges = [0, *(x for s in merged for x in (s["start"], s["end"])), len(raw)]
                kept.append(b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])))
                sizes.append(len(raw))
                removed.append(len(raw) - len(kept[-1]))
                spans.append(merged)
            span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(id_col), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, span),
                 pa.array(kept, pa.binary())], names=[id_col, "n_bytes", "n_removed", "spans", "kept"])

    made = {"n_bytes": "long", "n_removed": "long", "spans": "array<struct<start: int, end: int>>", "kept": "binary"}
    schema = docs.select(id_col, *(F.lit(None).cast(t).alias(c) for c, t in made.items())).schema
    return docs.join(found, row, "left").select(id_col, "text", "found").mapInArrow(cut, schema)
