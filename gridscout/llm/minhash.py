"""Near-duplicate documents by circulant MinHash, confirmed on full shingle sets.

A signature needs only two permutations of the shingle universe. The first
scatters the shingles; the second, shifted by one place more for each
coordinate, orders them anew. Bands of coordinates put similar documents into
common buckets, and every link is then confirmed by the exact Jaccard
similarity of the two whole sets.

No bucket is expanded into all its pairs. Its members are first compared with
one of them, the centre. Members that this joins need no further comparison
with each other, as only groups are asked for. Whoever stays apart is compared
with other centres and, once few are left, with every member of the bucket
outside its own group, so that no link between groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridscout.operators.components import connected_components
from gridscout.scratch import Scratch
from gridscout.llm.textblocks import NOT_SPACE, blocks, mix, text_column, words

BANDS, ROWS = 26, 5  # finds a pair of similarity 0.8 with probability 0.99997
_PIECE = 1 << 18
LEAST_PARITY_BITS = 1024


def shingle_sets(batch: pa.RecordBatch, text: str, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each row's whole text."""
    for _, _, data, offsets in blocks(text_column(batch, text)):
        found = words(data, offsets, NOT_SPACE)
        h, rows = found.hashes, found.row_offsets
        grams = h.copy()
        for k in range(1, size):
            grams[:-k or None] = mix(grams[:-k or None] * np.uint64(0xD6E8FEB86659FD93) + h[k:])
        for lo, hi in zip(rows[:-1], rows[1:]):
            if hi - lo >= size:
                row = np.sort(grams[lo:hi - size + 1])
                yield row[np.flatnonzero(np.diff(row, prepend=~row[:1]))]
            elif hi > lo:  # fewer words than a shingle: the whole sequence is one
                one = np.array([hi - lo], np.uint64)
                for x in h[lo:hi]:
                    one = mix(one * np.uint64(3) + x)
                yield one
            else:
                yield h[:0]


def _second_permutation(x: np.ndarray) -> None:
    """A fixed permutation of the 32-bit numbers, in place."""
    x ^= x >> np.uint32(16)
    x *= np.uint32(0x7FEB352D)
    x ^= x >> np.uint32(15)
    x *= np.uint32(0x846CA68B)
    x ^= x >> np.uint32(16)


def signature(shingles: np.ndarray, size: int = BANDS * ROWS) -> np.ndarray:
    """All coordinates from one scattering and one permutation read at shifted places."""
    scattered = (mix(shingles) >> np.uint64(32)).astype(np.uint32)
    least, shifts = np.full(size, 0xFFFFFFFF, np.uint32), np.arange(size, dtype=np.uint32)[:, None]
    for lo in range(0, len(scattered), _PIECE // size):
        x = scattered[None, lo:lo + _PIECE // size] - shifts
        _second_permutation(x)
        np.minimum(least, x.min(axis=1), out=least)
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    """For each signature (row) one key per band, made from the band's coordinates and its number."""
    keys = np.arange(BANDS, dtype=np.uint64)
    for k in range(ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + least[:, k::ROWS])
    return keys


def sketches(least: np.ndarray) -> np.ndarray:
    """For each signature (row) the last bit of every coordinate, 64 coordinates to a number."""
    bits = np.pad((least & np.uint32(1)).astype(np.uint8), ((0, 0), (0, -least.shape[1] % 64)))
    return np.packbits(bits, axis=1).view(np.uint64)


def parity(shingles: np.ndarray) -> np.ndarray:
    """Whether an odd number of shingles falls on each of 4 to 8 places a shingle, 64 places to a number.

    A shingle that only one of two sets has changes one place, so two parities
    never differ in more places than the sets in shingles. The places are a power
    of two; the halves of a parity, combined by xor, are that of half the places.
    """
    places = max(LEAST_PARITY_BITS, 1 << (4 * len(shingles) - 1).bit_length()) if len(shingles) else LEAST_PARITY_BITS
    odd = np.bincount((shingles & np.uint64(places - 1)).astype(np.int64), minlength=places) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64)


def _parities_differ(one: str, two: str) -> str:
    """SQL for the number of places in which two parities differ, the larger folded once if their lengths do.

    Null where the lengths are further apart.
    """
    fold = "zip_with(slice({0}, 1, size({0}) div 2), slice({0}, size({0}) div 2 + 1, size({0}) div 2), (x, y) -> x ^ y)"
    count = "aggregate(zip_with({0}, {1}, (x, y) -> bit_count(x ^ y)), 0, (s, x) -> s + x)"
    return (f"CASE size({one}) / size({two}) WHEN 1 THEN {count.format(one, two)} "
            f"WHEN 2 THEN {count.format(fold.format(one), two)} WHEN 0.5 THEN {count.format(one, fold.format(two))} END")


def _allowed(percent: int, places: int) -> int:
    """In how many bits the sketches of documents of the least similarity asked for may differ.

    Such a pair exceeds it with a probability under one in a million.
    """
    differ = (1 - percent / 100) / 2
    return int(places * differ + 5 * (places * differ * (1 - differ)) ** 0.5 + 1)


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.array(list(rows.astype(np.int64)), pa.list_(pa.int64()))


def _signatures(docs: DataFrame, size: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            count, one, two, least = [], [], [], []
            for s in shingle_sets(batch, "text", size):
                count.append(len(s))
                one.append(int(mix(s ^ np.uint64(0x5BD1E995)).sum(dtype=np.uint64).astype(np.int64)))
                two.append(int(mix(s + np.uint64(0x27D4EB2F)).sum(dtype=np.uint64).astype(np.int64)))
                least.append(signature(s))
            least = np.array(least, np.uint32).reshape(-1, BANDS * ROWS)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(count, pa.int64()), pa.array(one, pa.int64()), pa.array(two, pa.int64()),
                 _lists(band_keys(least)), _lists(sketches(least))], names=["id", "n", "s1", "s2", "keys", "bits"])

    return docs.mapInArrow(run, "id long, n long, s1 long, s2 long, keys array<long>, bits array<long>")


def _sets(docs: DataFrame, size: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch, "text", size))
            odd = pa.array([parity(s) for s in sets], pa.list_(pa.int64()))
            sets = pa.array([s.astype(np.int64) for s in sets], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("id"), sets, odd], names=["id", "shingles", "parity"])

    return docs.mapInArrow(run, "id long, shingles array<long>, parity array<long>")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5,
                    percent: int = 80) -> DataFrame:
    """(id_col, n_shingles, component_id, kept), one row per row of ``docs``.

    Two documents are linked when their sets of ``shingle_words``-word shingles
    have a Jaccard similarity of ``percent`` / 100 or more; component_id is the
    least id reachable over links, and the document of that id is kept.

    A null, empty or blank text has no shingles and is linked with nothing. Texts
    of fewer words are one shingle. Rows without an id are linked with nothing
    and kept, with a null component_id. Rows that repeat an id count as one
    document and get the same decision. Other columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "near-duplicates")
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = scratch.keep(_signatures(docs, shingle_words))
    # equal sets are one class, named by its least id
    classes = scratch.keep(signed.filter("n > 0 AND id IS NOT NULL").groupBy("n", "s1", "s2")
                           .agg(F.min("id").alias("first"), F.any_value("keys").alias("keys"),
                                F.any_value("bits").alias("bits")))
    rows = classes.select(F.col("first").alias("id"), "n", "bits", F.explode("keys").alias("key"))
    centres = rows.groupBy("key").agg(F.min("id").alias("centre"), F.count("*").alias("m")).filter("m > 1")
    shared = scratch.keep(rows.join(centres, "key"))
    members = scratch.keep(docs.join(shared.select("id").distinct(), "id", "left_semi"))
    sets = scratch.keep(_sets(members, shingle_words))
    scratch.drop(members)

    def confirmed(pairs: DataFrame) -> DataFrame:
        """The pairs (id, id2) whose whole sets are similar enough, as links (a, b)."""
        common = F.size(F.array_intersect("sa", "sb"))
        return (pairs.select(F.least("id", "id2").alias("a"), F.greatest("id", "id2").alias("b")).distinct()
                .join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("sa")), "a")
                .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("sb")), "b")
                .filter(100 * common >= percent * (F.size("sa") + F.size("sb") - common)).select("a", "b"))

    differ = " + ".join(f"bit_count(bits[{k}] ^ bits2[{k}])" for k in range(-(-BANDS * ROWS // 64)))
    may_match = F.expr(f"100 * least(n, n2) >= {percent} * greatest(n, n2) AND {differ} <= {_allowed(percent, BANDS * ROWS)}")
    # sets of the least similarity asked for differ in this many shingles, and their parities in no more places
    parity_match = F.expr(f"coalesce({100 + percent} * ({_parities_differ('parity', 'parity2')}) <= {100 - percent} * (n + n2), true)")
    partner = [F.col(c).alias(f"{c}2") for c in ("id", "n", "bits")]
    first = shared.filter("id = centre").select("key", *partner).distinct()
    links = scratch.keep(confirmed(shared.filter("id != centre").join(first, "key").filter(may_match)))
    before = None
    while True:
        groups = connected_components(links, scratch)
        named = shared.filter("m > 2").join(groups, "id", "left").withColumn("own", F.coalesce("component", "id"))
        main = named.filter("id = centre").select("key", F.col("own").alias("main")).distinct()
        # members outside the group of their bucket's centre; buckets of two have been compared in full
        apart = scratch.keep(named.join(main, "key").filter("own != main").select("key", "id", "n", "bits", "own", "m"))
        size, left = apart.agg(F.count("*"), F.coalesce(F.sum("m"), F.lit(0))).first()
        if left == 0:
            break
        # parities rule out nearly all pairs that are not linked; by the keys a pair comes up in its first common bucket only
        more_of = sets.select("id", "parity").join(classes.select(F.col("first").alias("id"), "keys"), "id")
        apart_more = apart.join(more_of, "id")
        others = named.join(apart.select("key").distinct(), "key", "left_semi").join(more_of, "id").select(
            "key", *partner, F.col("own").alias("own2"), F.col("parity").alias("parity2"), F.col("keys").alias("keys2"))
        # as long as single centres join most of those apart, draw one more for each bucket; then compare them with all
        last = before is not None and 2 * left > before or left <= 4 * size
        if not last:
            drawn = F.min(F.struct(F.xxhash64("id2", F.lit(left)).alias("h"), "id2", "n2", "bits2", "own2", "parity2", "keys2")).alias("c")
            others = others.groupBy("key").agg(drawn).select("key", "c.*")
        earlier = "slice({0}, 1, array_position({0}, key) - 1)"
        more = (apart_more.join(others, "key").filter("own != own2").filter(may_match)
                .filter(parity_match))
        if last:
            more = more.filter(f"NOT arrays_overlap({earlier.format('keys')}, {earlier.format('keys2')})")
        # the groups found so far stand for their links
        grouped = groups.select(F.col("id").alias("a"), F.col("component").alias("b"))
        links = scratch.keep(grouped.union(confirmed(more)))
        if last:
            groups = connected_components(links, scratch)
            break
        before = left
    of_class = classes.select("n", "s1", "s2", "first").join(groups.withColumnRenamed("id", "first"), "first", "left")
    of_class = of_class.select("n", "s1", "s2", F.coalesce("component", "first").alias("component"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return signed.select("id", "n", "s1", "s2").join(of_class, ["n", "s1", "s2"], "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5,
                            percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, all columns as they are."""
    found = near_duplicates(docs, id_col, text_col, shingle_words, percent)
    gone = Scratch(docs.sparkSession, "near-duplicates-gone").keep(found.filter("NOT kept").select(id_col).distinct())
    return docs.join(gone, id_col, "left_anti")
