"""Benchmark phrases in training text, found through an FM-index per shard.

Each shard of documents is written in the alphabet of the benchmark's own
words. Any other word breaks a run, as no phrase can cross it. The shard's
suffixes are sorted, a wavelet matrix over the words before them answers rank
queries, and every phrase is searched backwards, all phrases at once. Only every
eighth text position is kept with its suffix; the others are reached by walking
back. Overlapping occurrences merge into removal spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridscout.llm.columns import packed, unpacked
from gridscout.scratch import Scratch
from gridscout.llm.textblocks import ALPHANUMERIC, blocks, mix, text_column, words

SAMPLED = 8
# benchmark words searched in one pass over the documents; more items take further passes
PASS_WORDS = 5_000_000


class FMIndex:
    """Backward search over a text of symbols 1, 2, ...; each 0 ends a run and matches nothing."""

    def __init__(self, text: np.ndarray):
        text = np.append(text, 0)
        n = len(text)
        order = self._sorted_suffixes(text)
        last = text[order - 1]
        self.levels = max(1, int(text.max()).bit_length())
        self.first = np.searchsorted(text[order], np.arange(int(text.max()) + 2))
        self.zeros, self.ranks = [], []
        for level in reversed(range(self.levels)):
            bit = (last >> level) & 1
            self.ranks.append(np.concatenate([[0], np.cumsum(bit == 0)]).astype(np.int32))
            self.zeros.append(int(self.ranks[-1][-1]))
            last = last[np.argsort(bit, kind="stable")]
        self.before = text[order - 1]
        # positions are kept at every eighth place and at the start of each run, so that no walk leaves its run
        kept = (order % SAMPLED == 0) | (self.before == 0)
        self.kept = np.concatenate([[0], np.cumsum(kept)])
        self.positions = order[kept]
        self.n = n

    @staticmethod
    def _sorted_suffixes(text: np.ndarray) -> np.ndarray:
        """Suffixes by their words up to the end of their run, sorted by doubling the compared length."""
        n = len(text)
        ends = text == 0
        rank = text + np.int64(np.count_nonzero(ends)) - 1
        rank[ends] = np.arange(np.count_nonzero(ends))  # every end differs from all others
        width = 1
        while True:
            following = np.zeros(n, np.int64)
            following[:n - width] = rank[width:] + 1
            following[ends] = 0
            keys = rank * (int(rank.max()) + 2) + following
            order = np.argsort(keys, kind="stable")
            ordered = keys[order]
            rank = np.empty(n, np.int64)
            rank[order] = np.cumsum(np.concatenate([[False], ordered[1:] != ordered[:-1]]))
            if rank[order[-1]] == n - 1:
                return order
            width *= 2

    def rank(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol stands before one of the first ``at`` suffixes."""
        start = np.zeros_like(at)
        for level, zeros, ranks in zip(reversed(range(self.levels)), self.zeros, self.ranks):
            one = (symbols >> level) & 1 == 1
            zeros_at, zeros_start = ranks[at], ranks[start]
            at = np.where(one, zeros + at - zeros_at, zeros_at)
            start = np.where(one, zeros + start - zeros_start, zeros_start)
        return at - start

    def search(self, text: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that begin with each phrase, ``length`` symbols of ``text`` from a start on."""
        low, high = np.zeros(len(starts), np.int64), np.full(len(starts), self.n, np.int64)
        for k in reversed(range(length)):
            symbols = text[starts + k]
            low = self.first[symbols] + self.rank(symbols, low)
            high = self.first[symbols] + self.rank(symbols, high)
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """The text position of each suffix, by walking back to the nearest one that is kept."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        walking = np.arange(len(rows))
        while True:
            walking = walking[self.kept[rows[walking] + 1] == self.kept[rows[walking]]]
            if not len(walking):
                return self.positions[self.kept[rows]] + steps
            symbols = self.before[rows[walking]]
            rows[walking] = self.first[symbols] + self.rank(symbols, rows[walking])
            steps[walking] += 1


@dataclass
class Phrases:
    """Distinct phrases by length, each by its place in ``text``, the items' words as symbols back to back.

    ``items`` of phrase k are item_of[cuts[k]:cuts[k + 1]].
    """

    vocabulary: np.ndarray
    likely: np.ndarray
    text: np.ndarray
    by_length: dict[int, tuple[np.ndarray, np.ndarray]]
    cuts: np.ndarray
    item_of: np.ndarray
    items: list[str]

    @classmethod
    def of(cls, rows: pa.Table, window: int) -> Phrases:
        """From the word hashes of each item: every run of ``window`` words, or the whole of a shorter item."""
        rows = rows.sort_by("item").combine_chunks()
        items, number = np.unique(np.array(rows["item"].to_pylist(), object), return_inverse=True)
        sizes = pc.list_value_length(rows["words"]).to_numpy().astype(np.int64)
        hashes = pc.list_flatten(rows["words"]).to_numpy().view(np.uint64)
        vocabulary, text = np.unique(hashes, return_inverse=True)
        text = (text + 1).astype(np.int32)
        starts, by_length, owners, seen = np.cumsum(sizes) - sizes, {}, [np.zeros((0, 2), np.int64)], 0
        for size in np.unique(np.minimum(sizes, window)).tolist():
            own = np.flatnonzero(np.minimum(sizes, window) == size)
            at, row = _expand(starts[own], starts[own] + sizes[own] - size + 1)
            key = np.full(len(at), size, np.uint64)
            for k in range(size):
                key = mix(key * np.uint64(0x9E3779B97F4A7C15) + hashes[at + k])
            _, first, phrase = np.unique(key, return_index=True, return_inverse=True)
            by_length[size] = at[first].astype(np.int32), np.arange(seen, seen + len(first), dtype=np.int32)
            owners.append(np.unique(np.column_stack([phrase + seen, number[own][row]]), axis=0))
            seen += len(first)
        owners = np.concatenate(owners)
        likely = np.zeros(1 << 20, bool)
        likely[vocabulary >> np.uint64(44)] = True
        return cls(vocabulary, likely, text, by_length, np.searchsorted(owners[:, 0], np.arange(seen + 1)),
                   owners[:, 1].astype(np.int32), items.tolist())

    def symbols(self, hashes: np.ndarray) -> np.ndarray:
        """Each word's symbol, or 0 where no phrase has it."""
        out = np.zeros(len(hashes), np.int64)
        maybe = np.flatnonzero(self.likely[hashes >> np.uint64(44)])
        at = np.minimum(np.searchsorted(self.vocabulary, hashes[maybe]), len(self.vocabulary) - 1)
        out[maybe] = np.where(self.vocabulary[at] == hashes[maybe], at + 1, 0)
        return out


def _expand(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges low..high, and the range each belongs to."""
    sizes = high - low
    owner = np.repeat(np.arange(len(low)), sizes)
    return np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + low[owner], owner


def find_phrases(texts: pa.Array, phrases: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Phrases in a shard of texts.

    Returns each text's word count; the words inside occurrences as rows of
    (text, word, first byte, end byte); and rows of (text, item) for the items that occur.
    """
    n_words = np.zeros(len(texts), np.int64)
    symbols, places, first, seen = [], [], [], 0
    shortest = min(phrases.by_length, default=0)
    for lo, hi, data, offsets in blocks(texts):
        found = words(data, offsets, ALPHANUMERIC)
        sizes = np.diff(found.row_offsets)
        n_words[lo:hi] = sizes
        if not shortest or not len(found.hashes):
            continue
        row = np.repeat(np.arange(lo, hi), sizes)
        own = phrases.symbols(found.hashes)
        known = np.flatnonzero(own)
        # runs of known words in one row that are long enough for the shortest phrase
        run = np.cumsum(np.concatenate([[True], (np.diff(known) > 1) | (np.diff(row[known]) > 0)])[:len(known)])
        keep = np.bincount(run, minlength=1)[run] >= shortest
        known, run = known[keep], run[keep]
        at = row[known] - lo
        symbols.append(own[known])
        places.append(np.column_stack([row[known], known - found.row_offsets[at], found.starts[known] - offsets[at],
                                       found.ends[known] - offsets[at]]))
        first.append(run + seen)
        seen += int(run[-1]) + 1 if len(run) else 0
    if not sum(map(len, symbols)):
        return n_words, np.zeros((0, 4), np.int64), np.zeros((0, 2), np.int64)
    symbols, places, run = map(np.concatenate, (symbols, places, first))
    # the text of the index: runs with a 0 between them; place[k] is where word k stands in it
    new_run = np.diff(run, prepend=run[0]) != 0
    place = np.arange(len(symbols)) + np.cumsum(new_run)
    text = np.zeros(place[-1] + 1, np.int64)
    text[place] = symbols
    word_at = np.zeros(len(text), np.int64)
    word_at[place] = np.arange(len(symbols))
    index = FMIndex(text)
    change = np.zeros(len(symbols) + 1, np.int64)
    pairs = [np.zeros(0, np.int64)]
    here = np.zeros(len(phrases.vocabulary) + 1, bool)
    here[text] = True
    for length, (starts, numbers) in phrases.by_length.items():
        usable = here[phrases.text[starts]]
        for k in range(1, length):
            usable &= here[phrases.text[starts + k]]
        starts, numbers = starts[usable], numbers[usable]
        low, high = index.search(phrases.text, starts, length)
        suffixes, phrase = _expand(low, high)
        at = word_at[index.locate(suffixes)]
        np.add.at(change, at, 1)
        np.add.at(change, at + length, -1)
        hit = np.unique(places[at, 0] * len(phrases.cuts) + numbers[phrase])
        number = hit % len(phrases.cuts)
        item, owner = _expand(phrases.cuts[number], phrases.cuts[number + 1])
        pairs.append((hit // len(phrases.cuts))[owner] * len(phrases.items) + phrases.item_of[item])
    pairs = np.unique(np.concatenate(pairs))
    return (n_words, places[np.cumsum(change[:-1]) > 0],
            np.column_stack([pairs // max(1, len(phrases.items)), pairs % max(1, len(phrases.items))]))


def merged_spans(marks: list[tuple[int, int, int]]) -> list[dict]:
    """Byte ranges of runs of consecutive words, from sorted (word, first byte, end byte)."""
    spans, last = [], None
    for word, start, end in marks:
        if spans and word == last + 1:
            spans[-1]["end"] = end
        else:
            spans.append({"start": start, "end": end})
        last = word
    return spans


SPAN = "array<struct<start: int, end: int>>"
FOUND = {"n_words": "long", "n_hit": "long", "spans": SPAN, "items": "array<string>"}
# the words hit so far, carried from one pass to the next
MARKS = {"marks": "array<array<int>>"}


def _word_hashes(benchmark: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = []
            for _, _, data, offsets in blocks(text_column(batch, "text")):
                found = words(data, offsets, ALPHANUMERIC)
                hashes += np.split(found.hashes.view(np.int64), found.row_offsets[1:-1])
            yield pa.RecordBatch.from_arrays([batch.column("item"), pa.array(hashes, pa.list_(pa.int64()))],
                                             names=["item", "words"])

    return benchmark.mapInArrow(run, "item string, words array<long>").filter("size(words) > 0")


def find_contamination(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", window: int = 10,
                       item_col: str = "item_id", item_text: str = "text") -> DataFrame:
    """``docs`` with the benchmark passages of each whole text.

    Adds n_words, n_hit (words inside an occurrence of ``window`` consecutive
    item words, or of a whole shorter item), spans (merged byte ranges of those
    words in the UTF-8 text) and items (sorted ids of the items that occur).
    Columns of these names are replaced; all others stay as they are. Null and
    blank texts and items have no words; items without an id are left out.
    """
    scratch = Scratch(docs.sparkSession, "contamination")
    items = scratch.keep(_word_hashes(benchmark.select(F.col(item_col).cast("string").alias("item"),
                                                       F.col(item_text).alias("text")).filter("item IS NOT NULL")))
    total = items.agg(F.sum(F.size("words"))).first()[0] or 0
    parts = total // PASS_WORDS + 1
    rows = packed(docs, text_col)
    for part in range(parts):
        own = items.filter(F.pmod(F.xxhash64("item"), F.lit(parts)) == part).toArrow()
        rows = _search(rows, Phrases.of(own, window))
        rows = scratch.keep(rows) if part + 1 < parts else rows
    return unpacked(rows, docs, text_col, {c: c for c in FOUND})


def _search(docs: DataFrame, phrases: Phrases) -> DataFrame:
    """One pass over the documents; adds to what an earlier pass over other items has found."""
    shared = docs.sparkSession.sparkContext.broadcast(phrases)
    again = "marks" in docs.columns
    made = {**FOUND, **MARKS}
    types = [pa.int64(), pa.int64(), pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])),
             pa.list_(pa.string()), pa.list_(pa.list_(pa.int32()))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:  # a batch is a shard with an index of its own
            n_words, hits, occurring = find_phrases(text_column(batch, "text"), shared.value)
            marks = [set(map(tuple, x)) for x in batch.column("marks").to_pylist()] if again else [
                set() for _ in range(len(n_words))]
            items = [set(x) for x in batch.column("items").to_pylist()] if again else [set() for _ in marks]
            for row, *mark in hits.tolist():
                marks[row].add(tuple(mark))
            for row, item in occurring.tolist():
                items[row].add(shared.value.items[item])
            marks = [sorted(m) for m in marks]
            columns = n_words, [len(m) for m in marks], [merged_spans(m) for m in marks], [sorted(i) for i in items], marks
            kept = [c for c in batch.schema.names if c not in made]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *map(pa.array, columns, types)],
                                             names=[*kept, *made])

    schema = docs.drop(*made).select("*", *(F.lit(None).cast(t).alias(c) for c, t in made.items())).schema
    return docs.mapInArrow(run, schema)


def without_contamination(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", window: int = 10) -> DataFrame:
    """The documents that hold no benchmark passage, with their columns as they are."""
    found = find_contamination(packed(docs, text_col), benchmark, "text", window)
    return unpacked(found.filter("n_hit = 0"), docs, text_col)
