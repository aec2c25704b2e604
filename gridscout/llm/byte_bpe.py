"""Byte-level BPE encoding and decoding with the ranks of a public vocabulary.

Texts are split by the vocabulary's pattern. A piece that is itself a token is
resolved by a minimal perfect hash of the vocabulary: one table slot per token,
found without probing and confirmed by comparing the bytes. Any other piece is
merged on a heap over its linked bytes, lowest rank first, leftmost first.
"""

from __future__ import annotations

import base64
import heapq
import re
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridscout.llm.textblocks import PLAIN_CODE, blocks, hash_ranges, mix, text_column

# the split pattern published with the vocabulary
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# the same pattern for texts of ASCII and accented Latin letters only, in which it runs twice as fast
_LATIN = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
LATIN_PATTERN = rf"'(?:[stmd]|re|ve|ll)| ?[{_LATIN}]+| ?[0-9]+| ?[^\s0-9{_LATIN}]+|\s+(?!\S)|\s+"
NOT_LATIN = rf"[^\t-\r -~{_LATIN}]"
PIECE_CHARS = 1 << 20  # of a longer text, so many pieces at a time are encoded
# merged pieces of up to so many bytes are kept for their next occurrence, until all take so much memory
KEPT_PIECE, KEPT_BYTES = 64, 32 << 20


def _hashes(pieces: list[bytes]) -> np.ndarray:
    ends = np.cumsum([len(p) for p in pieces])
    return hash_ranges(np.frombuffer(b"".join(pieces), np.uint8), np.concatenate([[0], ends[:-1]]), ends, PLAIN_CODE)


class PerfectHash:
    """A minimal perfect hash of distinct 64-bit keys: n keys, n slots.

    Keys fall into small buckets. The largest buckets first, each gets the first
    shift that sends all of its keys to free slots; keys alone in their bucket
    take the slots left over, noted as such.
    """

    def __init__(self, keys: np.ndarray):
        self.n = len(keys)
        self.buckets = max(1, self.n // 3)
        self.shift = np.zeros(self.buckets, np.int64)
        self.keys_at = np.full(self.n, -1, np.int64)
        bucket = (keys % np.uint64(self.buckets)).astype(np.int64)
        size = np.bincount(bucket, minlength=self.buckets)
        free = np.ones(self.n, bool)
        for n in range(int(size.max()), 1, -1):
            own = np.flatnonzero(size[bucket] == n)
            own = own[np.argsort(bucket[own], kind="stable")].reshape(-1, n)  # a row for each bucket
            shift = 0
            while len(own):
                slots = self._slots(keys[own], shift)
                ordered = np.sort(slots, axis=1)
                fits = free[slots].all(axis=1) & (ordered[:, 1:] != ordered[:, :-1]).all(axis=1)
                # of the buckets that want a slot in this turn, the first gets it
                wanted = slots[fits].ravel()
                _, first = np.unique(wanted, return_index=True)
                won = np.zeros(len(wanted), bool)
                won[first] = True
                fits[fits] = won.reshape(-1, n).all(axis=1)
                self.shift[bucket[own[fits, 0]]] = shift
                self.keys_at[slots[fits]] = own[fits]
                free[slots[fits]] = False
                own, shift = own[~fits], shift + 1
        alone = np.flatnonzero(size[bucket] == 1)
        left = np.flatnonzero(free)
        self.shift[bucket[alone]] = -1 - left
        self.keys_at[left] = alone

    def _slots(self, keys: np.ndarray, shift) -> np.ndarray:
        step = np.asarray(shift).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mix(keys + step) % np.uint64(self.n)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of the only known key that each given one may equal."""
        shift = self.shift[(keys % np.uint64(self.buckets)).astype(np.int64)]
        return self.keys_at[np.where(shift < 0, -1 - shift, self._slots(keys, np.maximum(shift, 0)))]


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The token ids of one piece: merges of its bytes on a heap, lowest rank first, then leftmost."""
    n = len(piece)
    after, before = list(range(1, n + 2)), list(range(-1, n))
    heap = [(ranks[pair], i, i + 2) for i in range(n - 1) if (pair := piece[i:i + 2]) in ranks]
    heapq.heapify(heap)
    while heap:
        _, i, end = heapq.heappop(heap)
        middle = after[i]
        if middle < 0 or middle >= n or after[middle] != end:
            continue  # one of the two has been merged since
        after[i], after[middle] = end, -1
        if end < n:
            before[end] = i
            if (r := ranks.get(piece[i:after[end]])) is not None:
                heapq.heappush(heap, (r, i, after[end]))
        if i > 0 and (r := ranks.get(piece[before[i]:end])) is not None:
            heapq.heappush(heap, (r, before[i], end))
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i:after[i]]])
        i = after[i]
    return ids


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one range after the other."""
    return np.arange(int(lengths.sum())) + np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)


class Pieces:
    """Distinct pieces back to back in one array, each with its token ids back to back in another."""

    def __init__(self, pieces: list[bytes], ids: list[list[int]]):
        self.text = np.frombuffer(b"".join(pieces), np.uint8)
        self.ids = np.fromiter(chain.from_iterable(ids), np.int32)
        self.lengths, self.counts = (np.fromiter(map(len, x), np.int64, len(x)) for x in (pieces, ids))
        self.starts, self.firsts = np.cumsum(self.lengths) - self.lengths, np.cumsum(self.counts) - self.counts

    def equal(self, at: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Whether the piece ``at`` each place has the bytes of that range of ``data``."""
        same = self.lengths[at] == ends - starts
        if len(maybe := np.flatnonzero(same)):
            size = (ends - starts)[maybe]
            bytes_equal = data[_ranges(starts[maybe], size)] == self.text[_ranges(self.starts[at[maybe]], size)]
            same[maybe] = np.logical_and.reduceat(bytes_equal, np.cumsum(size) - size)
        return same


class MergedPieces(Pieces):
    """Pieces merged before, found by their hash; they are forgotten when they take too much memory."""

    def __init__(self):
        super().__init__([], [])
        self.keys, self.at = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of the only piece that each key may stand for, -1 if there is none."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        place = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[place] == keys, self.at[place], -1)

    def add(self, keys: np.ndarray, pieces: list[bytes], ids: list[list[int]]) -> None:
        """Add pieces whose keys are sorted, distinct and new."""
        if self.text.nbytes + self.ids.nbytes + 48 * len(self.keys) > KEPT_BYTES:
            self.__init__()
        new, n = Pieces(pieces, ids), len(self.keys)
        new.starts += len(self.text)
        new.firsts += len(self.ids)
        for name in ("text", "ids", "lengths", "counts", "starts", "firsts"):
            setattr(self, name, np.concatenate([getattr(self, name), getattr(new, name)]))
        place = np.searchsorted(self.keys, keys)
        self.keys, self.at = np.insert(self.keys, place, keys), np.insert(self.at, place, n + np.arange(len(keys)))


class Vocabulary:
    """Ranks read from lines of a base64 token and its rank, with the perfect hash of the tokens."""

    def __init__(self, lines: bytes):
        pairs = [line.split() for line in lines.splitlines() if line.strip()]
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        tokens = list(self.ranks)
        self.whole = Pieces(tokens, [[rank] for rank in self.ranks.values()])
        self.hash = PerfectHash(_hashes(tokens))
        self.by_id = np.full(int(self.whole.ids.max()) + 1, b"", dtype=object)
        self.by_id[self.whole.ids] = tokens
        self.split = regex.compile(PATTERN)
        self.split_latin = re.compile(LATIN_PATTERN)
        self.not_latin = re.compile(NOT_LATIN)
        self.merged = MergedPieces()

    def _ends(self, text: str) -> Iterator[np.ndarray]:
        """Where the pieces of a text end, in characters, for a bounded number of pieces at a time."""
        split = self.split if self.not_latin.search(text) else self.split_latin
        if len(text) <= PIECE_CHARS:
            yield np.cumsum(np.fromiter(map(len, split.findall(text)), np.int64))
            return
        found = split.finditer(text)
        while len(ends := np.fromiter((m.end() for m in islice(found, PIECE_CHARS)), np.int64)):
            yield ends

    def _ids(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces of ``data``, and how many each piece has."""
        starts = np.concatenate([[0], ends[:-1]])
        keys = hash_ranges(data, starts, ends, PLAIN_CODE)
        at = self.hash.find(keys)
        whole = self.whole.equal(at, data, starts, ends)
        rest = np.flatnonzero(~whole)
        merged, count = self._merge(data, starts[rest], ends[rest], keys[rest])
        counts = np.ones(len(ends), np.int64)
        counts[rest] = count
        ids = np.repeat(self.whole.ids[at], counts)
        ids[np.repeat(~whole, counts)] = merged
        return ids, counts

    def _merge(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """As ``_ids`` for pieces that are no tokens; equal ones are merged once."""
        one = lambda k: data[starts[k]:ends[k]].tobytes()
        new = np.flatnonzero((self.merged.find(keys) < 0) & (ends - starts <= KEPT_PIECE))
        if len(new):
            found, first = np.unique(keys[new], return_index=True)
            pieces = [one(k) for k in new[first]]
            self.merged.add(found, pieces, [merge(piece, self.ranks) for piece in pieces])
        at = self.merged.find(keys)
        known = at >= 0
        known[known] = self.merged.equal(at[known], data, starts[known], ends[known])
        # long ones, those just forgotten, and different ones with the same hash
        apart = [merge(one(k), self.ranks) for k in np.flatnonzero(~known)]
        counts = np.zeros(len(keys), np.int64)
        counts[known] = self.merged.counts[at[known]]
        counts[~known] = [len(x) for x in apart]
        ids, of_known = np.zeros(int(counts.sum()), np.int32), np.repeat(known, counts)
        ids[of_known] = self.merged.ids[_ranges(self.merged.firsts[at[known]], counts[known])]
        ids[~of_known] = np.fromiter(chain.from_iterable(apart), np.int32)
        return ids, counts

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(ids, number of ids of each text) of runs of whole texts."""
        for lo, hi, data, offsets in blocks(texts):
            if not len(data):
                yield np.zeros(0, np.int32), np.zeros(hi - lo, np.int64)
                continue
            if hi - lo == 1:
                yield self._encode_one(texts[lo].as_py(), data)
                continue
            at = np.flatnonzero((data & 0xC0) != 0x80)  # where characters start
            first = np.searchsorted(at, offsets)
            ends = np.concatenate([first[k] + part for k in range(hi - lo) for part in self._ends(texts[lo + k].as_py())])
            ends = np.concatenate([at, [len(data)]])[ends]
            ids, count = self._ids(data, ends)
            until = np.concatenate([[0], np.cumsum(count)])
            yield ids, np.diff(until[np.searchsorted(ends, offsets, side="right")])

    def _encode_one(self, text: str, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """As ``encode`` for a text that may be very long, a bounded stretch at a time."""
        done, held, lo = [], 0, 0
        for ends in self._ends(text):
            part = np.frombuffer(text[held:int(ends[-1])].encode(), np.uint8)
            at = np.concatenate([np.flatnonzero((part & 0xC0) != 0x80), [len(part)]])
            done.append(self._ids(data[lo:lo + len(part)], at[ends - held])[0])
            held, lo = int(ends[-1]), lo + len(part)
        ids = np.concatenate(done)
        return ids, np.array([len(ids)])

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(self.by_id[ids].tolist())


_loaded: dict[str, Vocabulary] = {}


def _share(spark: SparkSession, path: str) -> str:
    """Send the vocabulary file to every executor, also those that join later; returns its name there."""
    spark.sparkContext.addFile(path)
    return path.rstrip("/").rpartition("/")[2]


def _vocabulary(name: str) -> Vocabulary:
    if name not in _loaded:
        with open(SparkFiles.get(name), "rb") as file:
            _loaded[name] = Vocabulary(file.read())
    return _loaded[name]


def encode(docs: DataFrame, ranks_path: str, text_col: str = "text", to: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of each whole text in a new column ``to`` (array<int>).

    Null and empty texts have no tokens. Strings that look like special tokens
    are ordinary text. All other columns stay as they are; one already named
    ``to`` is replaced.
    """
    name = _share(docs.sparkSession, ranks_path)
    docs = docs.drop(to) if to != text_col else docs

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(name)
        for batch in batches:
            ids, counts = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
            for of_texts, count in vocabulary.encode(text_column(batch, text_col)):
                ids.append(of_texts)
                counts.append(count)
            made = pa.ListArray.from_arrays(np.cumsum(np.concatenate(counts)).astype(np.int32), np.concatenate(ids))
            yield pa.RecordBatch.from_arrays([*batch.columns, made], names=[*batch.schema.names, to])

    return docs.mapInArrow(run, docs.select("*", F.lit(None).cast("array<int>").alias(to)).schema)


def decode(tokens: DataFrame, ranks_path: str, ids_col: str = "token_ids", to: str = "decoded") -> DataFrame:
    """``tokens`` with the bytes its ids stand for in a new column ``to`` (binary); null ids give no bytes."""
    name = _share(tokens.sparkSession, ranks_path)
    tokens = tokens.drop(to)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(name)
        for batch in batches:
            texts = [vocabulary.decode(x.values.to_numpy()) if x.is_valid else b"" for x in batch.column(ids_col)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())],
                                             names=[*batch.schema.names, to])

    return tokens.mapInArrow(run, tokens.select("*", F.lit(None).cast("binary").alias(to)).schema)
