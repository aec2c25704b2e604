"""Token counts under a SentencePiece BPE model by rank-synchronous merging.

The distinct words of a batch lie back to back in one array of symbols. In each
round, every word merges its pair of lowest rank at the same time as all the
others, until no word has a pair left; what survives is counted. No token
strings are made.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridscout.llm.textblocks import text_column

SPACE = "▁"  # stands for a blank in the model's pieces
CACHED_WORDS, CACHED_LENGTH = 400_000, 64  # words whose counts a task keeps, and the longest of them
# words of more symbols are merged one by one on a heap, which takes n log n instead of n * n steps
LONG_WORD = 128
_NONE = np.iinfo(np.int64).max


class PairTable:
    """Every pair of symbols that forms a piece, with the rank and the symbol of the result."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        plain = [i for i in range(model.get_piece_size())
                 if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        pieces = {model.id_to_piece(i): i for i in plain}
        scores = np.array([model.get_score(i) for i in pieces.values()])
        rank = dict(zip(pieces, (np.unique(-scores, return_inverse=True)[1]).tolist()))
        # symbols: pieces first, then any other character, which is never merged and falls back to its bytes
        self.symbol = {piece: k for k, piece in enumerate(pieces)}
        self.size = len(pieces) + 1
        pairs = {self.symbol[a] * self.size + self.symbol[b]: (rank[piece], self.symbol[piece])
                 for piece in pieces for k in range(1, len(piece))
                 if (a := piece[:k]) in pieces and (b := piece[k:]) in pieces}
        self.of_code = np.full(0x110000, self.size - 1, np.int64)
        for piece, k in self.symbol.items():
            if len(piece) == 1:
                self.of_code[ord(piece)] = k
        self.keys = np.array(sorted(pairs), np.int64)
        found = np.array([pairs[k] for k in self.keys.tolist()], np.int64).reshape(-1, 2)
        self.ranks, self.made = found[:, 0], found[:, 1]
        self.pairs = pairs
        inner = {c for piece in pieces if len(piece) > 1 for c in piece}
        crossing = any(SPACE in piece.lstrip(SPACE) for piece in pieces)
        # no piece holds a blank after another character, so no merge crosses that place
        apart = "" if "\n" in inner else "\n"
        self.words = re.compile("(?s).+" if crossing else f"[ {SPACE}]+[^ {SPACE}{apart}]*|[^ {SPACE}{apart}]+|\n+")
        self.known: dict[str, int] = {}

    def lookup(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank (or none) and row in the table of each pair."""
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], _NONE), at

    def count_words(self, words: list[str]) -> list[int]:
        """The number of tokens of each word, blanks already written as ``SPACE``."""
        if not words:
            return []
        lengths = np.array([len(w) for w in words])
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        symbols, owner = self.of_code[codes], np.repeat(np.arange(len(words)), lengths)
        # unknown characters are as many tokens as they have bytes
        unknown = np.flatnonzero(symbols == self.size - 1)
        more = sum(codes[unknown] >= least for least in (0x80, 0x800, 0x10000))
        counts = np.bincount(owner[unknown], weights=more, minlength=len(words)).astype(np.int64)
        long = lengths > LONG_WORD
        ends = np.cumsum(lengths)
        for k in np.flatnonzero(long):
            counts[k] += self._count_long(symbols[ends[k] - lengths[k]:ends[k]].tolist())
        counts[~long] += self._count_short(symbols[~long[owner]], lengths[~long])
        return counts.tolist()

    def _count_short(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        left = lengths.copy()
        owner = np.repeat(np.arange(len(lengths)), lengths)
        rank, at = self._pair_ranks(symbols, owner)
        while len(symbols):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            sizes = np.diff(starts, append=len(owner))
            # lowest rank of each word, the leftmost of equal ones
            place = np.arange(len(rank))
            best = np.minimum.reduceat(rank, starts)
            first = np.minimum.reduceat(np.where(rank == np.repeat(best, sizes), place, len(rank)), starts)
            merging = first[best != _NONE]
            left[owner[merging]] -= 1
            symbols[merging] = self.made[at[merging]]
            stay = np.repeat(best != _NONE, sizes)  # words without a pair are finished
            stay[merging + 1] = False
            changed = np.zeros(len(symbols), bool)
            changed[merging] = True
            changed[merging[merging > 0] - 1] = True
            symbols, owner, rank, at, changed = (x[stay] for x in (symbols, owner, rank, at, changed))
            again = np.flatnonzero(changed)
            follows = np.minimum(again + 1, len(symbols) - 1)
            new_rank, at[again] = self.lookup(symbols[again], symbols[follows])
            rank[again] = np.where((again + 1 < len(symbols)) & (owner[follows] == owner[again]), new_rank, _NONE)
        return left

    def _pair_ranks(self, symbols: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        follows = np.minimum(np.arange(len(symbols)) + 1, len(symbols) - 1)
        rank, at = self.lookup(symbols, symbols[follows])
        rank[(owner != owner[follows]) | (follows == np.arange(len(symbols)))] = _NONE
        return rank, at

    def _count_long(self, symbols: list[int]) -> int:
        """The same merges, lowest rank and then leftmost first, on a heap over linked symbols."""
        n = len(symbols)
        after, before, left = list(range(1, n + 1)), list(range(-1, n - 1)), n
        pair = lambda i, j: self.pairs.get(symbols[i] * self.size + symbols[j])
        heap = [(found[0], i, symbols[i], symbols[i + 1]) for i in range(n - 1) if (found := pair(i, i + 1))]
        heapq.heapify(heap)
        while heap:
            _, i, a, b = heapq.heappop(heap)
            j = after[i]
            if symbols[i] != a or j >= n or symbols[j] != b:
                continue
            symbols[i], symbols[j], after[i] = pair(i, j)[1], -1, after[j]
            left -= 1
            if after[i] < n:
                before[after[i]] = i
                if found := pair(i, after[i]):
                    heapq.heappush(heap, (found[0], i, symbols[i], symbols[after[i]]))
            if before[i] >= 0 and (found := pair(before[i], i)):
                heapq.heappush(heap, (found[0], before[i], symbols[before[i]], symbols[i]))
        return left

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each whole text; the words new to a batch are merged together."""
        split = [self.words.findall(" " + t) if t else [] for t in texts]
        known = self.known
        new = {w for words in split for w in words if w not in known}
        if len(known) + len(new) > CACHED_WORDS:
            known.clear()
            new = {w for words in split for w in words}
        new = list(new)
        known.update(zip(new, self.count_words([w.replace(" ", SPACE) for w in new])))
        counts = [sum(map(known.__getitem__, words)) for words in split]
        for word in new:
            if len(word) > CACHED_LENGTH:
                del known[word]
        return counts


_loaded: dict[str, PairTable] = {}


def count_tokens(docs: DataFrame, model_path: str, text_col: str = "text", to: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of each whole text in a new column ``to`` (long).

    The counts are those of the model's own library without begin, end or added
    special tokens; null and empty texts have none. All other columns stay as
    they are; one already named ``to`` is replaced. The model has to be a BPE
    model with byte fallback that leaves texts unnormalised.
    """
    docs.sparkSession.sparkContext.addFile(model_path)
    name = model_path.rstrip("/").rpartition("/")[2]
    docs = docs.drop(to)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if name not in _loaded:
            _loaded[name] = PairTable(SparkFiles.get(name))
        for batch in batches:
            texts, counts = text_column(batch, text_col), []
            for lo in range(0, len(texts), 500):
                counts += _loaded[name].count(texts[lo:lo + 500].to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(counts, pa.int64())],
                                             names=[*batch.schema.names, to])

    return docs.mapInArrow(run, docs.select("*", F.lit(None).cast("long").alias(to)).schema)
