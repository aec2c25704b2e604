"""Toxic documents, also where insults are disguised, by noisy-channel restoration.

Letters replaced by look-alikes, spelt out with separators or repeated form a
lattice of possible readings. A Viterbi search picks the reading that a
character language model of the corpus finds likeliest. The restored text is
then scored by the words that mark labelled toxic documents.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridscout.llm.columns import packed, unpacked
from gridscout.scratch import Scratch
from gridscout.llm.textblocks import ALPHANUMERIC, NOT_SPACE, blocks, text_column, words

SAMPLE_DOCS = 40_000  # labelled documents the scorer is fitted on at most (about)
# a word marks toxic texts if its evidence exceeds one of these parts of what chance may show; the held-back quarter picks
BARS = (1.0, 0.7, 0.5, 0.35, 0.25)
LOOK_ALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s",
               "!": "i", "|": "il", "+": "t", "*": "aeiou"}
CACHED = 100_000
_CODE = np.zeros(256, np.int64)  # 0: any other byte, 1..26: letters
_CODE[65:91] = _CODE[97:123] = np.arange(1, 27)
# by the first byte of a character; those that start with C2 or E2 are signs such as quotes and dashes
_LETTER = _CODE > 0
_LETTER[0xC3:] = True
_LETTER[0xE2] = False
_LOOK_ALIKE, _SEPARATOR = np.zeros(256, bool), np.zeros(256, bool)
_LOOK_ALIKE[[ord(c) for c in LOOK_ALIKES]] = True
_SEPARATOR[[ord(c) for c in ".-_*"]] = True
_SIGNS = "".join(c for c in LOOK_ALIKES if not c.isdigit())
_ALNUM = r"[^\W_]"
_PIECE = re.compile(rf"[^\s\"#%&'(),\-./:;<=>?\[\\\]^_`{{}}~\u00a0-\u00bf\u2000-\u2bff\u3000-\u303f]+")
EDGE = 8  # of so many signs at either edge, every number is tried as letters; further ones are read with the whole word
# single characters with a separator between each two
_SEPARATED = re.compile(rf"(?<!{_ALNUM})(?:{_ALNUM}|[{_SIGNS}])(?:[.\-_*](?:{_ALNUM}|[{_SIGNS}])(?!{_ALNUM})){{2,}}")


def disguised(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, list[str]]:
    """(rows, words) of a block's words that may be disguised.

    Those are words with a look-alike and a letter, two of @ and $ in a row, a
    letter three times in a row or separators between letters, and runs of three
    or more single characters, each with or without punctuation, of which one is
    a letter.
    """
    if len(data) < 3:
        return np.zeros(0, np.int64), []
    found = words(data, offsets, NOT_SPACE)
    at = np.flatnonzero((data & 0xC0) != 0x80)  # where characters start
    first = data[at]
    letter, alike = _LETTER[first], _LOOK_ALIKE[first]
    from_, to = np.searchsorted(at, found.starts), np.searchsorted(at, found.ends)

    def held(which: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(which)])
        return sums[to] - sums[from_]

    # characters of one or two bytes as numbers of their own; longer ones are never taken for repeated
    value = first.astype(np.int32)
    two = np.flatnonzero((first >= 0xC3) & (first < 0xE0) & (at + 1 < len(data)))
    value[two] = value[two] * 256 + data[at[two] + 1]
    repeated, apart = np.zeros(len(at), bool), np.zeros(len(at), bool)
    repeated[2:] = (value[2:] == value[1:-1]) & (value[1:-1] == value[:-2]) & letter[2:] & (first[2:] < 0xE0)
    either = letter | alike
    apart[4:] = either[:-4] & _SEPARATOR[first[1:-3]] & either[2:-2] & _SEPARATOR[first[3:-1]] & either[4:]
    money = (first == 36) | (first == 64)
    money[1:] &= money[:-1]
    money[:1] = False
    letters, characters = held(letter), held(letter | (first >= 48) & (first < 58))
    hidden = (letters > 0) & (held(alike) > 0) | (held(repeated | money) > 0) | (letters > 0) & (held(apart) > 0)
    # single characters, each one byte after the last and in the same row
    single = (characters == 1) | (to - from_ == 1) & _LOOK_ALIKE[data[found.starts]]
    row = np.searchsorted(offsets, found.starts, side="right") - 1
    joined = single[1:] & single[:-1] & (found.starts[1:] == found.ends[:-1] + 1) & (row[1:] == row[:-1])
    edges = np.flatnonzero(np.diff(np.concatenate([[False], joined, [False]]).astype(np.int8)))
    begin, last = edges[::2], edges[1::2]
    sums = np.concatenate([[0], np.cumsum(letters)])
    long = (last - begin >= 2) & (sums[last + 1] > sums[begin])
    starts = np.concatenate([found.starts[hidden], found.starts[begin[long]]])
    ends = np.concatenate([found.ends[hidden], found.ends[last[long]]])
    return (np.searchsorted(offsets, starts, side="right") - 1,
            [data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(starts, ends)])


def character_counts(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """How often each sequence of three letters (or other characters) occurs in all texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(27 ** 3, np.int64)
        for batch in batches:
            for _, _, data, _ in blocks(text_column(batch, "text")):
                code = _CODE[data]
                counts += np.bincount(code[:-2] * 729 + code[1:-1] * 27 + code[2:], minlength=27 ** 3)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["gram", "n"])

    rows = docs.select(F.col(text_col).alias("text")).mapInArrow(run, "gram long, n long")
    table = rows.groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(27 ** 3, np.int64)
    counts[table["gram"].to_numpy()] = table["n"].to_numpy()
    return counts


class Restorer:
    """Viterbi search for the likeliest plain reading of disguised words."""

    def __init__(self, counts: np.ndarray):
        grams = counts.reshape(27, 27, 27) + 0.1
        self.log = np.log(grams / grams.sum(axis=2, keepdims=True)).tolist()
        self.known: dict[str, str] = {}

    @staticmethod
    def _lattice(word: str) -> list[list[str]]:
        """For each run of one character, the letters it may stand for: as often as written or, from three times on, once or twice."""
        runs = []
        for run in re.finditer(r"(.)\1*", word, re.S):
            c, n = run.group(1), len(run.group())
            letters = LOOK_ALIKES.get(c, c)
            runs.append([x * k for x in letters for k in ((n,) if n < 3 else (1, 2))])
        return runs

    def restore(self, word: str) -> str:
        """All readings of a disguised word, with blanks between them."""
        if word not in self.known:
            if len(self.known) >= CACHED:
                self.known.clear()
            self.known[word] = " ".join(dict.fromkeys(self._readings(word.lower())))
        return self.known[word]

    def _readings(self, word: str) -> Iterator[str]:
        if " " in word:  # of each part the one letter or digit, without its punctuation
            held = [(part, re.search(_ALNUM, part)) for part in word.split(" ")]
            spelt, word = ["".join(one.group() if one else part for part, one in held)], ""
        else:
            spelt = [run.group()[::2] for run in _SEPARATED.finditer(word)]
            word = _SEPARATED.sub(" ", word)
        for piece in _PIECE.findall(word) + spelt:
            yield from self._between_signs(piece)
        for letters in spelt:  # other words may be spelt out in the same run
            runs = self._lattice(letters)
            yield from self._search([runs[0], *([*run, *(" " + x for x in run)] for run in runs[1:])], len(runs))

    def _between_signs(self, piece: str) -> Iterator[str]:
        """Readings of a piece in which signs at its edges are letters, or punctuation from some sign on."""
        signs = [run.group(1) in _SIGNS for run in re.finditer(r"(.)\1*", piece, re.S)]
        runs = self._lattice(piece)
        first = signs.index(False) if False in signs else len(signs)
        last = len(signs) - signs[::-1].index(False) if False in signs else 0
        if first > EDGE or last + EDGE < len(runs):  # any sign may be a blank
            yield from self._search([run if first <= k < last else [*run, " "] for k, run in enumerate(runs)], len(runs))
        runs = runs[:last + EDGE]
        for start in range(max(0, first - EDGE), min(first + 1, len(runs))):
            yield from self._search(runs[start:], max(1, last - start))

    def _search(self, runs: list[list[str]], least: int) -> Iterator[str]:
        """The likeliest reading of all runs, and of each shorter number of first runs from ``least`` on."""
        best = {(0, 0): (0.0, "")}
        for n, run in enumerate(runs, 1):
            reached: dict[tuple[int, int], tuple[float, str]] = {}
            for (a, b), (score, text) in best.items():
                for letters in run:
                    x, y, total = a, b, score
                    for c in letters:
                        z = ord(c) - 96 if "a" <= c <= "z" else 0
                        total += self.log[x][y][z]
                        x, y = y, z
                    if (x, y) not in reached or total > reached[x, y][0]:
                        reached[x, y] = (total, text + letters)
            best = reached
            if n >= least:
                yield max((score + self.log[x][y][0], text) for (x, y), (score, text) in best.items())[1]


@dataclass
class ToxicityModel:
    """Weights of word hashes (sorted), and the slope and offset that turn their sum into log odds."""

    counts: np.ndarray
    hashes: np.ndarray
    weights: np.ndarray
    slope: float
    offset: float


def _words(texts: pa.Array, restorer: Restorer) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows, hashes) of the words of all texts, disguised ones also as restored, in blocks of whole rows."""
    for lo, _, data, offsets in blocks(texts):
        found = words(data, offsets, ALPHANUMERIC)
        rows = np.repeat(np.arange(len(offsets) - 1), np.diff(found.row_offsets))
        hidden_rows, hidden = disguised(data, offsets)
        raw = [restorer.restore(w).encode() for w in hidden]
        ends = np.cumsum([0, *map(len, raw)])
        restored = words(np.frombuffer(b"".join(raw), np.uint8), ends, ALPHANUMERIC)
        more = np.repeat(hidden_rows, np.diff(restored.row_offsets))
        yield lo + np.concatenate([rows, more]), np.concatenate([found.hashes, restored.hashes])


def _sums(texts: pa.Array, restorer: Restorer, model: ToxicityModel) -> np.ndarray:
    """For each text the weights of its distinct marked words, one column for each column of the model's weights."""
    out, n = np.zeros((len(texts), *model.weights.shape[1:])), len(model.hashes)
    if not n:
        return out
    likely = np.zeros(1 << 16, bool)
    likely[model.hashes >> np.uint64(48)] = True
    for rows, hashes in _words(texts, restorer):
        maybe = np.flatnonzero(likely[hashes >> np.uint64(48)])
        at = np.minimum(np.searchsorted(model.hashes, hashes[maybe]), n - 1)
        hit = model.hashes[at] == hashes[maybe]
        marked = np.unique(rows[maybe[hit]] * n + at[hit])
        np.add.at(out, marked // n, model.weights[marked % n])
    return out


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
        sample_docs: int = SAMPLE_DOCS) -> ToxicityModel:
    """Fit on all texts (characters) and on about ``sample_docs`` labelled documents at most (words).

    Labelled documents are drawn by a hash of their id. Three quarters weigh the
    words; the others set how much evidence a word needs and how the sum of weights
    becomes a probability.
    Null labels and ids are left out; of an id labelled twice the higher label
    counts. Without labels of both kinds every text scores 0.
    """
    counts = character_counts(docs, text_col)
    labels = (labels.filter(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
              .groupBy(F.col(id_col).alias("id")).agg(F.max(F.col(label_col).cast("int")).alias("label")))
    total = labels.count()
    draw = F.pmod(F.xxhash64("id", F.lit("toxicity")), F.lit(1_000_000))
    sample = labels.filter(draw < int(1_000_000 * min(1.0, sample_docs / max(1, total))))
    # bounded by sample_docs, so small enough to send to every executor
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(sample), "id")
    choosing = F.pmod(F.xxhash64("id", F.lit("weights")), F.lit(4)) > 0
    n_clean, n_toxic = _class_sizes(rows.filter(choosing))
    nothing = ToxicityModel(counts, np.zeros(0, np.uint64), np.zeros(0), 1.0, -math.inf)
    if not n_clean or not n_toxic:
        return nothing

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(counts)
        for batch in batches:
            labels = batch.column("label").to_numpy()
            for rows, hashes in _words(text_column(batch, "text"), restorer):
                order = np.lexsort((rows, hashes))
                rows, hashes = rows[order], hashes[order]
                new = np.flatnonzero(np.diff(rows, prepend=-1) | (hashes != np.roll(hashes, 1)))
                every, at = np.unique(hashes[new], return_inverse=True)
                toxic = np.bincount(at, labels[rows[new]], len(every)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(every.view(np.int64)), pa.array(toxic), pa.array(np.bincount(at, minlength=len(every)))],
                    names=["word", "toxic", "n"])

    found = (rows.filter(choosing).select("text", "label").mapInArrow(spread, "word long, toxic long, n long")
             .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n")))
    scratch = Scratch(docs.sparkSession, "toxicity")
    found = scratch.keep(found)
    vocabulary = found.count()
    rate = n_toxic / (n_toxic + n_clean)
    share = F.col("toxic") / F.col("n")
    evidence = F.col("toxic") * F.log(share / rate) + F.when(
        share < 1, (F.col("n") - F.col("toxic")) * F.log((1 - share) / (1 - rate))).otherwise(0)
    chance = math.log(vocabulary + 1) + 2  # hardly any word of the whole vocabulary would show so much evidence by chance
    marked = (found.filter((F.col("toxic") > 1) & (share > rate) & (evidence > min(BARS) * chance))
              .select("*", evidence.alias("evidence")).toArrow())
    scratch.drop(found)
    hashes = marked["word"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    hashes, toxic, n, evidence = hashes[order], *(marked[c].to_numpy()[order] for c in ("toxic", "n", "evidence"))
    weights = np.log((toxic + 0.5) / (n_toxic + 1)) - np.log((n - toxic + 0.5) / (n_clean + 1))
    by_bar = ToxicityModel(counts, hashes, weights[:, None] * (evidence[:, None] > np.array(BARS) * chance), 1.0, 0.0)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(counts)
        for batch in batches:
            found = np.round(_sums(text_column(batch, "text"), restorer, by_bar), 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.tile(np.arange(len(BARS)), len(found))), pa.array(found.ravel()),
                 pa.array(np.repeat(batch.column("label").to_numpy(), len(BARS)))], names=["bar", "sum", "label"])

    table = (rows.filter(~choosing).select("text", "label").mapInArrow(sums, "bar long, sum double, label int")
             .groupBy("bar", "sum", "label").count().toArrow())
    fits = []
    for bar in range(len(BARS)):
        own = table.filter(pc.equal(table["bar"], bar))
        x, y, n = (own[c].to_numpy() for c in ("sum", "label", "count"))
        slope, offset = _logistic(x, y, n, math.log(n_toxic / n_clean))
        fits.append(((n * np.logaddexp(0, np.where(y > 0, -1, 1) * (slope * x + offset))).sum(), bar, slope, offset))
    _, bar, slope, offset = min(fits)
    used = by_bar.weights[:, bar] != 0
    return ToxicityModel(counts, hashes[used], weights[used], slope, offset)


def _class_sizes(rows: DataFrame) -> tuple[int, int]:
    held = dict(rows.groupBy("label").count().collect())
    return held.get(0, 0), held.get(1, 0)


def _logistic(x: np.ndarray, y: np.ndarray, n: np.ndarray, prior: float) -> tuple[float, float]:
    """Slope and offset of the log odds of y by x, by Newton steps with a weak pull towards plain naive Bayes."""
    beta = start = np.array([1.0, prior])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(beta[0] * x + beta[1], -30, 30)))
        gradient = np.array([(n * (y - p) * x).sum(), (n * (y - p)).sum()]) - 0.1 * (beta - start)
        w = n * p * (1 - p)
        hessian = np.array([[(w * x * x).sum(), (w * x).sum()], [(w * x).sum(), w.sum()]]) + 0.1 * np.eye(2)
        beta = beta + np.clip(np.linalg.solve(hessian, gradient), -1, 1)
    return float(max(beta[0], 0.0)), float(beta[1])


def score(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with score, the probability (0 to 1) that each whole text is toxic.

    Null and empty texts score as texts without any marked word. A column of
    this name is replaced; all others stay as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("score") if text_col != "score" else docs

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        restorer = Restorer(known.counts)
        for batch in batches:
            logit = known.slope * _sums(text_column(batch, text_col), restorer, known) + known.offset
            scores = np.where(np.isneginf(logit), 0.0, 1 / (1 + np.exp(-np.clip(logit, -700, 700))))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())],
                                             names=[*batch.schema.names, "score"])

    return docs.mapInArrow(run, docs.select("*", F.lit(None).cast("double").alias("score")).schema)


def without_toxic(docs: DataFrame, labels: DataFrame, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """The documents that score below ``threshold``, with their columns as they are."""
    scored = score(packed(docs, text_col), fit(docs, labels, text_col=text_col))
    return unpacked(scored.filter(F.col("score") < threshold), docs, text_col)
