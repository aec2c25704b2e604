"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridscout.llm.textblocks import text_column

BITS = 15  # buckets of n-grams: 2 ** BITS
SAMPLE_DOCS = 20_000  # labelled documents the model is fitted on at most (about)
UNKNOWN = "und"
_PIECE_CHARS = 200_000
# n-grams overlap, so that their evidence counts several times; this many count as one
OVERLAP = 20

_letters: np.ndarray | None = None


def _is_letter() -> np.ndarray:
    global _letters
    if _letters is None:
        _letters = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    return _letters


def ngrams(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, end row, buckets of all 1- to 3-grams, row starts, whether a row has a letter), in pieces.

    Texts are lower-cased, and whatever isn't a letter counts as a blank. Two
    blanks before each row keep the n-grams of one row free of the next one's text.
    """
    rows, size, lo = [], 0, 0
    for k in range(len(texts)):
        rows.append("  " + texts[k].as_py().lower() + " ")
        size += len(rows[-1])
        if size >= _PIECE_CHARS or k == len(texts) - 1:
            codes = np.frombuffer("".join(rows).encode("utf-32-le", "surrogatepass"), np.uint32)
            starts = np.cumsum([0, *map(len, rows[:-1])])
            letter = _is_letter()[codes]
            codes = np.where(letter, codes, np.uint32(32))
            buckets = np.empty((len(codes), 3), np.int64)
            h = codes * np.uint32(0x9E3779B1)
            for n in range(3):
                if n:  # the last n-grams of a row run into the next one's blanks, those of a piece into its first
                    h = (h ^ np.roll(codes, -n)) * np.uint32(0x85EBCA6B + 2 * n)
                buckets[:, n] = (h ^ (h >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(32 - BITS)
            yield lo, k + 1, buckets, starts, np.logical_or.reduceat(letter, starts)
            rows, size, lo = [], 0, k + 1


@dataclass
class LanguageModel:
    """Log probabilities of the n-gram buckets (rows) in each language (column)."""

    languages: list[str]
    weights: np.ndarray
    priors: np.ndarray


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
        sample_docs: int = SAMPLE_DOCS) -> LanguageModel:
    """Fit on about ``sample_docs`` documents at most, drawn by a hash of their id.

    Rows with a null text or language are left out. Without any other, the model
    knows no language.
    """
    labelled = labelled.filter(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    total = labelled.count()
    if total > sample_docs:
        draw = F.pmod(F.xxhash64(id_col, F.lit("language")), F.lit(1_000_000))
        labelled = labelled.filter(draw < int(1_000_000 * sample_docs / total))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            for lo, _, buckets, starts, _ in ngrams(text_column(batch, "text")):
                for k, row in enumerate(np.split(buckets, starts[1:])):
                    held = counts.setdefault(langs[lo + k], np.zeros((1 << BITS) + 1, np.int64))
                    held[:-1] += np.bincount(row.ravel(), minlength=1 << BITS)
                    held[-1] += 1  # documents
        for lang, held in counts.items():
            used = np.flatnonzero(held)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used)), pa.array(used), pa.array(held[used])],
                                             names=["lang", "bucket", "n"])

    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    found = rows.mapInArrow(run, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    table = found.toArrow()
    langs, buckets, n = table["lang"].to_pylist(), table["bucket"].to_numpy(), table["n"].to_numpy()
    languages = sorted(set(langs))
    column = {lang: k for k, lang in enumerate(languages)}
    counts = np.zeros(((1 << BITS) + 1, len(languages)))
    counts[buckets, [column[lang] for lang in langs]] = n
    grams = counts[:-1] + 0.5
    return LanguageModel(languages, np.log(grams / grams.sum(axis=0)).astype(np.float32),
                         np.log(counts[-1] / max(1, counts[-1].sum())))


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with lang_pred, a language of the model, and score, its probability (0 to 1).

    A null text or one without a letter is ``und`` with score 0, as is every text
    where the model knows no language. Columns of these names are replaced; all
    others stay as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("lang_pred", "score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            langs, scores = [], []
            for lo, hi, buckets, starts, has_letter in ngrams(text_column(batch, text_col)):
                if not known.languages:
                    langs += [UNKNOWN] * (hi - lo)
                    scores += [0.0] * (hi - lo)
                    continue
                each = sum(known.weights[buckets[:, n]] for n in range(3))
                log = np.add.reduceat(each, starts, axis=0, dtype=np.float64) / OVERLAP + known.priors
                log -= log.max(axis=1, keepdims=True)
                best = log.argmax(axis=1)
                langs += [known.languages[b] if ok else UNKNOWN for b, ok in zip(best, has_letter)]
                scores += np.where(has_letter, 1 / np.exp(log).sum(axis=1), 0.0).tolist()
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                             names=[*batch.schema.names, "lang_pred", "score"])

    schema = docs.select("*", F.lit(None).cast("string").alias("lang_pred"), F.lit(None).cast("double").alias("score")).schema
    return docs.mapInArrow(run, schema)
