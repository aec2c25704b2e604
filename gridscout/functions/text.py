"""Keyword tagging of note threads.

The note text is the lower-cased, non-empty comment texts joined with one
space. A keyword is found when its lower-cased form occurs anywhere in that
text (plain substring: ``ac`` is found in ``place``; a two-word keyword may
span two comments). Found keywords are reported as written, in dictionary
order, with dictionary repeats reported again.

The dictionary is a small, bounded list; it is turned into one constant
expression per entry, so tagging is a narrow projection evaluated inside
whole-stage code generation: no join, no shuffle, no Python.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, functions as F


def note_text(comments: Column) -> Column:
    """Lower-cased non-empty comment texts, in list order, joined by a space.

    Built from the array of texts (null texts are skipped by the join, empty
    ones removed first), so it stays inside generated code."""
    return joined_texts(comments["text"])


def joined_texts(texts: Column) -> Column:
    """The note text of an array of comment texts."""
    return F.coalesce(F.lower(F.concat_ws(" ", F.array_remove(texts, F.lit("")))), F.lit(""))


def _lower_literal(word: str) -> Column:
    # ASCII lower-cases the same in Python and on the JVM; other text is
    # lower-cased by Spark, as the note text is
    return F.lit(word.lower()) if word.isascii() else F.lower(F.lit(word))


def keyword_hits(text: Column, keywords: Sequence[str]) -> Column:
    """Array of the keywords found in ``text`` (already lower-cased).

    ``text`` should be a column reference: the optimizer keeps an expensive
    expression used by every keyword test in its own projection, so the text
    is built once per row."""
    if not keywords:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*[F.when(text.contains(_lower_literal(k)), F.lit(k)) for k in keywords]))


def contains_any_ci(text: Column, words: Sequence[str]) -> Column:
    """True when ``text`` contains any of ``words``, ignoring case (NULL text: false)."""
    low = F.lower(text)
    cond = F.lit(False)
    for w in words:
        cond = cond | F.coalesce(low.contains(F.lower(F.lit(w))), F.lit(False))
    return cond


_SPLITTER = 134217729.0  # 2^27 + 1, splits a double into two 26-bit halves


def fixed_decimals(x: Column, digits: int = 6) -> Column:
    """``x`` as text with ``digits`` decimals, rounded from the exact binary
    value (ties to even), as C's and Python's ``%.*f`` do.

    Java's formatter rounds the shortest decimal form instead, which differs
    when that form ends in 5 (47.9405875 is 47.94058749999... in binary). The
    product x * 10^digits is computed with its exact rounding error (Dekker's
    two-product), so the side of the midpoint is known exactly."""
    scale = float(10 ** digits)

    def body(v: Column) -> Column:
        p = v * F.lit(scale)
        c = v * F.lit(_SPLITTER)
        hi = c - (c - v)
        lo = v - hi
        err = (hi * F.lit(scale) - p) + lo * F.lit(scale)
        k = F.floor(p)
        d = (p - k - F.lit(0.5)) + err
        up = F.when(d > 0, F.lit(1)).when(d < 0, F.lit(0)).otherwise(F.pmod(k, F.lit(2)))
        return F.format_string(f"%.{digits}f", (k + up) / F.lit(scale))

    return F.element_at(F.transform(F.array(x), body), 1)
