"""The keyword dictionary used to tag notes as power related.

The dictionary is the built-in list (table ``power_keywords``: ord, keyword,
lang) followed by the lines of an optional extra keyword file (table
``keyword_file``: line_no, value). File lines are trimmed of surrounding blanks
and tabs; empty lines are skipped. Repeats and case variants are kept: a
keyword listed twice is reported twice when found.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

_BLANKS = "^[ \t]+|[ \t]+$"


def keyword_dictionary(builtin: DataFrame, extra: DataFrame | None = None) -> DataFrame:
    """(position, keyword, lang): built-ins in ord order, then file lines."""
    parts = builtin.select(F.lit(0).alias("part"), F.col("ord").cast("long").alias("o"),
                           "keyword", "lang")
    if extra is not None:
        trimmed = F.regexp_replace("value", _BLANKS, "")
        parts = parts.unionByName(
            extra.select(F.lit(1).alias("part"), F.col("line_no").cast("long").alias("o"),
                         trimmed.alias("keyword"), F.lit("file").alias("lang"))
            .where(F.col("keyword") != ""))
    # a bounded table: one ordered pass assigns the positions
    w = Window.orderBy("part", "o")
    return parts.select(F.row_number().over(w).cast("int").alias("position"), "keyword", "lang")


def dictionary_keywords(dictionary: DataFrame) -> list[str]:
    """The dictionary, a table of fixed size, as an ordered Python list."""
    rows = dictionary.select("position", "keyword").collect()
    return [r["keyword"] for r in sorted(rows, key=lambda r: r["position"])]


def keyword_catalog(builtin: DataFrame) -> DataFrame:
    """Built-in keywords in code-point order, repeats kept, with the total."""
    w = Window.orderBy(F.col("keyword").cast("binary"), "ord")
    total = F.count(F.lit(1)).over(Window.partitionBy())
    return builtin.select(F.row_number().over(w).cast("int").alias("rank"), "keyword",
                          total.cast("bigint").alias("total"))
