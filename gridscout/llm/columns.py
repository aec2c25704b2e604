"""Whatever columns a table has, carried through a step under names of the step's own."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def packed(docs: DataFrame, text_col: str) -> DataFrame:
    """(text, row): the text, and all other columns by position in one struct."""
    others = [F.col(f"`{c}`").alias(f"c{k}") for k, c in enumerate(docs.columns) if c != text_col]
    return docs.select(F.col(f"`{text_col}`").alias("text"), F.struct(F.lit(0).alias("always"), *others).alias("row"))


def unpacked(rows: DataFrame, docs: DataFrame, text_col: str, added: dict[str, str] | None = None) -> DataFrame:
    """The columns of ``docs`` from rows of (text, row), then those ``added``, as {new name: name in ``rows``}.

    An added column replaces one of the same name.
    """
    added = added or {}
    kept = [F.col("text" if c == text_col else f"row.c{k}").alias(c) for k, c in enumerate(docs.columns) if c not in added]
    return rows.select(*kept, *[F.col(name).alias(new) for new, name in added.items()])
