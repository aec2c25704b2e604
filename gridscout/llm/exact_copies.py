"""Exact copies by content-defined chunk recipes, in DataFrame operations only.

A text without its white space is cut where its own content says so. Its recipe
is the ordered list of the chunks' identifiers, their 64-bit hashes. Only
recipes travel; the text itself moves just once, and only for documents that
share a recipe, to verify that equal identifiers stand for equal chunks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridscout.scratch import Scratch

WHITE_SPACE = r"[\x20\x09-\x0D]+"
# a chunk ends after the first of these characters from its 64th on, and after 1,024 at the latest
CHUNK = r"(?s).{64,1023}?[.!?|0-9jkqxz。؟।]|.{1,1024}"


def _bare(text: Column) -> Column:
    return F.regexp_replace(text, WHITE_SPACE, "")


def _chunks(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, keep_id, group_size, kept, text_sha256), one row per row of ``docs``.

    Texts are copies of each other when they are equal without ASCII white
    space; null and blank texts count as empty and are copies of each other. Of
    each group, the longest original text stays, of equally long ones the least
    id; a row without an id stays only if no other row is as long. text_sha256 is
    the digest of the text without white space. Rows that repeat an id count
    singly in group_size. Other columns of ``docs`` are not read.
    """
    scratch = Scratch(docs.sparkSession, "exact-copies")
    docs = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    bare = docs.select("id", F.char_length("text").alias("length"), _bare(F.col("text")).alias("bare"))
    recipes = scratch.keep(
        bare.select("id", "length", F.sha2("bare", 256).alias("digest"),
                    F.transform(_chunks(F.col("bare")), lambda c: F.xxhash64(c)).alias("list"))
        .select("id", "length", "digest", F.size("list").alias("size"), F.xxhash64("list").alias("recipe")))
    recipe = ["recipe", "size"]
    common = scratch.keep(recipes.groupBy(*recipe).count().filter("count > 1").drop("count"))
    sharing = recipes.filter("size > 0").join(common, recipe, "left_semi").select("id", *recipe).distinct()
    same_id = F.col("d.id").eqNullSafe(F.col("s.id"))
    # written before it is filtered, lest the recipe becomes a join key that every text has to be cut for
    lists = scratch.keep(docs.alias("d").join(sharing.alias("s"), same_id)
                         .select(*recipe, _chunks(_bare(F.col("text"))).alias("list")))
    chunk = (lists.filter((F.size("list") == F.col("size"))  # else a text that only shares its id with such a row
                          & (F.xxhash64(F.transform("list", lambda c: F.xxhash64(c))) == F.col("recipe")))
             .select(*recipe, F.posexplode("list").alias("place", "chunk")))
    # recipes in which one identifier stands for different chunks; their documents are told apart by digest
    unsure = scratch.keep(chunk.groupBy(*recipe, "place").agg(F.min("chunk").alias("a"), F.max("chunk").alias("b"))
                          .filter("a != b").select(*recipe).distinct().withColumn("unsure", F.lit(True)))
    known = recipes.join(unsure, recipe, "left").withColumn("split", F.when(F.col("unsure"), F.col("digest")).otherwise(""))
    group = [*recipe, "split"]
    best = F.min(F.struct((-F.col("length")).alias("length"), F.isnull("id").alias("none"), "id")).alias("best")
    stays = known.groupBy(*group).agg(best, F.count("*").alias("group_size"))
    return known.join(stays, group).select(
        F.col("id").alias(id_col), F.col("best.id").alias("keep_id"), "group_size",
        F.col("id").eqNullSafe(F.col("best.id")).alias("kept"), F.col("digest").alias("text_sha256"))


def without_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of exact copies, all columns as they are.

    Rows without an id can't be told apart and all stay.
    """
    found = exact_copies(docs, id_col, text_col)
    gone = Scratch(docs.sparkSession, "exact-copies-gone").keep(found.filter("NOT kept").select(id_col).distinct())
    return docs.join(gone, id_col, "left_anti")
