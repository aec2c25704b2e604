"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridscout.scratch import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """(id, component) for every id of ``links`` (a, b); component is the least id reached.

    Alternates two steps until nothing changes: every node hands its least
    neighbour to its larger neighbours, then to its smaller ones. The number of
    links never grows and a chain shortens by a factor each time, so that the
    number of steps grows with the logarithm of the component's size.
    """
    now = scratch.keep(
        links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        large = scratch.keep(large)
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(least).filter("a != b").distinct())
        after = scratch.keep(small)
        state = after.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        scratch.drop(now)
        scratch.drop(large)
        now = after
        if state == before:
            break
        before = state
    return now.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        now.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
