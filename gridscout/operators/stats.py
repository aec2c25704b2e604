"""Order statistics and positions that stay distributed for skewed groups.

``global_positions`` numbers rows in a total order without gathering them in
one task: a global sort range-partitions the rows, each row is numbered in
place inside its sorted partition, and only one count per partition reaches
the driver, to place the partitions one after another.

``exact_group_median`` does not gather a group's values in one task (as a
per-group percentile aggregate or a window per group would). The values are
sorted globally by (group, value), which spreads one large group over many
tasks; a group's first position and size come from one aggregation, and the
median rows are picked by position and averaged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from gridscout.session import checkpoint_root


def global_positions(df: DataFrame, order: list[Column], out: str = "pos") -> DataFrame:
    """``df`` with ``out``: the 0-based position of each row in ``order``
    (ties in an arbitrary but fixed order)."""
    spark = df.sparkSession
    checkpoint_root(spark)
    # written to the shared checkpoint folder, so both uses below see the
    # same partitions and in-partition numbers
    numbered = (df.orderBy(*order)
                .select("*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid"))
                .checkpoint())
    sizes = sorted((r["_pid"], r["n"], r["first"]) for r in numbered.groupBy("_pid").agg(
        F.count(F.lit(1)).alias("n"), F.min("_mid").alias("first")).collect())
    starts, total = [], 0
    for pid, n, first in sizes:
        starts.append((pid, total, first))
        total += n
    offsets = spark.createDataFrame(starts or [(0, 0, 0)], "_pid int, _start long, _first long")
    return (numbered.join(F.broadcast(offsets), "_pid")
            .withColumn(out, F.col("_start") + F.col("_mid") - F.col("_first"))
            .drop("_pid", "_mid", "_start", "_first"))


def exact_group_median(df: DataFrame, group: str, value: str, out: str = "median") -> DataFrame:
    """(group, out): the median of non-null ``value`` per group; the mean of
    the two middle values for an even count. NULL group is its own group."""
    vals = df.select(F.col(group).alias("g"), F.col(value).cast("double").alias("v")).where(F.col("v").isNotNull())
    indexed = global_positions(vals, [F.col("g").asc_nulls_first(), F.col("v").asc()])
    bounds = (indexed.groupBy("g").agg(F.min("pos").alias("start"), F.count(F.lit(1)).alias("n"))
              .withColumnRenamed("g", "bg"))
    rel = F.col("pos") - F.col("start")
    lo = F.floor((F.col("n") - 1) / 2)
    hi = F.ceil((F.col("n") - 1) / 2)
    picked = indexed.join(bounds, F.col("g").eqNullSafe(F.col("bg"))).where((rel == lo) | (rel == hi))
    return picked.groupBy("g").agg(F.avg("v").alias(out)).withColumnRenamed("g", group)


TOP_K_SALTS = 32


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int, salt_by: str,
                    out: str = "rank", salts: int = TOP_K_SALTS) -> DataFrame:
    """The first ``k`` rows of each group in ``order`` (which must be a total
    order), numbered from 1 in ``out``.

    Ranked in two stages so that a group holding a large share of all rows is
    not sorted by one task: rows are spread over ``salts`` sub-groups by a
    hash of ``salt_by``, each keeps its own first k, and only those (at most
    salts x k rows per group) are ranked per group."""
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(F.col(salt_by)), F.lit(salts)))
    first = salted.withColumn("_r", F.row_number().over(Window.partitionBy(*group, "_salt").orderBy(*order)))
    kept = first.where(F.col("_r") <= k).drop("_salt", "_r")
    ranked = kept.withColumn(out, F.row_number().over(Window.partitionBy(*group).orderBy(*order)).cast("int"))
    return ranked.where(F.col(out) <= k)
