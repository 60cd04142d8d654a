"""Joins, groupings, sorts, top-k and set operators."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def enrich_left(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left outer equi-join; the key columns appear once, first.

    Left rows always survive; right-only keys vanish; a left row pairs with
    every right row of its key. Catalyst picks a broadcast join only when the
    right side is measured below ``spark.sql.autoBroadcastJoinThreshold``,
    otherwise a sort-merge join whose skewed partitions adaptive execution
    splits.
    """
    return left.join(right, list(keys), "left")


def group_metrics(df: DataFrame, keys: Sequence[str], aggs: Mapping[str, Column]) -> DataFrame:
    """Group on ``keys`` (NULL keys form groups) and compute named aggregates."""
    return df.groupBy(*keys).agg(*[c.alias(n) for n, c in aggs.items()])


def group_count(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Rows per key."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sort_rows(df: DataFrame, *order: Column) -> DataFrame:
    """Global sort (range-partitioned, so it scales out)."""
    return df.orderBy(*order)


def top_k(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """The first ``k`` rows by ``order``; planned as a top-k, not a full sort."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(
    df: DataFrame,
    groups: Sequence[str],
    k: int,
    order: Sequence[Column],
    salt: Column | None = None,
    buckets: int = 64,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered 1..k.

    A single hot group would put all of its rows into one sorting task, so
    the rows are first cut down to the top ``k`` of each (group, salt bucket)
    and only those survivors meet in the final per-group ranking. The salt is a
    hash of ``salt`` (for instance the tie-break key), so the result does not
    depend on partitioning. ``order`` must be a total order for exact ties.
    """
    gcols = [F.col(g) for g in groups]
    if salt is not None and buckets > 1:
        b = F.pmod(F.xxhash64(salt), F.lit(buckets))
        w1 = Window.partitionBy(*gcols, b).orderBy(*order)
        df = df.withColumn("__r1", F.row_number().over(w1)).where(F.col("__r1") <= k).drop("__r1")
    w2 = Window.partitionBy(*gcols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w2)).where(F.col(rank_col) <= k)


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Append frames aligning columns by name; missing columns become NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def scalar(df: DataFrame, expr: Column):
    """Evaluate one aggregate over ``df`` and return it as a Python value.

    Only a single aggregated value crosses to the driver.
    """
    return df.agg(expr.alias("v")).first()["v"]


def group_sum_rounded(df: DataFrame, keys: Sequence[str], value: str, name: str, scale: int = 2) -> DataFrame:
    """Sum ``value`` per key exactly in decimal, rounded half up to ``scale`` places."""
    total = F.sum(F.col(value).try_cast("decimal(38,12)"))
    return df.groupBy(*keys).agg(F.round(total, scale).cast("double").alias(name))


def row_audit(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Rows per named stage as (stage, rows), one distributed count per stage."""
    counts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(stage).alias("stage"), F.col("rows"))
        for stage, df in stages.items()
    ]
    return union_by_name(counts)


def filter_serving(df: DataFrame, flag: str, score: str, bound: float) -> DataFrame:
    """Rows whose ``flag`` is true or whose ``score`` exceeds ``bound``.

    Three-valued logic: a NULL score alone never qualifies.
    """
    return df.where(F.col(flag) | (F.col(score) > F.lit(bound)))
