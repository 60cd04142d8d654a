"""Latest-earlier matching (an as-of join) as sorted windows over one union.

Each probe row is matched to the candidate row of the same key with the
greatest time not after its own; among candidate rows at that time, the one
with the greatest tie-break value wins. Probes and candidates are unioned and
sorted per key and period, and a running ``last(..., ignorenulls)`` carries the
latest candidate forward, so there is no range join and no pair explosion. What
a period inherits from earlier ones comes from one row per key and period, so a
key with very many rows is spread over as many tasks as it has periods.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_earlier_match(
    probes: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tiebreak: str,
    carry: Sequence[str],
    period: str | None = None,
) -> DataFrame:
    """Attach to each probe the ``carry`` columns of its latest earlier candidate.

    ``candidates`` must hold ``keys``, ``time_col``, ``tiebreak`` and ``carry``;
    the result is ``probes`` plus one column per name in ``carry`` (prefixed
    ``match_``), NULL when no candidate qualifies. A candidate at exactly the
    probe's time qualifies. ``period`` (such as ``"month"``) splits each key's
    rows by time; both inputs are then read twice, so store them first if they
    are costly.
    """
    payload = F.struct(*[F.col(c).alias(c) for c in carry])
    probe_cols = probes.columns
    part = F.date_trunc(period, "__t") if period else F.lit(0)
    p = probes.select(
        *[F.col(k) for k in keys],
        F.col(time_col).alias("__t"),
        F.lit(1).alias("__side"),
        F.lit(None).cast(candidates.schema[tiebreak].dataType).alias("__tb"),
        F.lit(None).cast(candidates.select(payload.alias("p")).schema["p"].dataType).alias("__ref"),
        F.struct(*[F.col(c) for c in probe_cols]).alias("__probe"),
    )
    # Of several candidates at one time, only the greatest tie-break matters.
    r = (
        candidates.where(F.col(time_col).isNotNull())
        .groupBy(*keys, F.col(time_col).alias("__t"))
        .agg(F.max_by(payload, F.col(tiebreak)).alias("__ref"), F.max(tiebreak).alias("__tb"))
        .select(
            *[F.col(k) for k in keys],
            "__t",
            F.lit(0).alias("__side"),
            "__tb",
            "__ref",
            F.lit(None).cast(p.schema["__probe"].dataType).alias("__probe"),
        )
    )
    both = p.unionByName(r).withColumn("__part", part)
    if period:
        both = both.unionByName(_inherited(both, keys))
    w = (
        Window.partitionBy(*[F.col(k) for k in keys], "__part")
        .orderBy(F.col("__t").asc_nulls_first(), F.col("__side"), F.col("__tb").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return both.withColumn("__m", F.last("__ref", ignorenulls=True).over(w)).where(F.col("__side") == 1).select(
        *[F.col(f"__probe.{c}").alias(c) for c in probe_cols],
        *[F.col(f"__m.{c}").alias(f"match_{c}") for c in carry],
    )


def _inherited(both: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key and period with probes, the latest candidate of the periods before, ahead of all rows."""
    newest = F.when(F.col("__side") == 0, F.struct("__t", "__tb"))
    parts = both.where(F.col("__part").isNotNull()).groupBy(*keys, "__part").agg(
        F.max_by("__ref", newest).alias("__ref"), F.max("__side").alias("__side")
    )
    before = Window.partitionBy(*[F.col(k) for k in keys]).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.withColumn("__ref", F.last("__ref", ignorenulls=True).over(before))
    empty = {f.name: F.lit(None).cast(f.dataType).alias(f.name) for f in both.schema if f.name in ("__t", "__tb", "__probe")}
    return carried.where((F.col("__side") == 1) & F.col("__ref").isNotNull()).select(
        *keys, "__part", "__ref", F.lit(0).alias("__side"), *empty.values()
    )
