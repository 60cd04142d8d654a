"""Operators over nested documents: unnesting arrays and lifting struct paths."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unnest_outer(df: DataFrame, array_col: str, alias: str) -> DataFrame:
    """One row per element of ``array_col``; an empty or NULL array keeps its row.

    The kept row carries a NULL element, so every parent row survives.
    """
    return df.select("*", F.explode_outer(F.col(array_col)).alias(alias))


def unnest_with_position(df: DataFrame, array_col: str, alias: str, pos_alias: str) -> DataFrame:
    """Like ``unnest_outer`` but also returns the 0-based element position."""
    return df.select("*", F.posexplode_outer(F.col(array_col)).alias(pos_alias, alias))


def project_paths(df: DataFrame, paths: Mapping[str, str | Column]) -> DataFrame:
    """Lift dotted struct paths (or ready columns) to flat aliased columns.

    ``paths`` maps each output name to a dotted path or a Column; everything
    else is dropped. A NULL struct anywhere on a path gives NULL.
    """
    return df.select(*[
        (F.col(src) if isinstance(src, str) else src).alias(name) for name, src in paths.items()
    ])
