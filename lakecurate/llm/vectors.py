"""Vectors of whole numbers from columns of floating-point lists."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Scaled entries beyond this are set to it, so that sums of squares stay exact in 64 bits.
LARGEST = 1 << 26


def whole_vectors(df: DataFrame, vector_column: str, scale: int, others: dict[str, str]) -> DataFrame:
    """``x``: floor(``scale`` * entry) for every entry, with the columns ``others`` (new name to old).

    Rows are dropped whose vector is null or empty or holds null or non-finite
    entries, and so are vectors of another length than the most frequent one.
    """
    vector = F.col(vector_column).cast("array<double>")
    sound = F.forall(vector, lambda e: F.coalesce(F.abs(e) < float("inf"), F.lit(False)))
    rows = df.where(sound & (F.size(vector) > 0))
    # One row per length reaches the driver.
    widths = rows.groupBy(F.size(vector_column).alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    rows = rows.where(F.size(vector) == (widths["width"] if widths else 0))
    whole = F.transform(vector, lambda e: F.floor(F.greatest(F.least(e * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))))
    return rows.select(*[F.col(f"`{old}`").alias(new) for new, old in others.items()], whole.alias("x"))


def matrix(column: pa.Array) -> np.ndarray:
    """The lists of a column, all of one length, as rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
