"""Scalar column expressions.

Every function returns a ``Column`` built from Spark's own functions, so it runs
inside whole-stage code generation and behaves the same whether ANSI mode is on
or off: no expression here can raise on bad input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
DATE_FORMAT = "yyyy-MM-dd"

# Precision used when money of arbitrary scale is summed exactly.
MONEY_DECIMAL = "decimal(38,12)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c: Column | str, scale: int = 2) -> Column:
    """Half-up rounding of a double's shortest decimal text (1.005 -> 1.01)."""
    return F.round(_col(c), scale)


def array_length(c: Column | str, missing: int | None = None) -> Column:
    """Length of an array; NULL for a NULL array unless ``missing`` is given."""
    size = F.array_size(_col(c))
    return size if missing is None else F.coalesce(size, F.lit(missing))


def engagement_score(seconds: Column | str, avg_pages: Column | str) -> Column:
    """``round((seconds / 60) * (avg_pages + 1), 2)``; NULL when either is NULL."""
    return round_half_up((_col(seconds) / F.lit(60)) * (_col(avg_pages) + F.lit(1)), 2)


def threshold_flag(c: Column | str, threshold: float = 5000.0) -> Column:
    """True when the value exceeds ``threshold``; never NULL."""
    return F.coalesce(_col(c) > F.lit(threshold), F.lit(False))


def normalize_id(c: Column | str, missing: str = "UNKNOWN") -> Column:
    """A numeric id as text: whole numbers without a fraction, NULL as ``missing``.

    Spreadsheet exports store integer ids as doubles (40001.0), and a plain
    cast would print '40001.0' or '1.2345678E7'. Other values keep Spark's
    shortest decimal text.
    """
    x = _col(c).cast("double")
    # Wholeness is tested in floating point, so ids beyond the 64-bit range
    # still print as digits; NaN and infinities keep Spark's own text.
    digits = x.try_cast("decimal(38,0)").cast("string")
    as_text = F.when(x == F.round(x, 0), F.coalesce(digits, x.cast("string"))).otherwise(x.cast("string"))
    return F.coalesce(as_text, F.lit(missing))


def hash_bucket(c: Column | str, buckets: int) -> Column:
    """A number from 0 to ``buckets`` - 1 that equal values share."""
    return F.pmod(F.xxhash64(_col(c)), F.lit(buckets)).cast("int")


def line_total(quantity: Column | str, unit_price: Column | str) -> Column:
    """``round(quantity * unit_price, 2)``; negative for returns."""
    return round_half_up(_col(quantity) * _col(unit_price), 2)


def parse_timestamp(c: Column | str, fmt: str = TIMESTAMP_FORMAT) -> Column:
    """Wall-clock text in the session time zone to a timestamp; bad text gives NULL."""
    return F.try_to_timestamp(_col(c), F.lit(fmt))


def parse_date(c: Column | str, fmt: str = DATE_FORMAT) -> Column:
    """Date text to a date; bad text gives NULL."""
    return F.to_date(F.try_to_timestamp(_col(c), F.lit(fmt)))


def cents(c: Column | str) -> Column:
    """A money value with at most two decimals as a whole number of cents.

    Line totals are already rounded to cents, so their sum in cents is exact
    and stays a fast 64-bit aggregate.
    """
    return F.round(_col(c) * F.lit(100)).try_cast("long")


def from_cents(c: Column | str) -> Column:
    """Cents back to a double holding the nearest value to the exact amount."""
    return (_col(c).cast("decimal(38,0)") / F.lit(100)).cast("double")


def exact_sum_2dp(c: Column | str) -> Column:
    """Sum of arbitrary doubles, exact in decimal, rounded half up to 2 places."""
    return F.round(F.sum(_col(c).try_cast(MONEY_DECIMAL)), 2).cast("double")


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as a double; NULL when the denominator is 0."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def starts_with_c(c: Column | str) -> Column:
    """True when an invoice number marks a cancellation (leading 'C', case-sensitive)."""
    return F.coalesce(F.substring(_col(c), 1, 1) == F.lit("C"), F.lit(False))


def load_stamp(run_ts) -> Column:
    """The run's load instant as a timestamp literal, fixed once per run."""
    return F.lit(run_ts).cast("timestamp")
