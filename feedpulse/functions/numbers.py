"""Ratios, rounding and number formatting as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(numerator, denominator) -> Column:
    """``numerator / denominator`` as a double, NULL when the denominator is 0
    or NULL; never infinite or NaN."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def round_half_even(c, digits: int) -> Column:
    """Round a double to ``digits`` decimals with ties to even.

    Scales by a power of ten and applies ``rint``, the IEEE round-half-even of
    the scaled double.  This is how NumPy rounds, and it keeps ties on a
    value's binary representation (0.125 -> 0.12) rather than its decimal text.
    """
    scale = float(10 ** digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def fixed2(c, null_text: str = "n/a") -> Column:
    """Text with exactly two decimals after rounding half to even; NULL prints
    as ``null_text``.  (The formatter itself would print a NULL as 'nu': the
    precision cuts the word 'null' to two characters.)"""
    value = _col(c)
    return F.when(value.isNull(), F.lit(null_text)).otherwise(F.format_string("%.2f", round_half_even(value, 2)))


def shortest_decimal(c, digits: int = 2, null_text: str = "n/a") -> Column:
    """Shortest decimal text of a value rounded to ``digits`` decimals,
    keeping at least one digit after the point (0.2, 0.33, 1.0)."""
    value = _col(c)
    fixed = F.format_string(f"%.{digits}f", round_half_even(value, digits))
    trimmed = F.regexp_replace(fixed, "0+$", "")
    text = F.when(trimmed.endswith("."), F.concat(trimmed, F.lit("0"))).otherwise(trimmed)
    return F.when(value.isNull(), F.lit(null_text)).otherwise(text)


def integer_text(c) -> Column:
    """Plain decimal text of a whole number held in any numeric column."""
    return F.coalesce(_col(c).cast("bigint").cast("string"), F.lit("n/a"))
