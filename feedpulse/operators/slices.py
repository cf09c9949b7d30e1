"""Dimension slices: the six measures summed by date and one attribute.

``users_sent`` and ``users_received`` are summed like the other measures, so in
a slice they count (user, partner) pairs rather than distinct partners of the
group; that is what the slice reports have always shown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.schemas import ATTRIBUTES, MEASURES


def _sums():
    return [F.sum(m).cast("bigint").alias(m) for m in MEASURES]


def slice_by(user_days: DataFrame, attribute: str, date_col: str = "event_date") -> DataFrame:
    """Sum the measures by (date, attribute); NULL and 0 are ordinary values."""
    return user_days.groupBy(date_col, attribute).agg(*_sums())


def slices_long(user_days: DataFrame, date_col: str = "event_date") -> DataFrame:
    """All three slices in one pass: one row per (date, dimension, value).

    Uses grouping sets, which plan as one scan, an Expand and one shuffle.
    ``grouping()`` tells a NULL attribute (its own group) from a rolled-up one.
    ``value`` is the attribute as text: decimal digits for gender and age,
    the stored text for os.
    """
    grouped = (user_days.groupingSets([[date_col, a] for a in ATTRIBUTES], date_col, *ATTRIBUTES)
               .agg(*_sums(), *[F.grouping(a).alias(f"_g_{a}") for a in ATTRIBUTES]))
    dimension = F.when(F.col("_g_gender") == 0, F.lit("gender")) \
        .when(F.col("_g_os") == 0, F.lit("os")).otherwise(F.lit("age"))
    value = F.when(F.col("_g_gender") == 0, F.col("gender").cast("string")) \
        .when(F.col("_g_os") == 0, F.col("os")).otherwise(F.col("age").cast("string"))
    return grouped.select(date_col, dimension.alias("dimension"), value.alias("value"), *MEASURES)
