"""Anomaly detection on metric series with a smoothed rolling IQR band.

For each series (rows partitioned by the series keys, ordered by ``ts``; a
missing bucket is simply absent, so "previous" means the previous row):

* ``q25``/``q75``: linearly interpolated quartiles of the ``n`` values just
  before the row, NULL unless all ``n`` exist and are non-NULL; the row's own
  value never enters its band;
* ``iqr = q75 - q25``; raw ``up = q75 + a * iqr``; raw ``low = q25 - a * iqr``;
* ``up``/``low``: mean of the non-NULL raw fences over a frame of ``k`` rows:
  centred (``k/2`` before to ``k/2 - 1`` after) for charts, or trailing (the row
  and ``k/2`` before it) for verdicts, which then never look ahead;
* a row alerts iff value, up and low are non-NULL and the value lies strictly
  outside the band, all three rounded to 9 decimals first so that summation
  order cannot flip a tie;
* ``deviation = 1 - value / previous value``: a drop is positive and a rise
  negative; NULL without a previous row, with a NULL value or a previous 0.

Every step is a window function over rows frames, so Spark sorts each series
once and evaluates all frames in the same pass; no Python runs per row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.numbers import fixed2


@dataclass(frozen=True)
class Preset:
    """Band width ``a``, quartile history ``n`` and smoothing length ``k``."""
    a: float
    n: int
    k: int


# Detector settings: counts use a=4 over 4 earlier buckets smoothed over 8;
# the conversion rate uses a=3 over 7 earlier buckets smoothed over 28.
COUNT_PRESET = Preset(a=4.0, n=4, k=8)
RATIO_PRESET = Preset(a=3.0, n=7, k=28)
METRIC_PRESETS = {"cr": RATIO_PRESET}

CENTRED = "centred"
TRAILING = "trailing"


def _smoothing_frame(window, preset: Preset, smoothing: str):
    half = preset.k // 2
    if smoothing == CENTRED:
        return window.rowsBetween(-half, half - 1)
    if smoothing == TRAILING:
        return window.rowsBetween(-half, 0)
    raise ValueError(f"unknown smoothing {smoothing!r}")


def _band_columns(value: Column, window, preset: Preset):
    """Quartile and raw fence columns for one preset."""
    history = window.rowsBetween(-preset.n, -1)
    complete = F.count(value).over(history) == preset.n
    quartiles = F.percentile(value, F.array(F.lit(0.25), F.lit(0.75))).over(history)
    q25 = F.when(complete, quartiles[0])
    q75 = F.when(complete, quartiles[1])
    return q25, q75


def bands(series: DataFrame, keys: list[str], smoothing: str = CENTRED, metric_col: str = "metric",
          presets: dict[str, Preset] | None = None, default: Preset = COUNT_PRESET) -> DataFrame:
    """Add q25, q75, iqr, up, low to a (keys..., ts, value) series table.

    The preset is chosen per row from ``metric_col`` (``cr`` uses the ratio
    preset by default); both presets' frames are evaluated in the same sorted
    pass and the matching one is kept.
    """
    presets = METRIC_PRESETS if presets is None else presets
    window = Window.partitionBy(*keys).orderBy("ts")
    value = F.col("value")

    # (condition, preset) pairs; the default preset catches every other metric.
    choices = [(F.col(metric_col) == F.lit(m), p) for m, p in presets.items()]
    distinct = []
    for p in [default, *presets.values()]:
        if p not in distinct:
            distinct.append(p)

    # Three projections, one per stage: windows over windows need the inner
    # result materialised as a column first.
    quartiles = {}
    for i, p in enumerate(distinct):
        quartiles[f"_q25_{i}"], quartiles[f"_q75_{i}"] = _band_columns(value, window, p)
    fences = {}
    for i, p in enumerate(distinct):
        iqr = F.col(f"_q75_{i}") - F.col(f"_q25_{i}")
        fences[f"_rup_{i}"] = F.col(f"_q75_{i}") + F.lit(p.a) * iqr
        fences[f"_rlow_{i}"] = F.col(f"_q25_{i}") - F.lit(p.a) * iqr
    smoothed = {}
    for i, p in enumerate(distinct):
        frame = _smoothing_frame(window, p, smoothing)
        smoothed[f"_up_{i}"] = F.avg(f"_rup_{i}").over(frame)
        smoothed[f"_low_{i}"] = F.avg(f"_rlow_{i}").over(frame)
    staged = series.withColumns(quartiles).withColumns(fences).withColumns(smoothed)

    def pick(name: str) -> Column:
        expr = F.col(f"_{name}_{distinct.index(default)}")
        for cond, p in reversed(choices):
            expr = F.when(cond, F.col(f"_{name}_{distinct.index(p)}")).otherwise(expr)
        return expr

    out = staged.withColumns({"q25": pick("q25"), "q75": pick("q75"), "up": pick("up"), "low": pick("low")})
    out = out.withColumn("iqr", F.col("q75") - F.col("q25"))
    return out.drop(*[c for c in out.columns if c.startswith("_")])


def deviation(keys: list[str]) -> Column:
    """``1 - value / previous value`` within each series."""
    previous = F.lag("value").over(Window.partitionBy(*keys).orderBy("ts"))
    return F.lit(1.0) - F.try_divide(F.col("value"), previous)


def is_alert() -> Column:
    """Strictly outside the band after rounding to 9 decimals; False when the
    value or the band is missing."""
    v, up, low = (F.round(F.col(c), 9) for c in ("value", "up", "low"))
    known = F.col("value").isNotNull() & F.col("up").isNotNull() & F.col("low").isNotNull()
    return F.when(known, (v < low) | (v > up)).otherwise(F.lit(False))


def verdicts(series: DataFrame, keys: list[str], metric_col: str = "metric",
             presets: dict[str, Preset] | None = None) -> DataFrame:
    """Every row judged as if it were the latest: trailing bands, the verdict
    and the deviation from the previous row."""
    banded = bands(series, keys, TRAILING, metric_col, presets)
    return banded.withColumn("is_alert", is_alert()).withColumn("deviation", deviation(keys))


def replayed_alerts(series: DataFrame, delay: str = "5 minutes", presets: dict[str, Preset] | None = None) -> DataFrame:
    """The alerts that a live check after every closed 15-minute bucket raises.

    ``series`` holds (metric, ts, value).  A check runs ``delay`` after a bucket closes and sees the buckets from
    the midnight before its own day on, so every run of one day judges windows over the same two days.
    Each bucket therefore enters two series, that of its own day's runs and that of the next day's, however
    many runs there are.  It is the latest one for all runs up to the close of the bucket after it, which can be
    far away in an outage, and alerts again in each of them.  Adds ``as_of`` to the alerting rows.
    """
    keys = ["metric", "run_day"]
    day = F.to_date("ts")
    runs = series.withColumn("run_day", F.explode(F.array(day, F.date_add(day, 1))))
    judged = (verdicts(runs, keys, presets=presets)
              .withColumn("next_ts", F.lead("ts").over(Window.partitionBy(*keys).orderBy("ts"))))
    midnight = F.col("run_day").cast("timestamp_ntz")
    step, wait = F.expr("interval 15 minutes"), F.expr(f"interval {delay}")
    first = F.greatest(F.col("ts") + step, midnight)
    last = F.least("next_ts", midnight + F.expr("interval 1 day") - step)
    return (judged.where(F.col("is_alert") & (first <= last))
            .withColumn("as_of", F.explode(F.sequence(first + wait, last + wait, step)))
            .drop("run_day", "next_ts"))


def seasonal_verdicts(series: DataFrame, keys: list[str], days: int = 28, metric_col: str = "metric") -> DataFrame:
    """Every row judged against its series at the same hour of the ``days`` days before its own.

    Adds ``pool_size`` (known values there), their quartiles ``q25`` and ``q75``, ``low`` and ``up`` (the quartiles widened
    as in :func:`bands`, not smoothed) and ``is_alert``.  A pool smaller than the preset's ``n`` gives no band.
    The four buckets of an hour share one frame, which is therefore evaluated once a day and hour.
    """
    window = (Window.partitionBy(*keys, "hour").orderBy("day").rangeBetween(-days, -1))
    is_ratio = F.col(metric_col).isin(list(METRIC_PRESETS))
    width, least = (F.when(is_ratio, getattr(RATIO_PRESET, part)).otherwise(getattr(COUNT_PRESET, part)) for part in ("a", "n"))
    pooled = (series.withColumns({"hour": F.hour("ts"), "day": F.unix_date(F.to_date("ts"))})
              .withColumns({"pool_size": F.count("value").over(window),
                            "quartiles": F.percentile("value", F.array(F.lit(0.25), F.lit(0.75))).over(window)}))
    known = F.col("pool_size") >= least
    return (pooled.withColumns({"q25": F.when(known, F.col("quartiles")[0]), "q75": F.when(known, F.col("quartiles")[1])})
            .withColumns({"low": F.col("q25") - width * (F.col("q75") - F.col("q25")),
                          "up": F.col("q75") + width * (F.col("q75") - F.col("q25"))})
            .withColumn("is_alert", is_alert()).drop("hour", "day", "quartiles"))


def backtest(series: DataFrame, keys: list[str], widths: list[int], windows: list[int]) -> DataFrame:
    """How often each metric alerts with every band width ``a`` and history length ``n``.

    ``keys`` begin with ``metric``.  Bands trail over n rows, over 2n for ratio metrics.  A mean of fences is
    linear in the width, so the quartiles are averaged once per n and serve all widths.
    Returns ``metric``, ``a``, ``n``, ``points`` (judged), ``alerts`` and ``segments`` (series with an alert).
    """
    window = Window.partitionBy(*keys).orderBy("ts")
    quartiles, means = {}, {}
    is_ratio = F.col("metric").isin(list(METRIC_PRESETS))
    for n in windows:
        quartiles[f"_q25_{n}"], quartiles[f"_q75_{n}"] = _band_columns(F.col("value"), window, Preset(0, n, 2 * n))
        for q in ("q25", "q75"):
            short, long = (F.avg(f"_{q}_{n}").over(window.rowsBetween(-k, 0)) for k in (n, 2 * n))
            means[f"_mean_{q}_{n}"] = F.when(is_ratio, long).otherwise(short)
    judged = series.withColumns(quartiles).withColumns(means)
    counts = []
    for n in windows:
        low, up = F.col(f"_mean_q25_{n}"), F.col(f"_mean_q75_{n}")
        counts.append(F.count(F.when(F.col("value").isNotNull(), up)).alias(f"points_{n}"))
        for a in widths:
            value = F.round("value", 9)
            outside = (value > F.round(up + a * (up - low), 9)) | (value < F.round(low - a * (up - low), 9))
            counts.append(F.count(F.when(outside, 1)).alias(f"alerts_{a}_{n}"))
    settings = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(n).alias("n"), F.col(f"points_{n}").alias("points"),
                                  F.col(f"alerts_{a}_{n}").alias("alerts")) for a in widths for n in windows])
    return (judged.groupBy(*keys).agg(*counts).select("metric", F.inline(settings)).groupBy("metric", "a", "n")
            .agg(F.sum("points").alias("points"), F.sum("alerts").alias("alerts"),
                 F.count(F.when(F.col("alerts") > 0, 1)).alias("segments")))


def latest_rows(series: DataFrame, keys: list[str], count: int = 1) -> DataFrame:
    """The ``count`` latest rows of every series, numbered ``rn`` from 1.

    ``row_number() <= count`` plans as a per-partition group limit, so each
    series is cut down before its rows are sorted in full.
    """
    order = Window.partitionBy(*keys).orderBy(F.col("ts").desc())
    return series.withColumn("rn", F.row_number().over(order)).where(F.col("rn") <= count)


def alert_text(metric: Column, value: Column, dev: Column) -> Column:
    """Three-line alert text: metric, current value, deviation in percent."""
    return F.concat(F.lit("Metric "), metric, F.lit(":\n current value "), fixed2(value),
                    F.lit("\n deviation from previous value "), fixed2(dev * F.lit(100.0)), F.lit("%"))
