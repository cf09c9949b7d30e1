"""The IQR band detector on hand-made series, and against a brute-force
pandas rolling-window version on random series."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedpulse.operators import anomaly

T0 = dt.datetime(2025, 3, 1)


def series(spark, metric, values, segment="s"):
    rows = [(metric, segment, T0 + dt.timedelta(minutes=15 * i), None if v is None else float(v))
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "metric string, segment string, ts timestamp_ntz, value double")


def last_verdict(spark, metric, values):
    judged = anomaly.verdicts(series(spark, metric, values), ["metric", "segment"])
    return judged.orderBy("ts").collect()[-1]


CASES = [
    # (metric, values, low, up, alert)
    ("views", [10, 12, 11, 13, 12, 11, 13, 12, 12], 7.4, 16.4, False),
    ("views", [10, 12, 11, 13, 12, 11, 13, 12, 40], 7.4, 16.4, True),
    ("views", [10, 12, 11, 13, 12, 11, 13, 12, 1], 7.4, 16.4, True),
    ("views", [5, 5, 5, 5, 5], 5.0, 5.0, False),
    ("views", [5, 5, 5, 5, 6], 5.0, 5.0, True),
    ("views", [5, 5, 5, 99], None, None, False),
    ("views", [5, 5, None, 5, 99], None, None, False),
    ("cr", [0.20, 0.21, 0.19, 0.20, 0.22, 0.18, 0.20, 0.30], 0.165, 0.235, True),
]


@pytest.mark.parametrize("metric,values,low,up,alert", CASES)
def test_hand_cases(spark, metric, values, low, up, alert):
    row = last_verdict(spark, metric, values)
    for got, want in ((row.low, low), (row.up, up)):
        assert (got is None) == (want is None)
        if want is not None:
            assert got == pytest.approx(want, abs=1e-9)
    assert row.is_alert is alert


def test_centred_band_of_a_spike(spark):
    banded = anomaly.bands(series(spark, "views", [10, 12, 11, 13, 12, 11, 13, 12, 40]),
                           ["metric", "segment"], anomaly.CENTRED)
    ups = [r.up for r in banded.orderBy("ts").collect()]
    want = [None, 18.25, 16.25, 16.583333, 16.9375, 16.4, 16.4, 16.4, 16.4]
    assert ups[0] is None
    assert ups[1:] == pytest.approx(want[1:], abs=1e-6)


def test_deviation_of_a_spike_is_negative(spark):
    row = last_verdict(spark, "views", [10, 12, 11, 13, 12, 11, 13, 12, 40])
    assert row.deviation == pytest.approx(1 - 40 / 12)


def test_deviation_after_zero_is_null(spark):
    row = last_verdict(spark, "views", [3, 0, 5])
    assert row.deviation is None


def test_latest_rows_numbers_from_newest(spark):
    df = series(spark, "views", [1, 2, 3])
    got = [(r.value, r.rn) for r in anomaly.latest_rows(df, ["metric", "segment"], 2).orderBy("rn").collect()]
    assert got == [(3.0, 1), (2.0, 2)]


def brute_force(values, a, n, k, centred):
    """The band computed the way a pandas notebook would, row by row."""
    s = pd.Series([math.nan if v is None else v for v in values], dtype="float64")
    hist = s.shift(1)
    q25 = hist.rolling(n).quantile(0.25)
    q75 = hist.rolling(n).quantile(0.75)
    raw_up, raw_low = q75 + a * (q75 - q25), q25 - a * (q75 - q25)
    if centred:
        up = raw_up.rolling(k, center=True, min_periods=1).mean()
        low = raw_low.rolling(k, center=True, min_periods=1).mean()
    else:
        up = raw_up.rolling(k // 2 + 1, min_periods=1).mean()
        low = raw_low.rolling(k // 2 + 1, min_periods=1).mean()
    return list(up), list(low)


values_strategy = st.lists(st.one_of(st.none(), st.integers(0, 50).map(float)), min_size=1, max_size=40)


@settings(max_examples=25, deadline=None)
@given(values=values_strategy, metric=st.sampled_from(["views", "cr"]), centred=st.booleans())
def test_matches_brute_force(spark, values, metric, centred):
    preset = anomaly.METRIC_PRESETS.get(metric, anomaly.COUNT_PRESET)
    smoothing = anomaly.CENTRED if centred else anomaly.TRAILING
    banded = anomaly.bands(series(spark, metric, values), ["metric", "segment"], smoothing).orderBy("ts").collect()
    up, low = brute_force(values, preset.a, preset.n, preset.k, centred)
    for row, u, lo in zip(banded, up, low):
        for got, want in ((row.up, u), (row.low, lo)):
            if math.isnan(want):
                assert got is None
            else:
                assert got == pytest.approx(want, abs=1e-6)
