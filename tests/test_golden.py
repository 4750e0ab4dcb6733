"""Golden values and edge cases on small series built here.

The expected numbers follow from the indicator rules in exact arithmetic
(square roots in floating point), shown to 6 decimals.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from barwise.functions import labels, periods
from barwise.operators.indicators import FEATURE_COLUMNS, add_indicators
from barwise.operators.smoothing import Crossover, exponential_fold
from barwise.plans.backtest import balances, crossover_bars
from barwise.plans.features import feature_frame

DAY0 = dt.datetime(2020, 1, 1)


def _series(spark, name, closes):
    rows = [
        (name, DAY0 + dt.timedelta(days=i), c, c, c, c, 1000)
        for i, c in enumerate(closes)
    ]
    return spark.createDataFrame(
        rows, "symbol string, bar_time timestamp_ntz, open double, high double, low double, close double, volume long"
    )


def wave_closes():
    return [100.0 + abs((n - 1) % 40 - 20) for n in range(1, 121)]


# Wave series values at selected positions n (before incomplete rows drop):
# n, close, sma_20, sma_50, ema_12, ema_26, macd, macd_signal, macd_hist, rsi_14, bb_h, bb_l
WAVE_GOLDEN = [
    (1, 120, 120, 120, 120, 120, None, None, None, None, None, None),
    (2, 119, 119.5, 119.5, 119.846154, 119.925926, None, None, None, None, None, None),
    (14, 107, 113.5, 113.5, 111.873092, 114.903776, None, None, None, 0, None, None),
    (20, 101, 110.5, 110.5, 106.269909, 110.603599, None, None, None, 0, 122.032563, 98.967437),
    (26, 105, 106, 108.653846, 104.186880, 107.689356, -3.502477, None, None, 36.722409, 114.366600, 97.633400),
    (34, 113, 105.6, 108.852941, 108.731625, 108.706336, 0.025288, -1.449834, 1.475123, 67.709708, 113.120638, 98.079362),
    (50, 111, 115, 111.1, 114.139160, 113.389127, 0.750033, 1.545272, -0.795239, 40.746560, 120.830952, 109.169048),
    (120, 119, 109.5, 110.9, 113.944450, 111.270363, 2.674087, 1.364104, 1.309983, 80.065785, 121.032563, 97.967437),
]


def _close(a, b, tol=5e-7):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, abs_tol=tol)


def test_wave_golden_values(spark):
    df = add_indicators(_series(spark, "wave", wave_closes()), ["symbol"], ["n", *FEATURE_COLUMNS])
    rows = {r.n: r for r in df.collect()}
    names = ["close", "sma_20", "sma_50", "ema_12", "ema_26", "macd", "macd_signal", "macd_hist", "rsi_14", "bb_h", "bb_l"]
    for golden in WAVE_GOLDEN:
        n, *values = golden
        row = rows[n]
        for name, want in zip(names, values):
            assert _close(row[name], want), (n, name, row[name], want)


def test_wave_feature_rows_and_strict_mean(spark):
    bars = _series(spark, "wave", wave_closes())
    assert feature_frame(bars, ["symbol"]).count() == 87
    strict = add_indicators(bars, ["symbol"], ["n", "sma_strict", "bb_m"]).collect()
    for r in strict:
        if r.n < 20:
            assert r.sma_strict is None and r.bb_m is None
        else:
            assert r.sma_strict == r.bb_m


@pytest.mark.parametrize(
    "name,closes,balance,signal,zone",
    [
        ("wave", wave_closes(), 10008.0, "BUY", "Overbought"),
        ("up", [100.0 + n for n in range(1, 61)], 10000.0, "BUY", "Overbought"),
        ("down", [200.0 - n for n in range(1, 61)], 10000.0, "SELL", "Oversold"),
        ("flat", [100.1] * 60, 10000.0, "SELL", "Overbought"),
        ("short", [100.0 + n for n in range(1, 8)], 10000.0, "SELL", "RSI neutral"),
    ],
)
def test_backtest_and_last_labels(spark, name, closes, balance, signal, zone):
    bars = _series(spark, name, closes)
    per_bar = crossover_bars(bars, ["symbol"])
    got = balances(per_bar, ["symbol"]).collect()[0]
    assert got.final_balance == balance
    last = add_indicators(bars, ["symbol"], ["is_last", "sma_strict", "ema_12", "rsi_14"]).where("is_last")
    row = last.select(
        labels.trade_signal("ema_12", "sma_strict").alias("signal"), labels.rsi_zone().alias("zone")
    ).collect()[0]
    assert (row.signal, row.zone) == (signal, zone)


def test_wave_trades(spark):
    per_bar = crossover_bars(_series(spark, "wave", wave_closes()), ["symbol"])
    rows = per_bar.orderBy("bar_time").collect()
    entries = [i + 1 for i, r in enumerate(rows) if r.step == 1]
    exits = [i + 1 for i, r in enumerate(rows) if r.step == -1]
    assert entries == [29, 69, 109]
    assert exits == [49, 89]
    assert [r.pnl for r in rows if r.step == -1] == [4.0, 4.0]


def test_flat_series_has_no_drift(spark):
    df = add_indicators(_series(spark, "flat", [100.1] * 60), ["symbol"], ["sma_strict", "sma_20", "ema_12", "bb_h", "bb_l"])
    for r in df.collect():
        assert r.ema_12 == 100.1 and r.sma_20 == 100.1
        if r.sma_strict is not None:
            assert r.sma_strict == 100.1 and r.bb_h == 100.1 and r.bb_l == 100.1


def test_33_and_34_rows(spark):
    closes = [100.0 + (n % 7) for n in range(1, 35)]
    assert feature_frame(_series(spark, "s", closes[:33]), ["symbol"]).count() == 0
    assert feature_frame(_series(spark, "s", closes), ["symbol"]).count() == 1


@pytest.mark.parametrize("missing", [None, float("nan")])
def test_missing_close_in_wave(spark, missing):
    from barwise.sources.provider import nan_to_null

    closes = wave_closes()
    closes[59] = missing
    bars = _series(spark, "wave", closes).withColumn("close", nan_to_null("close"))
    df = add_indicators(bars, ["symbol"], ["n", "sma_strict", "bb_h", "bb_l"]).collect()
    for r in df:
        if 60 <= r.n <= 79:
            assert r.sma_strict is None and r.bb_h is None and r.bb_l is None
    assert feature_frame(bars, ["symbol"]).count() == 67


def test_ema_gap_rule(spark):
    # After g missing closes the old value keeps weight (1-a)^(g+1).
    closes = [10.0, None, None, 20.0]
    df = add_indicators(_series(spark, "g", closes), ["symbol"], ["n", "ema_12"]).orderBy("n").collect()
    a = 2 / 13
    w = (1 - a) ** 3
    assert df[1].ema_12 == 10.0 and df[2].ema_12 == 10.0
    assert math.isclose(df[3].ema_12, (w * 10.0 + a * 20.0) / (w + a), rel_tol=1e-15)


def test_independent_of_order_and_partitions(spark):
    a = _series(spark, "A", wave_closes())
    b = _series(spark, "B", [100.0 + math.sin(n / 5.0) * 7 for n in range(150)])
    both = a.unionByName(b)
    cols = ["n", "prev_close", *FEATURE_COLUMNS]
    base = {(r.symbol, r.bar_time): r for r in add_indicators(a, ["symbol"], cols).collect()}
    shuffled = both.orderBy(F.rand(7)).repartition(5)
    other = add_indicators(shuffled, ["symbol"], cols).where("symbol = 'A'").collect()
    assert len(other) == len(base)
    for r in other:
        assert r == base[(r.symbol, r.bar_time)]


def test_appending_bars_keeps_earlier_rows(spark):
    closes = wave_closes()
    cols = ["n", *FEATURE_COLUMNS]
    short = {r.n: r for r in add_indicators(_series(spark, "w", closes[:80]), ["symbol"], cols).collect()}
    long = {r.n: r for r in add_indicators(_series(spark, "w", closes), ["symbol"], cols).collect()}
    for n, r in short.items():
        assert r == long[n]


def test_rsi_and_band_laws(spark):
    import random

    rng = random.Random(3)
    closes = [100.0]
    for _ in range(300):
        closes.append(max(1.0, closes[-1] + rng.uniform(-2, 2)))
    df = add_indicators(_series(spark, "r", closes), ["symbol"], ["rsi_14", "bb_h", "bb_l", "bb_m"]).collect()
    for r in df:
        if r.rsi_14 is not None:
            assert 0.0 <= r.rsi_14 <= 100.0
        if r.bb_m is not None:
            assert r.bb_l <= r.bb_m <= r.bb_h


def test_tie_keeps_position_and_reads_sell(spark):
    # Crafted EMA/SMA pairs: above (enter), equal (hold), below (exit).
    rows = [
        ("T", DAY0 + dt.timedelta(days=i), c, e, s)
        for i, (c, e, s) in enumerate([(10.0, 1.0, 2.0), (11.0, 3.0, 2.0), (12.0, 2.0, 2.0), (13.0, 1.0, 2.0)])
    ]
    df = spark.createDataFrame(rows, "symbol string, bar_time timestamp_ntz, close double, ema double, sma double")
    df = df.repartition(1, "symbol")
    out = exponential_fold(df, ["symbol"], "bar_time", [], crossover=Crossover("ema", "sma", "close"))
    got = out.orderBy("bar_time").select("position", "step", "pnl", labels.trade_signal("ema", "sma").alias("s")).collect()
    assert [r.position for r in got] == [0, 1, 1, 0]
    assert got[2].s == "SELL"
    assert got[3].pnl == 2.0


def test_labels_at_thresholds(spark):
    df = spark.createDataFrame([(70.0,), (30.0,), (None,), (70.0001,), (29.9999,)], "rsi_14 double")
    zones = [r.z for r in df.select(labels.rsi_zone().alias("z")).collect()]
    assert zones == ["RSI neutral", "RSI neutral", "RSI neutral", "Overbought", "Oversold"]


def test_clamp_all_pairs(spark):
    pairs = [(i, p) for i in periods.INTERVAL_TOKENS for p in periods.PERIOD_TOKENS]
    df = spark.createDataFrame(pairs, "interval string, period string")
    got = {(r.interval, r.period): r.e for r in df.select("interval", "period", periods.clamp_period().alias("e")).collect()}
    changed = {k for k, v in got.items() if v != k[1]}
    assert changed == {(i, p) for i in ("1h", "15m") for p in ("90d", "180d", "1y")}
    assert all(got[k] == "60d" for k in changed)
