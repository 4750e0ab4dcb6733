"""Property checks: for random series with missing closes, the indicator
columns equal a plain sequential implementation of the rules."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from barwise.operators.indicators import add_indicators

DAY0 = dt.datetime(2021, 3, 1)


def sequential(closes):
    """EMA 12, strict SMA 20, RSI 14 and MACD by walking the bars once."""
    a12, a26, a9, a14 = 2 / 13, 2 / 27, 2 / 10, 1 / 14

    def step(prev, x, gap, a):
        if x is None:
            return prev, (gap + 1 if prev is not None else 0)
        if prev is None or x == prev:
            return (x if prev is None else prev), 0
        w = 1.0
        for _ in range(gap + 1):
            w *= 1 - a
        return (w * prev + a * x) / (w + a), 0

    e12 = e26 = sig = up = down = last = None
    g = sg = 0
    present = macd_n = 0
    window = []
    out = []
    for n, x in enumerate(closes, start=1):
        e12, g12 = step(e12, x, g, a12)
        e26, _ = step(e26, x, g, a26)
        g = g12
        present += x is not None
        macd = e12 - e26 if present >= 26 else None
        sig, sg = step(sig, macd, sg, a9)
        macd_n += macd is not None
        d = None if x is None or last is None else x - last
        up, _ = step(up, max(d, 0.0) if d is not None else 0.0, 0, a14)
        down, _ = step(down, max(-d, 0.0) if d is not None else 0.0, 0, a14)
        last = x
        window = (window + [x])[-20:]
        sma = None
        if len(window) == 20 and all(v is not None for v in window):
            sma = window[0] if min(window) == max(window) else sum(window) / 20
        rsi = None if n < 14 else (100.0 if down == 0 else 100 - 100 / (1 + up / down))
        out.append((e12, sma, rsi, macd, sig if macd_n >= 9 else None))
    return out


prices = st.one_of(st.none(), st.sampled_from([10.0, 10.5, 11.0, 9.75, 10.25, 12.0, 8.5]))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(prices, min_size=1, max_size=70))
def test_indicators_equal_sequential_walk(spark, closes):
    rows = [("P", DAY0 + dt.timedelta(days=i), c) for i, c in enumerate(closes)]
    df = spark.createDataFrame(rows, "symbol string, bar_time timestamp_ntz, close double")
    got = add_indicators(df, ["symbol"], ["n", "ema_12", "sma_strict", "rsi_14", "macd", "macd_signal"])
    got = sorted(got.collect(), key=lambda r: r.n)
    want = sequential(closes)
    for r, (e12, sma, rsi, macd, sig) in zip(got, want):
        for a, b in ((r.ema_12, e12), (r.sma_strict, sma), (r.rsi_14, rsi), (r.macd, macd), (r.macd_signal, sig)):
            if b is None:
                assert a is None
            else:
                assert a is not None and math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)
