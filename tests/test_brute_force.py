"""Jobs without reference SQL, checked against plain-Python brute force on
the daily bars (rows from DuckDB's reading of the same tables)."""

from __future__ import annotations

import math

import pytest

from barwise.plans import daily, daily_sql
from barwise.plans.backtest import rsi_backtest
from compare import duck


def _rsi_series(closes):
    """RSI 14 per bar: gains/losses smoothed from zero with a = 1/14."""
    a = 1.0 / 14
    up = down = None
    prev = None
    out = []
    for n, x in enumerate(closes, start=1):
        d = None if (x is None or prev is None) else x - prev
        g = max(d, 0.0) if d is not None else 0.0
        lo = max(-d, 0.0) if d is not None else 0.0
        up = g if up is None else (up if g == up else ((1 - a) * up + a * g) / 1.0)
        down = lo if down is None else (down if lo == down else ((1 - a) * down + a * lo) / 1.0)
        rsi = None
        if n >= 14:
            rsi = 100.0 if down == 0 else 100.0 - 100.0 / (1.0 + up / down)
        out.append(rsi)
        prev = x
    return out


def _level_rule(closes, rsis, low=30.0, high=70.0):
    balance, pos, entry, trades = 10000.0, 0, None, 0
    for x, r in zip(closes, rsis):
        if r is None:
            continue
        if r < low and pos == 0:
            pos, entry = 1, x
        elif r > high and pos == 1:
            balance += x - entry
            pos, trades = 0, trades + 1
    return balance, trades, pos


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
def test_rsi_backtest_brute_force(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    bars = duck(root, daily_sql.DAILY_BARS_TABLE_SQL).sort_values(["symbol", "bar_time"])
    want = {}
    for sym, g in bars.groupby("symbol"):
        closes = [None if (c is None or (isinstance(c, float) and math.isnan(c))) else float(c) for c in g["close"]]
        want[sym] = _level_rule(closes, _rsi_series(closes))
    got = {r.symbol: (r.final_balance, r.trades, r.open_position) for r in rsi_backtest(spark, root).collect()}
    assert set(got) == set(want)
    for sym, (bal, trades, pos) in want.items():
        gb, gt, gp = got[sym]
        assert math.isclose(gb, bal, rel_tol=1e-9), sym
        assert (gt, gp) == (trades, pos), sym


def test_summary_text_follows_overview(spark, sf001):
    ov = {r.symbol: r for r in daily.overview(spark, sf001).collect()}
    rows = daily.ai_summary(spark, sf001).collect()
    assert {r.symbol for r in rows} == set(ov)
    for r in rows:
        o = ov[r.symbol]
        assert r.summary.startswith(f"{r.symbol} closed at {o.price_text}")
        assert f"Signal: {o.signal}." in r.summary
        assert o.trend in r.summary and o.momentum in r.summary
        if o.rsi_14 is not None:
            assert f"({o.rsi_zone})" in r.summary
