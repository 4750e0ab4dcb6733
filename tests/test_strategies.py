"""Strategy jobs against their reference SQL, a sequential walk and their laws."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from barwise.operators.asof import next_rows
from barwise.plans import backtest, daily, strategies, strategies_sql
from compare import assert_same, duck

CASES = [
    (strategies.signal_fills, strategies_sql.SIGNAL_FILLS_SQL, ["symbol", "bar_time"]),
    (strategies.strategy_report, strategies_sql.STRATEGY_REPORT_SQL, ["symbol", "rule"]),
    (strategies.walk_forward_backtest, strategies_sql.WALK_FORWARD_BACKTEST_SQL, ["symbol", "quarter"]),
]


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, root_name, job, sql, key):
    root = request.getfixturevalue(root_name)
    assert_same(job(spark, root), duck(root, sql), key)


def test_next_rows_with_ties_and_gaps(spark):
    rng = random.Random(4)
    start = dt.datetime(2024, 3, 1)
    seconds = [0, 1, 899, 900, 901, 5000, 90000, 90000]
    moments = [(rng.choice("ab") if i else "c", start + dt.timedelta(seconds=rng.choice(seconds)), i) for i in range(40)]
    rows = [(rng.choice("ab"), start + dt.timedelta(seconds=rng.choice(seconds[:-2])), i, float(i)) for i in range(12)]
    odd = [(None, start, 50), ("a", None, 51)]
    left = spark.createDataFrame(moments + odd, "symbol string, at timestamp, i int")
    right = spark.createDataFrame(rows + [(None, start, 99, 1.0), ("a", None, 98, 1.0)], "symbol string, ts timestamp, id int, price double")
    got = {r.i: r.next and tuple(r.next) for r in next_rows(left, right, "symbol", "at", "ts", ["id", "price"]).collect()}
    want = {i: min(((t, n, p) for s, t, n, p in rows if s == symbol and t >= at), default=None) for symbol, at, i in moments}
    assert got == want | {50: None, 51: None}
    assert None in want.values() and len(set(want.values())) > 4


def test_report_equals_sequential_walk(spark, sf001):
    """Buy and sell one unit bar by bar, with positions from the position job."""
    close = {(r.symbol, r.bar_time): r.close for r in daily.daily_bars(spark, sf001).collect()}
    bars = sorted((r.symbol, r.bar_time, r.position) for r in backtest.position(spark, sf001).collect())
    report = {r.symbol: r for r in strategies.strategy_report(spark, sf001).where("rule = 'crossover'").collect()}
    for symbol in {b[0] for b in bars}:
        balance, bought, equity, wins, long = 10000.0, None, [10000.0], [], []
        for _, time, position in (b for b in bars if b[0] == symbol):
            price = close[symbol, time]
            if price is None:
                continue
            if position and bought is None:
                bought = price
            elif not position and bought is not None:
                balance, wins, bought = balance + price - bought, [*wins, price > bought], None
            equity.append(balance + (price - bought if bought is not None else 0))
            long.append(position)
        if long:
            r = report[symbol]
            drawdown = max(max(equity[: i + 1]) - e for i, e in enumerate(equity))
            assert (r.final_equity, r.max_drawdown) == pytest.approx((equity[-1], drawdown), abs=1e-5)
            assert r.trades == len(wins) and r.exposure == pytest.approx(sum(long) / len(long))
            assert r.win_rate == (pytest.approx(sum(wins) / len(wins)) if wins else None)


def test_later_bars_change_no_earlier_quarter(spark, sf0001, scratch_dir):
    bars = spark.read.parquet(os.path.join(sf0001, "provider_bars.parquet"))
    bars.where(F.col("bar_time") < "2024-01-01").write.parquet(os.path.join(scratch_dir, "provider_bars.parquet"))
    short = strategies.walk_forward_backtest(spark, scratch_dir).collect()
    whole = strategies.walk_forward_backtest(spark, sf0001).where("quarter < '2024-01-01'").collect()
    assert short and sorted(short) == sorted(whole)
