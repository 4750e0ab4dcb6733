"""Gaps and correlations against reference SQL and their laws."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from barwise.plans import market, market_sql, quality, strategies
from compare import assert_same, duck


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
def test_backfill_plan(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    plan = market.backfill_plan(spark, root)
    assert_same(plan, duck(root, market_sql.BACKFILL_PLAN_SQL), ["symbol", "interval", "from_time"])


def test_filling_the_gaps_empties_the_plan(spark, sf0001, scratch_dir):
    tables = {n: spark.read.parquet(os.path.join(sf0001, f"{n}.parquet")) for n in ("assets", "provider_bars")}
    bars, plan = tables["provider_bars"], market.backfill_plan(spark, sf0001)
    times = bars.join(tables["assets"].select("symbol", "market"), "symbol").select("market", "interval", "bar_time").distinct()
    gaps = plan.join(tables["assets"].select("symbol", "market"), "symbol").join(times, ["market", "interval"])
    gaps = gaps.where("bar_time between from_time and to_time").select(
        "symbol", "interval", "bar_time", F.lit(1.0).alias("close"), F.lit("2030-01-01").cast("timestamp").alias("fetched_at")
    )
    assert gaps.count() == plan.agg(F.sum("missing_bars")).first()[0] > 0
    tables["provider_bars"] = bars.unionByName(gaps, allowMissingColumns=True)
    for name, df in tables.items():
        df.write.parquet(os.path.join(scratch_dir, f"{name}.parquet"))
    assert market.backfill_plan(spark, scratch_dir).collect() == []


@pytest.mark.parametrize("block_symbols", [3, 256])
@pytest.mark.parametrize("root_name", ["sf001", "odd"])
def test_asset_correlations(spark, request, monkeypatch, root_name, block_symbols):
    monkeypatch.setattr(market, "BLOCK_SYMBOLS", block_symbols)
    root = request.getfixturevalue(root_name)
    assert_same(market.asset_correlations(spark, root), duck(root, market_sql.ASSET_CORRELATIONS_SQL), ["symbol_a", "symbol_b"], rel=1e-7)


def test_correlation_of_odd_rows():
    nan = np.nan
    a = np.array([[1.0, 1.0, 1.0, 9.0], [1e9, 1.001, 1.002, 1.004], [nan, nan, nan, 1.0]])
    b = np.array([[1.0, 2.0, 3.0, nan], [nan, 1.0, 2.0, 4.0]])
    days, r = market.correlate(a, b)
    assert days.tolist() == [[3, 3], [3, 3], [0, 1]]
    assert np.isnan(r[0, 0]) and np.isnan(r[2]).all() and r[1, 1] == pytest.approx(1.0)


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
def test_suspect_bars(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    found = quality.suspect_bars(spark, root)
    assert_same(found, duck(root, market_sql.SUSPECT_BARS_SQL), ["symbol", "interval", "bar_time"])
    assert found.count()


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
def test_portfolio_backtest(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    assert_same(strategies.portfolio_backtest(spark, root), duck(root, market_sql.PORTFOLIO_BACKTEST_SQL), ["market", "bar_time"])


def test_lasting_changes_are_not_suspect(spark):
    closes = [10.0] * 6 + [100.0] + [10.0] * 6 + [5.0] * 6 + [2.0] + [5.0] * 3 + [50.0]
    bars = spark.createDataFrame([("a", i, x) for i, x in enumerate(closes)], "symbol string, bar_time int, close double")
    assert [r.bar_time for r in quality.add_medians(bars, ["symbol"]).where("suspect").collect()] == [6, 19]
