"""Signals over time against views that are built anew for every bar."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from barwise.operators.revisions import shown_and_final
from barwise.plans import daily, quality


def is_buy(closes: list[float]) -> bool:
    s = pd.Series(closes, dtype=float)
    last = s.tail(20)
    if len(last) < 20 or last.isna().any():
        return False
    mean = last.iloc[0] if last.nunique() == 1 else sum(last) / 20
    return bool(s.ewm(span=12, adjust=False).mean().iloc[-1] > mean)


def view(rows: pd.DataFrame, until=None) -> list[float]:
    """Closes by bar, of the latest rows fetched up to ``until``."""
    seen = rows if until is None else rows[rows.fetched_at <= until]
    return seen.sort_values(["bar_time", "fetched_at"]).drop_duplicates("bar_time", keep="last").close.tolist()


def by_hand(rows: pd.DataFrame) -> dict:
    out = {}
    for time, known in rows.groupby("bar_time").fetched_at.min().items():
        past = rows[rows.bar_time <= time]
        out[time] = (is_buy(view(past, known)), is_buy(view(past)))
    return out


@pytest.mark.parametrize("seed", range(12))
def test_late_and_corrected_bars(seed):
    """Made-up series: corrections, late bars, ties of arrival, missing closes."""
    rng = np.random.default_rng(seed)
    bars = np.arange(150)
    late = np.where(rng.random(150) < 0.15, rng.integers(0, 60, 150), 0)
    again = rng.choice(bars, 40)
    rows = pd.DataFrame({"bar_time": [*bars, *again], "fetched_at": [*(bars // (1 + seed % 3) + late), *(again + rng.integers(1, 80, 40))]})
    rows["close"] = np.round(100 + np.cumsum(rng.normal(size=190)) * (seed % 4 > 0), 1)
    rows.loc[rng.random(190) < 0.02 * (seed % 2), "close"] = np.nan
    rows = rows.drop_duplicates(["bar_time", "fetched_at"]).sort_values(["bar_time", "fetched_at"])
    shown, final = shown_and_final(*(rows[c].to_numpy() for c in ("bar_time", "fetched_at", "close")))
    assert list(zip(shown.tolist(), final.tolist())) == list(by_hand(rows).values())


def test_overturned_signals_of_a_table(spark, sf001):
    rows = spark.read.parquet(os.path.join(sf001, "provider_bars.parquet")).where("interval != '15m'")
    rows = rows.select("symbol", "interval", "bar_time", "fetched_at", "close").toPandas()
    want = {(*key, time): signals for key, own in rows.groupby(["symbol", "interval"]) for time, signals in by_hand(own).items()}
    got = {(r.symbol, r.interval, r.bar_time): (r.shown_signal == "BUY", r.final_signal == "BUY")
           for r in quality.overturned_signals(spark, sf001).where("interval != '15m'").collect()}
    assert got == {key: signals for key, signals in want.items() if signals[0] != signals[1]} != {}


def test_final_signals_are_those_of_the_current_bars(spark, sf001):
    final = {(r.symbol, r.bar_time): r.final_signal for r in quality.overturned_signals(spark, sf001).where("interval = '1d'").collect()}
    current = {(r.symbol, r.bar_time): r.signal for r in daily.trade_signal(spark, sf001).collect()}
    assert final and all(current[bar] == signal for bar, signal in final.items())


def test_bars_in_order_overturn_nothing(spark, sf001, scratch_dir):
    rows = spark.read.parquet(os.path.join(sf001, "provider_bars.parquet")).dropDuplicates(["symbol", "interval", "bar_time"])
    rows.selectExpr("* except (fetched_at)", "cast(bar_time as timestamp) fetched_at").write.parquet(os.path.join(scratch_dir, "provider_bars.parquet"))
    assert quality.overturned_signals(spark, scratch_dir).count() == 0
