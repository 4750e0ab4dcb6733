"""Similar histories against a comparison of all windows."""

from __future__ import annotations

import os
import sys
from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from barwise.plans import market_sql, patterns
from barwise.plans.indicator_sql import DAILY_BARS_SQL
from compare import duck

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CLEAN = f"""
WITH {market_sql._suspects(f"SELECT *, '1d' AS interval FROM ({DAILY_BARS_SQL})")}
SELECT symbol, bar_time, close FROM medians WHERE close > 0 AND NOT coalesce({market_sql._SUSPECT}, false) ORDER BY 1, 2
"""


@pytest.mark.parametrize("root_name", ["sf0001", "odd"])
def test_matches_all_windows(spark, request, monkeypatch, root_name):
    monkeypatch.setattr(patterns, "PATTERN_BLOCK", 4)
    monkeypatch.setattr(patterns, "HISTORY_BLOCK", 7)
    root = request.getfixturevalue(root_name)
    series = {s: (g["bar_time"].tolist(), g["close"].to_numpy()) for s, g in duck(root, CLEAN).groupby("symbol")}
    want = {}
    for symbol, (times, closes) in series.items():
        if len(closes) < 20 or closes[-20:].min() == closes[-20:].max():
            continue
        matches = []
        for other, (when, c) in series.items():
            found = [
                (-round(float(np.corrcoef(closes[-20:], c[i : i + 20])[0, 1]), 9), other, i)
                for i in range(len(c) - 24) if c[i : i + 20].min() < c[i : i + 20].max()
            ]
            if found:
                r, _, i = min(found)
                matches.append((r, other, when[i + 19], (c[i + 24] / c[i + 19] - 1) * 100))
        for rank, (r, other, end, change) in enumerate(sorted(matches)[:5], 1):
            want[symbol, rank] = (times[-1], other, end, -r, change)
    got = {(r.symbol, r.rank): r[2:] for r in patterns.similar_histories(spark, root).collect()}
    assert set(got) == set(want) and got
    for key, row in want.items():
        assert got[key][:3] == row[:3] and got[key][3:] == pytest.approx(row[3:], abs=2e-9, rel=1e-9)


def test_scale_of_prices_does_not_matter(spark, sf0001, scratch_dir):
    bars = spark.read.parquet(os.path.join(sf0001, "provider_bars.parquet"))
    one = bars.select(F.min("symbol")).first()[0]
    bars.withColumn("close", F.when(F.col("symbol") == one, F.col("close") * 2).otherwise(F.col("close"))).write.parquet(
        os.path.join(scratch_dir, "provider_bars.parquet")
    )
    first, again = (sorted(patterns.similar_histories(spark, root).drop("next_change_pct").collect()) for root in (sf0001, scratch_dir))
    assert first == again and first


def test_equal_matches_keep_their_order():
    """Runs that differ by less than the rounding are equal: the earliest counts, then the first symbol."""
    times = [datetime(2024, 1, 1) + timedelta(days=i) for i in range(65)]
    rising = [float(i) for i in range(1, 21)]
    nearly = [*rising[:-1], 20.00001]
    closes = {"B": [*nearly, *rising, *[7.0] * 25], "A": [*[3.0] * 20, *rising, *[9.0] * 25], "FLAT": [5.0] * 65, "SHORT": rising, "ENDLESS": [float("inf")] * 65}
    histories = pa.table({"symbol": [*closes], "times": [times[: len(c)] for c in closes.values()], "closes": [*closes.values()]})
    ends = pa.array([times[0]] * 2, pa.timestamp("us"))
    asked = pa.table({"symbol": ["UP", "FLAT"], "pattern_end": ends, "pattern": [rising, [5.0] * 20]})
    found = patterns.compare_blocks(asked, histories).to_pylist()
    assert [(r["symbol"], r["match_symbol"], r["match_end"], r["similarity"]) for r in found] == [("UP", "A", times[39], 1.0), ("UP", "B", times[19], 1.0)]
    assert not patterns.compare_blocks(asked, histories[:0]).num_rows and not patterns.compare_blocks(asked[:0], histories).num_rows


def test_histories_are_not_copied_for_a_thousand_patterns(spark, scratch_dir, monkeypatch):
    """Made-up closes of 1,000 symbols: each history is sent to one task."""
    days = F.explode(F.sequence(F.lit("2024-01-01").cast("timestamp_ntz"), F.lit("2024-01-30").cast("timestamp_ntz")))
    price = 100 + F.pmod(F.xxhash64("symbol", "bar_time"), F.lit(3))
    bars = spark.range(1000).select(F.col("id").cast("string").alias("symbol"), F.lit("1d").alias("interval"), days.alias("bar_time"))
    for c in ("open", "high", "low", "close", "adj_close"):
        bars = bars.withColumn(c, price.cast("double"))
    bars.withColumn("volume", F.lit(1).cast("long")).withColumn("fetched_at", F.lit("2024-02-01").cast("timestamp")).write.parquet(
        os.path.join(scratch_dir, "provider_bars.parquet")
    )
    monkeypatch.setattr(patterns, "compare_blocks", _histories_received)
    got = patterns.similar_histories(spark, scratch_dir)
    assert got.agg(F.sum("similarity")).first()[0] == 1000


def _histories_received(asked: pa.Table, histories: pa.Table) -> pa.Table:
    one = pa.array([datetime(2024, 1, 1)], pa.timestamp("us"))
    name = pa.array([str(histories["symbol"][0])])
    return pa.table({"symbol": name, "pattern_end": one, "match_symbol": name, "match_end": one, "similarity": [float(len(histories))], "next_change_pct": [0.0]})
