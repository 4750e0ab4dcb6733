"""The direction forecast: parts, outcomes, error, and no look ahead."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from barwise.plans import daily, features, forecast


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
def test_rows_and_error(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    rows = forecast.direction_forecast(spark, root)
    bars = {}
    for r in sorted(daily.daily_bars(spark, root).select("symbol", "bar_time", "close").collect(), key=lambda r: r[:2]):
        bars.setdefault(r.symbol, []).append((r.bar_time, r.close))
    cutoff = max(b[-1][0] for b in bars.values()) - dt.timedelta(days=90)
    following = {(s, b[0]): (b[1], n) for s, series in bars.items() for b, n in zip(series, [*series[1:], (None, None)])}
    want = set()
    for s, t in features.daily_feature_table(spark, root).select("symbol", "bar_time").collect():
        close, (time, after) = following[s, t]
        want.add((s, t, "train" if time and time < cutoff else "test", None if after is None else int(after > close)))
    got = rows.collect()
    assert len(got) == len(want) and {r[:4] for r in got} == want
    assert all(0 <= r.up_probability <= 1 for r in got)
    error = {r.part: r for r in forecast.errors(rows).collect()}
    assert error["train"].error < error["train"].error_of_share and error["test"].error <= 0.26


def test_later_closes_change_no_train_row(spark, sf0001, scratch_dir):
    bars = spark.read.parquet(os.path.join(sf0001, "provider_bars.parquet"))
    last = bars.where("interval = '1d'").agg(F.max("bar_time")).first()[0]
    late = F.col("bar_time") >= F.lit((last - dt.timedelta(days=90)).isoformat(sep=" ")).cast("timestamp_ntz")
    changed = bars.withColumn("close", F.when(late, F.col("close") * 3 + 1).otherwise(F.col("close")))
    changed.write.parquet(os.path.join(scratch_dir, "provider_bars.parquet"))
    train = [
        {r[:4]: r.up_probability for r in forecast.direction_forecast(spark, root).where("part = 'train'").collect()}
        for root in (sf0001, scratch_dir)
    ]
    assert train[0] and train[1] == pytest.approx(train[0], abs=1e-9)


def test_one_outcome_only(spark):
    rows = spark.createDataFrame([("a", 1, "train", 1, 0.1), ("a", 2, "test", None, 0.2)], "symbol string, bar_time int, part string, up int, x double")
    assert [r.up_probability for r in forecast.with_probability(rows, ["x"]).collect()] == [1.0, 1.0]
    assert [r.up_probability for r in forecast.with_probability(rows.where("up is null"), ["x"]).collect()] == [0.5]
