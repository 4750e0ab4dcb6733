"""Streams give the same rows however their input is cut into batches."""

from __future__ import annotations

import glob
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from barwise.operators.indicators import add_indicators
from barwise.session import new_output_path, scratch_root, wall_time
from barwise.streaming import daily_features, epochs, live_signals, tick_bars


def prints(spark):
    """Made-up trades, a minute apart; the first one is invalid."""
    start = datetime(2024, 3, 1, 12)
    rows = [(i, "AAA", start + timedelta(minutes=i), 10.0 + i if i else None, 1.0, "X", start + timedelta(minutes=i, seconds=5)) for i in range(90)]
    return spark.createDataFrame(rows, "print_id long, symbol string, ts timestamp, price double, size double, venue string, received_at timestamp")


@pytest.mark.parametrize("cut", [1, 2, 40])
def test_tick_bars_come_once(spark, cut):
    rows, found = prints(spark), []
    for parts in ([rows], [rows.where(f"print_id < {cut}"), rows.where(f"print_id >= {cut}")]):
        base = new_output_path(spark, "ticks")
        for epoch, part in enumerate(parts):
            tick_bars.process_batch(part, epoch, base)
        tick_bars.flush(spark, base)
        found.append(sorted(map(tuple, epochs.read_table(spark, base, tick_bars.BARS).drop("epoch").collect())))
    assert found[0] == found[1] and len(found[0]) == 6


def test_tick_bars_of_a_batch_do_not_read_its_prints_again(spark, monkeypatch):
    read, write = {}, epochs.write_epoch

    def watched(df, base, table, epoch):
        read[table, epoch] = [f for f in df.inputFiles() if f"/{tick_bars.COUNTED}/" in f]
        write(df, base, table, epoch)

    monkeypatch.setattr(epochs, "write_epoch", watched)
    rows, base = prints(spark), new_output_path(spark, "ticks")
    tick_bars.process_batch(rows.where("print_id < 40"), 0, base)
    tick_bars.process_batch(rows.where("print_id >= 40"), 1, base)
    assert not read[tick_bars.BARS, 0] and read[tick_bars.BARS, 1]


def test_prints_of_a_repeated_batch_count_once(spark):
    rows, base = prints(spark), new_output_path(spark, "ticks")
    late = rows.where("print_id = 1").withColumn("print_id", F.lit(-1).cast("long")).withColumn("received_at", F.lit(datetime(2024, 3, 1, 15)))
    first, second = rows.where("print_id < 40"), rows.where("print_id >= 30").union(late).union(late)
    for epoch, part in ((0, first), (0, first), (1, second), (1, second)):
        tick_bars.process_batch(part, epoch, base)
    tick_bars.flush(spark, base)
    counted = spark.read.parquet(f"{base}/{tick_bars.COUNTED}")
    assert counted.count() == counted.select("print_id").distinct().count() == 89
    assert epochs.read_table(spark, base, tick_bars.BARS).agg(F.sum("trades")).first()[0] == 89
    assert [r.late_prints for r in epochs.read_table(spark, base, tick_bars.SUMMARY).orderBy("epoch").collect()] == [0, 2, 0]


def provider_rows(spark, symbol="0700", interval="1d", n=90):
    start = datetime(2024, 1, 1)
    rows = [(symbol, interval, start + timedelta(days=i), *[float(i % 7 + 1)] * 4, 5, start + timedelta(days=i + 1)) for i in range(n)]
    schema = "symbol string, interval string, bar_time timestamp_ntz, open double, high double, low double, close double, volume long, fetched_at timestamp"
    return spark.createDataFrame(rows, schema)


def test_live_bars_come_once(spark):
    rows, base = provider_rows(spark), new_output_path(spark, "live")
    first = rows.where("bar_time < '2024-01-02'")
    for epoch, part in enumerate([first, rows.join(first, "bar_time", "left_anti").select(rows.columns)]):
        live_signals.process_batch(part, epoch, base, timedelta(days=2))
    live_signals.flush(spark, base)
    final = epochs.read_table(spark, base, live_signals.FINAL)
    assert final.count() == final.select("symbol", "bar_time").distinct().count() == 90


def test_daily_features_after_a_batch_without_daily_rows(spark):
    base = new_output_path(spark, "daily")
    daily_features.process_batch(provider_rows(spark, interval="1h"), 0, base)
    assert daily_features.feature_table(spark, base).count() == 0
    daily_features.process_batch(provider_rows(spark), 1, base)
    assert {r.symbol for r in daily_features.feature_table(spark, base).select("symbol").distinct().collect()} == {"0700"}


def test_daily_features_keep_few_files_for_many_symbols(spark):
    base = new_output_path(spark, "daily")
    symbols = spark.range(600).selectExpr("concat('S', id) symbol")
    daily_features.process_batch(symbols.join(provider_rows(spark, n=1).drop("symbol")), 0, base)
    assert 0 < len(glob.glob(f"{base}/*/*/*.parquet")) < 600


def test_daily_features_keep_other_symbols_of_a_touched_group(spark, monkeypatch):
    monkeypatch.setattr(daily_features, "BUCKETS", 1)
    base = new_output_path(spark, "daily")
    for epoch, symbol in enumerate(["AAA", "BBB"]):
        daily_features.process_batch(provider_rows(spark, symbol), epoch, base)
    counts = daily_features.feature_table(spark, base).groupBy("symbol").count().collect()
    assert {r.symbol: r["count"] for r in counts} == {"AAA": 57, "BBB": 57}


def test_long_flat_and_missing_stretches(spark):
    closes = [100.0 + i % 5 for i in range(100)] + [103.0] * 3000 + [None] * 3000
    start = datetime(2020, 1, 1)
    rows = spark.createDataFrame([("A", start + timedelta(hours=i), c) for i, c in enumerate(closes)], "symbol string, bar_time timestamp_ntz, close double")
    last = add_indicators(rows, ["symbol"], ["ema_12", "rsi_14"]).orderBy(F.desc("bar_time")).first()
    ema, up, down, before = None, 0.0, 0.0, None
    for close in closes[:3100]:
        ema = close if ema is None else ema + (close - ema) * 2 / 13
        change = 0.0 if before is None else close - before
        up, down, before = up + (max(change, 0) - up) / 14, down + (max(-change, 0) - down) / 14, close
    assert last.ema_12 == pytest.approx(ema)
    assert last.rsi_14 == pytest.approx(100 - 100 / (1 + up / down))


def test_wall_time_ignores_the_local_zone(spark, monkeypatch):
    import time

    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        got = spark.range(1).select(wall_time(datetime(2024, 1, 2)).cast("string")).first()[0]
    finally:
        monkeypatch.delenv("TZ")
        time.tzset()
    assert got == "2024-01-02 00:00:00"


def test_a_cluster_needs_a_shared_folder():
    class Settings:
        def get(self, key, default=None):
            return {"spark.master": "spark://host:7077"}.get(key, default)

    class Session:
        conf = Settings()

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_root(Session())
