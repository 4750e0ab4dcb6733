"""Streaming jobs: the final result equals the batch definition however the
input is split into micro-batches, and across a stop and restart from the
checkpoint."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from barwise.plans import features_sql
from barwise.streaming import daily_features, live_signals, streaming_sql, tick_bars, upsert
from compare import assert_same, duck


def _split(root: str, table: str, order: str, parts: int) -> tuple[str, list[str]]:
    """Copy ``table`` into ``parts`` files in ``order`` order (arrival
    order); returns the folder and the file paths, not yet in the folder."""
    data = pq.read_table(os.path.join(root, f"{table}.parquet")).sort_by(order)
    staging = tempfile.mkdtemp(prefix="barwise-split-")
    step = -(-data.num_rows // parts)
    files = []
    for i in range(parts):
        path = os.path.join(staging, f"part-{i:03d}.parquet")
        pq.write_table(data.slice(i * step, step), path)
        files.append(path)
    return staging, files


def _landing(files: list[str], upto: int, folder: str) -> None:
    for f in files[:upto]:
        target = os.path.join(folder, os.path.basename(f))
        if not os.path.exists(target):
            os.link(f, target)


def _run_in_two_parts(files, start_fn, first: int):
    """Feed the first ``first`` files, stop, then the rest with the same
    checkpoint."""
    folder = tempfile.mkdtemp(prefix="barwise-landing-")
    _landing(files, first, folder)
    start_fn(folder).awaitTermination()
    _landing(files, len(files), folder)
    start_fn(folder).awaitTermination()
    return folder


@pytest.mark.parametrize("root_name", ["sf0001", "odd"])
def test_live_signals_equal_batch_across_restart(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    _, files = _split(root, "provider_bars", "fetched_at", 6)
    base = tempfile.mkdtemp(prefix="barwise-live-")
    from datetime import timedelta

    def start(folder):
        rows = live_signals.provider_stream(spark, folder, "1h", max_files=1)
        return live_signals.start_stage1(rows, base, timedelta(hours=6))

    _run_in_two_parts(files, start, 3)
    live_signals.flush(spark, base)
    live_signals.start_stage2(spark, base).awaitTermination()
    got = spark.read.parquet(f"{base}/signals")
    exp = duck(root, streaming_sql.LIVE_SIGNALS_SQL)
    assert_same(got.select(*exp.columns), exp, ["symbol", "bar_time"])
    late = duck(
        root,
        """SELECT count(*) AS n FROM (
             SELECT bar_time, max(bar_time) OVER (ORDER BY epoch_us(fetched_at)
                    RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
             FROM provider_bars WHERE interval = '1h')
           WHERE m IS NOT NULL AND bar_time <= m - INTERVAL 6 HOUR""",
    )["n"][0]
    counted = live_signals.late_rows(spark, base).agg({"late_rows": "sum"}).first()[0]
    assert counted == late


@pytest.mark.parametrize("root_name", ["sf0001", "odd"])
def test_tick_bars_equal_batch_across_restart(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    _, files = _split(root, "trade_prints", "received_at", 5)
    base = tempfile.mkdtemp(prefix="barwise-ticks-")

    def start(folder):
        return tick_bars.start_stage1(tick_bars.prints_stream(spark, folder, max_files=1), base)

    _run_in_two_parts(files, start, 2)
    tick_bars.flush(spark, base)
    quarantined = tick_bars.quarantined_prints(spark, base).count()
    bad = duck(
        root,
        """SELECT count(*) AS n FROM trade_prints WHERE ts IS NULL OR price IS NULL
           OR isnan(price) OR price::VARCHAR IN ('nan', '-nan') OR price <= 0 OR size IS NULL OR size <= 0""",
    )["n"][0]
    assert quarantined == bad
    got = spark.read.option("basePath", f"{base}/bars").parquet(f"{base}/bars").drop("epoch")
    exp = duck(root, streaming_sql.TICK_BAR_STREAM_SQL)
    assert_same(got.select(*exp.columns), exp, ["symbol", "bar_time"])
    tick_bars.start_stage2(spark, base).awaitTermination()
    sig = spark.read.parquet(f"{base}/signals")
    exp2 = duck(root, streaming_sql.TICK_SIGNALS_STREAM_SQL)
    assert_same(sig.select(*exp2.columns), exp2, ["symbol", "bar_time"])


@pytest.mark.parametrize("root_name", ["sf0001", "odd"])
def test_bar_upsert_equal_batch_across_restart(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    _, files = _split(root, "provider_bars", "fetched_at", 4)
    base = tempfile.mkdtemp(prefix="barwise-upsert-")

    def start(folder):
        return upsert.start(upsert.provider_stream(spark, folder, max_files=1), base)

    folder = tempfile.mkdtemp(prefix="barwise-landing-")
    _landing(files, 2, folder)
    start(folder).awaitTermination()
    _landing(files, len(files), folder)
    start(folder).awaitTermination()
    got = upsert.current_table(spark, base)
    exp = duck(root, streaming_sql.BAR_UPSERT_SQL)
    assert_same(got.select(*exp.columns), exp, ["symbol", "interval", "bar_time"])


def test_bar_upsert_rerun_of_a_batch_changes_nothing(spark, sf0001):
    _, files = _split(sf0001, "provider_bars", "fetched_at", 2)
    base = tempfile.mkdtemp(prefix="barwise-upsert-")
    folder = tempfile.mkdtemp(prefix="barwise-landing-")
    _landing(files, 2, folder)
    upsert.start(upsert.provider_stream(spark, folder, max_files=1), base).awaitTermination()
    before = sorted(map(tuple, upsert.current_table(spark, base).collect()))
    # Run the last batch again, as after a failure before its commit.
    upsert.merge_batch(spark.read.parquet(files[-1]), 1, base)
    after = sorted(map(tuple, upsert.current_table(spark, base).collect()))
    assert before == after


@pytest.mark.parametrize("root_name", ["sf0001", "odd"])
def test_daily_features_equal_rebuild_across_restart(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    _, files = _split(root, "provider_bars", "fetched_at", 4)
    base = tempfile.mkdtemp(prefix="barwise-feats-")

    def start(folder):
        return daily_features.start(upsert.provider_stream(spark, folder, max_files=1), base)

    _run_in_two_parts(files, start, 2)
    got = daily_features.feature_table(spark, base)
    exp = duck(root, features_sql.DAILY_FEATURE_TABLE_SQL)
    assert_same(got.select(*exp.columns), exp, ["symbol", "bar_time"])


def test_daily_features_clear_a_symbol_left_without_complete_rows(spark, sf0001):
    """A revision that leaves a symbol with fewer than 34 usable bars must
    remove its earlier feature rows (made-up revision for the test)."""
    import pyarrow as pa

    data = pq.read_table(os.path.join(sf0001, "provider_bars.parquet"))
    daily = data.filter(pa.compute.equal(data["interval"], "1d"))
    symbol = daily["symbol"][0].as_py()
    first = daily.filter(pa.compute.equal(daily["symbol"], symbol))
    staging = tempfile.mkdtemp(prefix="barwise-split-")
    pq.write_table(first, os.path.join(staging, "part-000.parquet"))
    # Every bar fetched again later with a missing close.
    later = first.set_column(
        first.schema.get_field_index("close"), "close", pa.array([None] * first.num_rows, pa.float64())
    )
    later = later.set_column(
        later.schema.get_field_index("fetched_at"),
        "fetched_at",
        pa.compute.add(later["fetched_at"], pa.scalar(10**12, pa.duration("us"))),
    )
    pq.write_table(later, os.path.join(staging, "part-001.parquet"))
    files = [os.path.join(staging, f) for f in ("part-000.parquet", "part-001.parquet")]
    base = tempfile.mkdtemp(prefix="barwise-feats-")

    def start(folder):
        return daily_features.start(upsert.provider_stream(spark, folder, max_files=1), base)

    folder = tempfile.mkdtemp(prefix="barwise-landing-")
    _landing(files, 1, folder)
    start(folder).awaitTermination()
    assert daily_features.feature_table(spark, base).where(f"symbol = '{symbol}'").count() > 0
    _landing(files, 2, folder)
    start(folder).awaitTermination()
    assert daily_features.feature_table(spark, base).where(f"symbol = '{symbol}'").count() == 0
