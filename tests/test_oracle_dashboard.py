"""Dashboard jobs against their reference SQL."""

from __future__ import annotations

import pytest

from barwise.plans import dashboard, dashboard_sql
from compare import assert_same, duck

CASES = [
    (dashboard.clamp_period, dashboard_sql.CLAMP_PERIOD_SQL, ["request_id"]),
    (dashboard.resolve_assets, dashboard_sql.RESOLVE_ASSETS_SQL, ["request_id"]),
    (dashboard.scan_bars, dashboard_sql.SCAN_BARS_SQL, ["request_id", "bar_time"]),
    (dashboard.require_bars, dashboard_sql.REQUIRE_BARS_SQL, ["request_id"]),
    (dashboard.dashboard_overview, dashboard_sql.DASHBOARD_OVERVIEW_SQL, ["request_id"]),
    (dashboard.dashboard_chart, dashboard_sql.DASHBOARD_CHART_SQL, ["request_id", "bar_time"]),
    (dashboard.dashboard_backtest, dashboard_sql.DASHBOARD_BACKTEST_SQL, ["request_id"]),
    (dashboard.cache_refreshes, dashboard_sql.CACHE_REFRESHES_SQL, ["symbol", "interval", "effective_period"]),
    (dashboard.popular_assets, dashboard_sql.POPULAR_ASSETS_SQL, ["day", "rank"]),
    (dashboard.period_sweep_backtest, dashboard_sql.PERIOD_SWEEP_BACKTEST_SQL, ["symbol", "interval", "period"]),
    (dashboard.market_scanner, dashboard_sql.MARKET_SCANNER_SQL, ["symbol"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql, key):
    assert_same(job(spark, sf001), duck(sf001, sql), key)


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, job, sql, key):
    assert_same(job(spark, odd), duck(odd, sql), key)


def test_request_flags_match_block_counts(spark, odd):
    """Per-request fetch flags (one fold per key) add up to the blocked
    per-key counts, for several block sizes."""
    from pyspark.sql import functions as F

    from barwise.operators.requests import valid_requests
    from barwise.operators.ttl_cache import count_fetches_blocked, mark_fetches
    from barwise.sources.tables import read_table

    valid = valid_requests(read_table(spark, odd, "dashboard_requests"), read_table(spark, odd, "assets"))
    key = ["symbol", "interval", "period"]
    reqs = valid.select(*key, "request_id", "requested_at")
    flags = mark_fetches(reqs, key, "requested_at", "request_id", 300)
    want = {tuple(r[:3]): r[3] for r in flags.groupBy(*key).agg(F.count(F.when(F.col("fetch"), 1))).collect()}
    for blocks in (1, 3, 64):
        got = {tuple(r[:3]): r.fetches for r in count_fetches_blocked(reqs, key, "requested_at", "request_id", 300, blocks).select(*key, "fetches").collect()}
        assert got == want


def test_scanned_bars_are_not_shuffled_after_the_lookup(spark, odd, capsys):
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        dashboard.scan_bars(spark, odd).explain()
    finally:
        spark.conf.set(limit, before)
    above = capsys.readouterr().out.split("SortMergeJoin")[0]
    assert "AdaptiveSparkPlan" in above and "Exchange" not in above and "Window" not in above


def test_repeated_requests_and_fetches_give_each_bar_once(spark, odd):
    from barwise.operators.requests import request_bars, valid_requests
    from barwise.sources.tables import read_table

    requests, assets, bars = (read_table(spark, odd, t) for t in ("dashboard_requests", "assets", "provider_bars"))
    valid, fetches = valid_requests(requests.union(requests), assets), bars.union(bars).union(bars.where("symbol is null"))
    columns = ["request_id", "symbol", "interval", "period", "bar_time", "open", "high", "low", "close", "volume"]
    got, want = (sorted(map(str, request_bars(valid, fetches, by_request=b).select(*columns).collect())) for b in (False, True))
    assert got == want and got
