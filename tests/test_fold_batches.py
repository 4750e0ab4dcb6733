"""The ordered fold carries its state across Arrow batches: results must not
depend on the batch size, including batches that split a series, a run of
missing closes, or a crossover trade."""

from __future__ import annotations

import pytest

from barwise.plans import backtest, backtest_sql, daily, features, features_sql, indicator_sql
from compare import assert_same, duck


@pytest.fixture()
def tiny_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.mark.parametrize("root_name", ["sf0001", "odd"])
def test_features_with_tiny_batches(spark, tiny_batches, request, root_name):
    root = request.getfixturevalue(root_name)
    assert_same(
        features.daily_feature_table(spark, root), duck(root, features_sql.DAILY_FEATURE_TABLE_SQL), ["symbol", "bar_time"]
    )


@pytest.mark.parametrize("root_name", ["sf0001", "odd"])
def test_backtest_with_tiny_batches(spark, tiny_batches, request, root_name):
    root = request.getfixturevalue(root_name)
    assert_same(backtest.trade_list(spark, root), duck(root, backtest_sql.TRADE_LIST_SQL), ["symbol", "entry_time"])
    assert_same(backtest.entry_price(spark, root), duck(root, backtest_sql.ENTRY_PRICE_SQL), ["symbol", "bar_time"])


def test_signal_changes_with_tiny_batches(spark, tiny_batches, odd):
    assert_same(daily.signal_changes(spark, odd), duck(odd, indicator_sql.SIGNAL_CHANGES_SQL), ["symbol", "bar_time"])


def test_cache_replay_with_tiny_batches(spark, tiny_batches, odd):
    from barwise.plans import dashboard, dashboard_sql

    assert_same(
        dashboard.cache_refreshes(spark, odd),
        duck(odd, dashboard_sql.CACHE_REFRESHES_SQL),
        ["symbol", "interval", "effective_period"],
    )
