"""Daily-bar jobs against their reference SQL, on the sf0.01 tables and on
the small table copy with nulls, repeats and repeated keys."""

from __future__ import annotations

import pytest

from barwise.plans import backtest, backtest_sql, daily, daily_sql, indicator_sql
from compare import assert_same, duck

BAR = ["symbol", "bar_time"]

CASES = [
    (daily.daily_bars, daily_sql.DAILY_BARS_TABLE_SQL, BAR),
    (daily.sma_strict, indicator_sql.SMA_STRICT_SQL, BAR),
    (daily.sma_20, indicator_sql.SMA_20_SQL, BAR),
    (daily.sma_50, indicator_sql.SMA_50_SQL, BAR),
    (daily.ema_12, indicator_sql.EMA_12_SQL, BAR),
    (daily.ema_26, indicator_sql.EMA_26_SQL, BAR),
    (daily.macd, indicator_sql.MACD_SQL, BAR),
    (daily.macd_signal, indicator_sql.MACD_SIGNAL_SQL, BAR),
    (daily.macd_hist, indicator_sql.MACD_HIST_SQL, BAR),
    (daily.rsi_14, indicator_sql.RSI_14_SQL, BAR),
    (daily.bb_m, indicator_sql.BB_M_SQL, BAR),
    (daily.bb_h, indicator_sql.BB_H_SQL, BAR),
    (daily.bb_l, indicator_sql.BB_L_SQL, BAR),
    (daily.prev_close, indicator_sql.PREV_CLOSE_SQL, BAR),
    (daily.price_change, indicator_sql.PRICE_CHANGE_SQL, BAR),
    (daily.price_change_pct, indicator_sql.PRICE_CHANGE_PCT_SQL, BAR),
    (daily.bar_index, indicator_sql.BAR_INDEX_SQL, BAR),
    (daily.latest_bar, indicator_sql.LATEST_BAR_SQL, ["symbol"]),
    (daily.last_bars, daily_sql.LAST_BARS_SQL, BAR),
    (daily.sort_bars, daily_sql.SORT_BARS_SQL, ["seq"]),
    (daily.drop_incomplete, daily_sql.DROP_INCOMPLETE_SQL, BAR),
    (daily.chart_series, indicator_sql.CHART_SERIES_SQL, BAR),
    (daily.trend_label, indicator_sql.TREND_LABEL_SQL, BAR),
    (daily.momentum_label, indicator_sql.MOMENTUM_LABEL_SQL, BAR),
    (daily.rsi_zone, indicator_sql.RSI_ZONE_SQL, BAR),
    (daily.trade_signal, indicator_sql.TRADE_SIGNAL_SQL, BAR),
    (daily.signal_changes, indicator_sql.SIGNAL_CHANGES_SQL, BAR),
    (daily.format_volume, daily_sql.FORMAT_VOLUME_SQL, BAR),
    (daily.format_money, daily_sql.FORMAT_MONEY_SQL, BAR),
    (daily.format_percent, daily_sql.FORMAT_PERCENT_SQL, BAR),
    (daily.overview, indicator_sql.OVERVIEW_SQL, ["symbol"]),
    (daily.select_symbols, daily_sql.SELECT_CRYPTO_SYMBOLS_SQL, BAR),
    (daily.trailing_period, daily_sql.TRAILING_90D_SQL, BAR),
    (backtest.position, backtest_sql.POSITION_SQL, BAR),
    (backtest.entry_price, backtest_sql.ENTRY_PRICE_SQL, BAR),
    (backtest.trade_pnl, backtest_sql.TRADE_PNL_SQL, BAR),
    (backtest.final_balance, backtest_sql.FINAL_BALANCE_SQL, ["symbol"]),
    (backtest.crossover_backtest, backtest_sql.CROSSOVER_BACKTEST_SQL, ["symbol"]),
    (backtest.trade_list, backtest_sql.TRADE_LIST_SQL, ["symbol", "entry_time"]),
    (backtest.trade_list_intraday, backtest_sql.TRADE_LIST_INTRADAY_SQL, ["symbol", "interval", "entry_time"]),
    (backtest.backtest_leaderboard, backtest_sql.BACKTEST_LEADERBOARD_SQL, ["market", "rank"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql, key):
    assert_same(job(spark, sf001), duck(sf001, sql), key)


@pytest.mark.parametrize("job,sql,key", CASES[:20], ids=[c[0].__name__ for c in CASES[:20]])
def test_matches_reference_sql_on_odd_rows(spark, odd, job, sql, key):
    assert_same(job(spark, odd), duck(odd, sql), key)


def test_sort_sequence_across_many_partitions(spark, sf001):
    """The global sequence follows the total order when the sorted rows are
    spread over many range partitions."""
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        got = daily.sort_bars(spark, sf001)
        assert got.rdd.getNumPartitions() > 1
        assert_same(got, duck(sf001, daily_sql.SORT_BARS_SQL), ["seq"])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
