"""Backtests of long-only rules over daily bars.

The crossover rule: per symbol in bar order, start flat with a balance of
10000; on a bar where EMA 12 and the strict 20-bar SMA both exist, buy one
unit at the close when EMA > SMA and flat, sell at the close when EMA < SMA
and long.  Ties and missing values change nothing; an open position at the
end adds nothing.  Because the position is simply the last strict
comparison seen, the rule is a forward fill, walked in the same ordered pass
that computes the EMA (no per-row loop, no extra shuffle).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise.operators.indicators import IndicatorParams
from barwise.operators import windows as win
from barwise.operators.smoothing import Crossover, Smoother, exponential_fold
from barwise.plans.daily import _daily
from barwise.session import ensure_utc
from barwise.sources import provider
from barwise.sources.tables import read_table
from barwise.operators.indicators import add_indicators

BAR = ["symbol", "bar_time"]
INITIAL_BALANCE = 10000.0


def crossover_bars(bars: DataFrame, series_key: Sequence[str], time_col: str = "bar_time") -> DataFrame:
    """Bars with sma_20 (strict), ema_12 and the rule's per-bar columns:
    position, step, entry_price, entry_time, pnl, plus is_last."""
    df = add_indicators(bars, series_key, ["is_last", "sma_strict", "ema_12", "backtest"], time_col=time_col)
    return df.withColumnRenamed("sma_strict", "sma_20")


def balances(per_bar: DataFrame, key: Sequence[str], initial: float = INITIAL_BALANCE) -> DataFrame:
    """Initial balance plus realised profit, and the number of completed
    trades, per key (keys without trades keep the initial balance)."""
    return per_bar.groupBy(*key).agg(
        (F.lit(initial) + F.coalesce(F.sum("pnl"), F.lit(0.0))).alias("final_balance"),
        F.count("pnl").alias("trades"),
    )


def _daily_rule(spark: SparkSession, root: str) -> DataFrame:
    return crossover_bars(_daily(spark, root).select("symbol", "bar_time", "close"), ["symbol"])


def position(spark: SparkSession, root: str) -> DataFrame:
    return _daily_rule(spark, root).select(*BAR, "position")


def entry_price(spark: SparkSession, root: str) -> DataFrame:
    return _daily_rule(spark, root).select(*BAR, "entry_price")


def trade_pnl(spark: SparkSession, root: str) -> DataFrame:
    return _daily_rule(spark, root).where(F.col("step") == -1).select(*BAR, "pnl")


def final_balance(spark: SparkSession, root: str, initial: float = INITIAL_BALANCE) -> DataFrame:
    return balances(_daily_rule(spark, root), ["symbol"], initial).select("symbol", "final_balance")


def crossover_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Final balance and completed trades of the crossover rule per symbol."""
    return balances(_daily_rule(spark, root), ["symbol"])


def trades(per_bar: DataFrame, key: Sequence[str]) -> DataFrame:
    """Every trade of each series: closed ones end on an exit bar; the open one
    (if any) shows on the series' last bar with no exit."""
    closed = (F.col("step") == -1)
    still_open = F.col("is_last") & (F.col("position") == 1)
    return per_bar.where(closed | still_open).select(
        *key,
        "entry_time",
        "entry_price",
        F.when(closed, F.col("bar_time")).alias("exit_time"),
        F.when(closed, F.col("close")).alias("exit_price"),
        F.when(closed, F.col("pnl")).alias("pnl"),
    )


def trade_list(spark: SparkSession, root: str) -> DataFrame:
    """Every trade of the crossover rule on daily bars."""
    return trades(_daily_rule(spark, root), ["symbol"])


def trade_list_intraday(spark: SparkSession, root: str) -> DataFrame:
    """Every trade of the crossover rule on hourly and on 15-minute bars, to
    compare bar sizes.  Open trades carry over nights and weekends."""
    ensure_utc(spark)
    key = ["symbol", "interval"]
    bars = provider.interval_series(spark, root, intervals=["1h", "15m"])
    return trades(crossover_bars(bars.select(*key, "bar_time", "close"), key), key)


def backtest_leaderboard(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top ``k`` symbols per market by final balance (ties by symbol)."""
    result = crossover_backtest(spark, root)
    catalog = read_table(spark, root, "assets").select("symbol", "market")
    joined = result.join(catalog, "symbol")
    w = Window.partitionBy("market").orderBy(F.col("final_balance").desc(), F.col("symbol").asc())
    return win.top_rows(joined, w, k, "rank").select(
        "market", F.col("rank").cast("int"), "symbol", "final_balance", "trades"
    )


def rsi_backtest(
    spark: SparkSession, root: str, low: float = 30.0, high: float = 70.0, initial: float = INITIAL_BALANCE
) -> DataFrame:
    """RSI level rule on daily bars: buy one unit at the close when RSI 14
    drops below ``low`` while flat, sell when it rises above ``high`` while
    long; final balance, completed trades and whether a position is still
    open, per symbol."""
    ensure_utc(spark)
    bars = _daily(spark, root)
    p = IndicatorParams()
    w = win.series_window(["symbol"])
    gain, loss = win.gain_loss("close", w)
    staged = bars.select(
        "*",
        win.position(w).alias("n"),
        F.lead("bar_time", 1).over(w).isNull().alias("is_last"),
        gain.alias("_gain"),
        loss.alias("_loss"),
    )
    walked = exponential_fold(
        staged,
        ["symbol"],
        "bar_time",
        [Smoother("_up", "_gain", 1.0 / p.rsi_window), Smoother("_down", "_loss", 1.0 / p.rsi_window)],
        rsi=("_up", "_down", "n", p.rsi_window),
        crossover=Crossover("_rsi", low=low, high=high),
    )
    return walked.groupBy("symbol").agg(
        (F.lit(initial) + F.coalesce(F.sum("pnl"), F.lit(0.0))).alias("final_balance"),
        F.count("pnl").alias("trades"),
        F.max(F.when(F.col("is_last"), F.col("position"))).cast("int").alias("open_position"),
    )
