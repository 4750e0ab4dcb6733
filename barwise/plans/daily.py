"""Jobs over the current daily bar table.

Each job takes ``(spark, root)``, where ``root`` is the folder holding the
tables, and returns a lazy DataFrame.  "Daily bars" are provider rows with
interval '1d', the latest fetch per (symbol, bar_time), NaN closes as NULL;
``n`` is a bar's 1-based position in its symbol's time order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise.functions import formatting, labels, prices
from barwise.operators import windows as win
from barwise.operators.indicators import add_indicators
from barwise.session import ensure_utc, wall_time
from barwise.sources import provider
from barwise.sources.tables import read_table

KEY = ["symbol"]
BAR = ["symbol", "bar_time"]


def _daily(spark: SparkSession, root: str, extra: Sequence[str] = ()) -> DataFrame:
    ensure_utc(spark)
    return provider.daily_series(spark, root, extra=extra)


def _with(spark: SparkSession, root: str, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Daily bars with indicator ``columns``; of the bar columns only
    symbol, bar_time, close and ``keep`` are carried."""
    return add_indicators(_daily(spark, root), KEY, columns, keep=list(keep))


def daily_bars(spark: SparkSession, root: str) -> DataFrame:
    """Current daily bar table, one row per (symbol, bar_time)."""
    ensure_utc(spark)
    return provider.daily_bars(spark, root)


def sma_strict(spark: SparkSession, root: str) -> DataFrame:
    df = _with(spark, root, ["sma_strict"])
    return df.select(*BAR, "close", F.col("sma_strict").alias("sma_20"))


def sma_20(spark: SparkSession, root: str) -> DataFrame:
    return _with(spark, root, ["sma_20"]).select(*BAR, "close", "sma_20")


def sma_50(spark: SparkSession, root: str) -> DataFrame:
    return _with(spark, root, ["sma_50"]).select(*BAR, "close", "sma_50")


def ema_12(spark: SparkSession, root: str) -> DataFrame:
    return _with(spark, root, ["ema_12"]).select(*BAR, "close", "ema_12")


def ema_26(spark: SparkSession, root: str) -> DataFrame:
    return _with(spark, root, ["ema_26"]).select(*BAR, "close", "ema_26")


def macd(spark: SparkSession, root: str) -> DataFrame:
    return _with(spark, root, ["macd"]).select(*BAR, "macd")


def macd_signal(spark: SparkSession, root: str) -> DataFrame:
    return _with(spark, root, ["macd", "macd_signal"]).select(*BAR, "macd", "macd_signal")


def macd_hist(spark: SparkSession, root: str) -> DataFrame:
    return _with(spark, root, ["macd_hist"]).select(*BAR, "macd_hist")


def rsi_14(spark: SparkSession, root: str) -> DataFrame:
    return _with(spark, root, ["rsi_14"]).select(*BAR, "close", "rsi_14")


def bb_m(spark: SparkSession, root: str) -> DataFrame:
    return _with(spark, root, ["bb_m"]).select(*BAR, "bb_m")


def bb_h(spark: SparkSession, root: str) -> DataFrame:
    return _with(spark, root, ["bb_h"]).select(*BAR, "bb_h")


def bb_l(spark: SparkSession, root: str) -> DataFrame:
    return _with(spark, root, ["bb_l"]).select(*BAR, "bb_l")


def prev_close(spark: SparkSession, root: str) -> DataFrame:
    return _with(spark, root, ["prev_close"]).select(*BAR, "close", "prev_close")


def price_change(spark: SparkSession, root: str) -> DataFrame:
    df = _with(spark, root, ["prev_close"])
    return df.select(*BAR, prices.price_change().alias("change"))


def price_change_pct(spark: SparkSession, root: str) -> DataFrame:
    df = _with(spark, root, ["prev_close"])
    return df.select(*BAR, prices.price_change_pct().alias("change_pct"))


def bar_index(spark: SparkSession, root: str) -> DataFrame:
    """0-based position of every bar in its symbol's history."""
    df = _with(spark, root, ["n"])
    return df.select(*BAR, (F.col("n") - 1).cast("long").alias("idx"))


def last_bars(spark: SparkSession, root: str, k: int = 2) -> DataFrame:
    """The ``k`` latest bars per symbol; pos 1 is the last."""
    df = _daily(spark, root)
    w = Window.partitionBy("symbol").orderBy(F.col("bar_time").desc())
    return win.top_rows(df, w, k, "pos").select(*BAR, F.col("pos").cast("int"), "close")


def sort_bars(spark: SparkSession, root: str) -> DataFrame:
    """Daily bars in (symbol, bar_time) order with their 1-based sequence
    number over the whole output.

    seq = (bars of all symbols that sort before this one) + (position in
    its own history).  Both parts are deterministic: the per-symbol
    positions come from the series window (or the block split for hot
    series) and the offsets from a running sum over the small table of
    per-symbol counts, so a recomputed task gives the same numbers."""
    df = _with(spark, root, ["n"])
    counts = df.groupBy("symbol").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("symbol").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("symbol", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    seq = (F.col("_offset") + F.col("n")).cast("long")
    return df.join(offsets, "symbol").select(seq.alias("seq"), *BAR, "close").orderBy("seq")


def drop_incomplete(spark: SparkSession, root: str) -> DataFrame:
    """Bars with no NULL in any column, with their 0-based position among
    the kept bars of their symbol."""
    df = _daily(spark, root, extra=["adj_close"]).na.drop("any")
    w = win.series_window(KEY)
    return df.select(
        *BAR, "open", "high", "low", "close", "adj_close", "volume",
        (F.row_number().over(w) - 1).cast("long").alias("idx"),
    )


def chart_series(spark: SparkSession, root: str) -> DataFrame:
    """OHLC with the strict 20-bar mean and the 12-bar EMA on every bar."""
    df = _with(spark, root, ["sma_strict", "ema_12"], keep=["open", "high", "low"])
    return df.select(*BAR, "open", "high", "low", "close", F.col("sma_strict").alias("sma_20"), "ema_12")


def _signals(spark: SparkSession, root: str) -> DataFrame:
    df = _with(spark, root, ["sma_strict", "ema_12"])
    return df.withColumnRenamed("sma_strict", "sma_20")


def trend_label(spark: SparkSession, root: str) -> DataFrame:
    df = _signals(spark, root)
    return df.select(*BAR, "ema_12", "sma_20", labels.trend_label().alias("trend"))


def momentum_label(spark: SparkSession, root: str) -> DataFrame:
    df = _signals(spark, root).withColumn("trend", labels.trend_label())
    return df.select(*BAR, "trend", labels.momentum_label().alias("momentum"))


def rsi_zone(spark: SparkSession, root: str) -> DataFrame:
    df = _with(spark, root, ["rsi_14"])
    return df.select(*BAR, "rsi_14", labels.rsi_zone().alias("rsi_zone"))


def trade_signal(spark: SparkSession, root: str) -> DataFrame:
    df = _signals(spark, root)
    return df.select(*BAR, "ema_12", "sma_20", labels.trade_signal().alias("signal"))


def signal_changes(spark: SparkSession, root: str) -> DataFrame:
    """Bars whose BUY/SELL signal differs from the previous bar's.

    The previous signal comes from the previous bar's EMA (carried by the
    ordered fold) and strict SMA (a lag in the same window), so no window
    runs after the fold."""
    df = _with(spark, root, ["n", "sma_strict", "prev_sma_strict", "ema_12", "prev_ema_12"])
    sig = labels.trade_signal("ema_12", "sma_strict")
    prev = labels.trade_signal("prev_ema_12", "prev_sma_strict")
    return df.where((F.col("n") > 1) & (sig != prev)).select(
        *BAR, sig.alias("signal"), prev.alias("prev_signal"), "ema_12", F.col("sma_strict").alias("sma_20")
    )


def format_volume(spark: SparkSession, root: str) -> DataFrame:
    df = _daily(spark, root)
    return df.select(*BAR, "volume", formatting.format_volume("volume").alias("volume_text"))


def format_money(spark: SparkSession, root: str, prefix: str = "$") -> DataFrame:
    df = _daily(spark, root)
    return df.select(*BAR, "close", formatting.format_money("close", prefix).alias("close_text"))


def format_percent(spark: SparkSession, root: str) -> DataFrame:
    df = _with(spark, root, ["prev_close"]).withColumn("change_pct", prices.price_change_pct())
    return df.select(*BAR, "change_pct", formatting.format_percent("change_pct").alias("change_pct_text"))


def latest_bar(spark: SparkSession, root: str) -> DataFrame:
    """Values of each symbol's last bar, NULLs included."""
    df = _with(spark, root, ["is_last", "sma_strict", "ema_12", "rsi_14"], keep=["volume"])
    return df.where("is_last").select(
        "symbol", "bar_time", "close", "volume", "ema_12", F.col("sma_strict").alias("sma_20"), "rsi_14"
    )


def overview_frame(bars: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """Overview columns from the last bar of each ``key``: ``bars`` carries
    is_last, close, volume, prev_close, sma_20 (strict), ema_12 and rsi_14."""
    trend = labels.trend_label()
    return bars.where("is_last").select(
        *key,
        "bar_time",
        "close",
        "prev_close",
        prices.price_change().alias("change"),
        prices.price_change_pct().alias("change_pct"),
        "volume",
        "sma_20",
        "ema_12",
        "rsi_14",
        trend.alias("trend"),
        labels.momentum_label(trend).alias("momentum"),
        labels.rsi_zone().alias("rsi_zone"),
        labels.trade_signal().alias("signal"),
    )


def overview(spark: SparkSession, root: str) -> DataFrame:
    """Latest overview of every symbol: price, change, volume, trend,
    momentum, RSI zone, signal and their display texts."""
    df = _with(spark, root, ["is_last", "prev_close", "sma_strict", "ema_12", "rsi_14"], keep=["volume"]).withColumnRenamed(
        "sma_strict", "sma_20"
    )
    ov = overview_frame(df)
    return ov.select(
        "*",
        formatting.format_money("close").alias("price_text"),
        formatting.format_percent("change_pct").alias("change_pct_text"),
        formatting.format_volume("volume").alias("volume_text"),
    )


def select_symbols(spark: SparkSession, root: str, symbols: Sequence[str] | None = None) -> DataFrame:
    """Daily bars of the listed symbols (exact match); by default every
    catalog symbol of asset class 'crypto'."""
    ensure_utc(spark)
    bars = provider.daily_bars(spark, root).select(*BAR, "open", "high", "low", "close", "volume")
    if symbols is not None:
        return bars.where(F.col("symbol").isin(sorted(set(symbols))))
    crypto = read_table(spark, root, "assets").where(F.col("asset_class") == "crypto").select("symbol")
    return bars.join(crypto.distinct(), "symbol", "left_semi")


def trailing_period(spark: SparkSession, root: str, period: str = "90d", as_of=None) -> DataFrame:
    """Daily bars inside (as_of - period, as_of]; as_of defaults to the
    latest daily bar_time.  The cut happens before any indicator."""
    from barwise.functions.periods import period_start

    ensure_utc(spark)
    bars = provider.daily_bars(spark, root).select(*BAR, "open", "high", "low", "close", "volume")
    if as_of is None:
        # Scalar subquery: evaluated once, no join.
        as_of_col = bars.select(F.max("bar_time")).scalar()
    else:
        as_of_col = wall_time(as_of)
    start = period_start(as_of_col, F.lit(period))
    return bars.where((F.col("bar_time") > start) & (F.col("bar_time") <= as_of_col)).select(
        *BAR, "open", "high", "low", "close", "volume"
    )


def ai_summary(spark: SparkSession, root: str) -> DataFrame:
    """Plain-language summary of each symbol's latest indicators, generated
    from a fixed template (no model involved): price and change, trend with
    the two averages, RSI with its zone, and the signal."""
    ov = overview(spark, root)
    money = formatting.format_money
    trend_words = F.when(
        F.col("trend") == labels.BULLISH, F.lit("above")
    ).otherwise(F.when(F.col("sma_20").isNull() | F.col("ema_12").isNull(), F.lit("not comparable to")).otherwise(F.lit("at or below")))
    rsi_text = F.when(
        F.col("rsi_14").isNull(), F.lit("RSI 14 is not available yet")
    ).otherwise(F.concat(F.lit("RSI 14 is "), F.call_function("format_number", F.col("rsi_14"), F.lit("0.0")), F.lit(" ("), F.col("rsi_zone"), F.lit(")")))
    change = F.coalesce(F.concat(F.lit(" ("), F.col("change_pct_text"), F.lit(" on the previous bar)")), F.lit(""))
    sma_text = F.coalesce(money("sma_20"), F.lit("n/a"))
    summary = F.concat(
        F.col("symbol"), F.lit(" closed at "), F.coalesce(F.col("price_text"), F.lit("n/a")), change, F.lit(" on "),
        F.date_format("bar_time", "yyyy-MM-dd"), F.lit(". "),
        F.col("trend"), F.lit(" trend: the 12-bar EMA ("), F.coalesce(money("ema_12"), F.lit("n/a")), F.lit(") is "),
        trend_words, F.lit(" the 20-bar SMA ("), sma_text, F.lit("). "),
        F.col("momentum"), F.lit(". "), rsi_text, F.lit(". Signal: "), F.col("signal"), F.lit("."),
    )
    return ov.select("symbol", "bar_time", "trend", "rsi_zone", "signal", summary.alias("summary"))
