"""Feature tables: bars plus eleven indicator columns, incomplete rows
dropped, and their CSV export.

The eleven columns, in order: sma_20, sma_50 (partial means), ema_12,
ema_26, macd, macd_signal, macd_hist, rsi_14, bb_h, bb_l, bb_m.  Warm-up rows
(where any output is NULL) are dropped, so on clean daily data the first
feature row is the 34th bar.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise.operators import windows as win
from barwise.operators.indicators import FEATURE_COLUMNS, add_indicators
from barwise.session import ensure_utc, new_output_path
from barwise.sources import landing, provider, sinks
from barwise.sources.tables import read_table

OHLCV = ["open", "high", "low", "close", "volume"]


def feature_frame(
    bars: DataFrame,
    series_key: Sequence[str],
    time_col: str = "bar_time",
    extra_complete: Column | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Bars of each series with the eleven features, rows with any NULL in
    the output dropped.  ``extra_complete`` is an additional condition a
    row must meet (used for extra CSV columns that take part in the test);
    columns in ``keep`` are carried along and may be NULL."""
    df = add_indicators(bars, series_key, FEATURE_COLUMNS, time_col=time_col)
    cols = [*series_key, time_col, *OHLCV, *FEATURE_COLUMNS]
    complete = F.lit(True)
    for c in cols:
        complete = complete & F.col(c).isNotNull()
    if extra_complete is not None:
        complete = complete & extra_complete
    return df.where(complete).select(*cols, *keep)


def feature_table(spark: SparkSession, root: str) -> DataFrame:
    """Features of every (symbol, interval) series of the current provider
    bars ('1d', '1h' and '15m')."""
    ensure_utc(spark)
    return feature_frame(provider.interval_series(spark, root), ["symbol", "interval"])


def daily_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """Features over every symbol's whole daily history."""
    ensure_utc(spark)
    return feature_frame(provider.daily_series(spark, root), ["symbol"])


def signal_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Strict SMA 20, EMA 12 and RSI 14 on every bar of every (symbol,
    interval) series, warm-up rows kept."""
    ensure_utc(spark)
    df = add_indicators(provider.interval_series(spark, root), ["symbol", "interval"], ["sma_strict", "ema_12", "rsi_14"])
    return df.select(
        "symbol", "interval", "bar_time", "close", F.col("sma_strict").alias("sma_20"), "ema_12", "rsi_14"
    )


def preview(features: DataFrame, series_key: Sequence[str], time_col: str, k: int = 5) -> DataFrame:
    """The first ``k`` feature rows of each series with their 0-based index.
    Planned as a group limit: at most ``k`` rows per series and partition
    cross the shuffle."""
    w = Window.partitionBy(*series_key).orderBy(F.col(time_col).asc())
    return win.top_rows(features, w, k, "_rank").withColumn("idx", (F.col("_rank") - 1).cast("long")).drop("_rank")


def first_bars(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    feats = daily_feature_table(spark, root)
    return preview(feats, ["symbol"], "bar_time", k).select("symbol", "bar_time", "idx", "close", "rsi_14", "macd")


def export_features(features: DataFrame, path: str, order: Sequence[str]) -> DataFrame:
    """Write ``features`` as CSV under ``path`` (replacing earlier output)
    and return the rows read back from the files."""
    sinks.write_features_csv(features, path, order)
    return sinks.read_features_csv(features.sparkSession, path, features.schema)


def write_features_csv(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Export the daily feature table to CSV and read it back by header."""
    feats = daily_feature_table(spark, root)
    target = path or new_output_path(spark, "daily-features-csv")
    return export_features(feats, target, ["symbol", "bar_time"])


def recent_provider_daily(spark: SparkSession, root: str, days: int = 180, symbols: DataFrame | None = None) -> DataFrame:
    """Current daily bars in (as_of - days, as_of], as_of the latest daily
    bar_time of the whole table; optionally only ``symbols``."""
    ensure_utc(spark)
    raw = provider.read_provider_bars(spark, root, intervals=["1d"])
    as_of = raw.select(F.max("bar_time")).scalar()
    window = (F.col("bar_time") > as_of - F.make_dt_interval(F.lit(days))) & (F.col("bar_time") <= as_of)
    return provider.daily_series(spark, root, where=window, symbols=symbols)


def symbols_without_file(spark: SparkSession, root: str) -> DataFrame:
    """Catalog symbols with no landed daily file."""
    files = landing.read_lines(spark, root).select("file_path").distinct()
    assets = read_table(spark, root, "assets").select("symbol")
    return assets.withColumn("file_path", landing.file_path_for(F.col("symbol"))).join(
        files, "file_path", "left_anti"
    ).select("symbol")


def features_from_provider(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Fallback export: for assets without a landed file, the features over
    the last 180 days of provider daily bars (seeded at the first kept
    bar); written as CSV and returned as read back."""
    bars = recent_provider_daily(spark, root, 180, symbols_without_file(spark, root))
    feats = feature_frame(bars, ["symbol"])
    target = path or new_output_path(spark, "provider-features-csv")
    return export_features(feats, target, ["symbol", "bar_time"])
