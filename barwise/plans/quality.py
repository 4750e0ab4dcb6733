"""Data-quality and distribution reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise.functions import prices
from barwise.operators.indicators import add_indicators
from barwise.operators.revisions import signals_over_time
from barwise.plans.daily import _daily
from barwise.session import ensure_utc
from barwise.sources import provider


def bar_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per (symbol, interval) of the provider rows as stored: row count,
    repeated rows, revised bars, missing / non-positive / outside-range
    closes, inverted bars, missing volumes, first and last bar.

    Rows sharing (symbol, interval, bar_time, fetched_at) are copies, so the
    report folds copies first (level 1), then bars (level 2), then series.
    One shuffle on the bar key serves levels 1 and 2; the series level
    shuffles only one partial row per series and partition.
    """
    rows = provider.read_provider_bars(spark, root)
    close, high, low = F.col("close"), F.col("high"), F.col("low")
    present = close.isNotNull() & ~F.isnan(close)
    flags = {
        "missing_close": ~present,
        "nonpositive_close": present & (close <= 0.0),
        "inverted": high < low,
        "close_outside": present & ((close < low) | (close > high)),
        "missing_volume": F.col("volume").isNull(),
    }
    bar_key = ["symbol", "interval", "bar_time"]
    copies = rows.repartition(*bar_key).groupBy(*bar_key, "fetched_at").agg(
        F.count(F.lit(1)).alias("copies"),
        *[F.max(F.coalesce(f, F.lit(False)).cast("int")).alias(n) for n, f in flags.items()],
    )
    per_bar = copies.groupBy(*bar_key).agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("fetches"),
        *[F.sum(F.col(n) * F.col("copies")).alias(n) for n in flags],
    )
    return per_bar.groupBy("symbol", "interval").agg(
        F.sum("rows").alias("rows"),
        (F.sum("rows") - F.sum("fetches")).alias("repeated_rows"),
        F.count(F.when(F.col("fetches") > 1, 1)).alias("revised_bars"),
        *[F.sum(n).cast("long").alias(n) for n in flags],
        F.min("bar_time").alias("first_bar"),
        F.max("bar_time").alias("last_bar"),
    )


def return_quantiles_approx(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of each symbol's daily
    percent change (Greenwald-Khanna sketch, rank error 1/accuracy), with the
    exact count.  The window that derives the change already partitions by
    symbol, so the aggregate adds no shuffle."""
    df = add_indicators(_daily(spark, root), ["symbol"], ["prev_close"])
    chg = df.select("symbol", prices.price_change_pct().alias("change_pct")).where(F.col("change_pct").isNotNull())
    q = F.percentile_approx("change_pct", [0.05, 0.5, 0.95], accuracy)
    return chg.groupBy("symbol").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "symbol", "n", F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p95")
    )


def add_medians(bars: DataFrame, series_key: list[str], reach: int = 5) -> DataFrame:
    """Add ``before`` and ``after``, the medians of the ``reach`` closes on either
    side of a bar, and ``suspect``: its close is more than twice both, or less than
    half of both.  ``bars`` must all have a close.

    A lasting change of level moves one of the medians along, so only a jump
    straight back is suspect; a series' first and last bar never are."""
    w = Window.partitionBy(*series_key).orderBy("bar_time")

    def median(closes: Column) -> Column:
        closes, half = F.array_sort(closes), F.size(closes) / 2
        return (F.get(closes, F.ceil(half).cast("int") - 1) + F.get(closes, F.floor(half).cast("int"))) / 2

    df = bars.withColumns({
        "before": median(F.collect_list("close").over(w.rowsBetween(-reach, -1))),
        "after": median(F.collect_list("close").over(w.rowsBetween(1, reach))),
    })
    close, low, high = F.col("close"), F.least("before", "after"), F.greatest("before", "after")
    inside = F.col("before").isNotNull() & F.col("after").isNotNull()
    return df.withColumn("suspect", inside & ((close > 2 * high) | (close < low / 2)))


def suspect_bars(spark: SparkSession, root: str) -> DataFrame:
    """Bars of every symbol and bar size whose close jumps far away and back."""
    ensure_utc(spark)
    key = ["symbol", "interval"]
    bars = provider.interval_series(spark, root, intervals=None).where("close is not null")
    found = add_medians(bars.select(*key, "bar_time", "close"), key).where("suspect")
    return found.select(*key, "bar_time", "close", "before", "after")


def overturned_signals(spark: SparkSession, root: str) -> DataFrame:
    """Bars whose BUY or SELL signal, as shown when the bar arrived, differs from
    the one that today's bars give: late and corrected bars have overturned it."""
    ensure_utc(spark)
    rows = provider.read_provider_bars(spark, root, columns=["symbol", "interval", "bar_time", "fetched_at", "close"])
    return signals_over_time(rows).where("shown_signal != final_signal")
