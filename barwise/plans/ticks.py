"""Jobs over trade prints: validation, bars, reconciliation, coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise.operators.resample import BAR_SECONDS, bucket_start, ohlcv
from barwise.session import ensure_utc
from barwise.sources import prints as tp
from barwise.sources import provider


def clean_prints(spark: SparkSession, root: str) -> DataFrame:
    """Valid prints once each, symbols trimmed and upper-cased."""
    return tp.clean_prints(tp.read_prints(spark, root))


def print_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Invalid prints with the first rule they fail."""
    return tp.quarantine(tp.read_prints(spark, root))


def _bars(spark: SparkSession, root: str, bar: str) -> DataFrame:
    ensure_utc(spark)
    return ohlcv(clean_prints(spark, root), bar)


def resample_bars_15m(spark: SparkSession, root: str) -> DataFrame:
    return _bars(spark, root, "15m")


def resample_bars_1h(spark: SparkSession, root: str) -> DataFrame:
    return _bars(spark, root, "1h")


def resample_bars_1d(spark: SparkSession, root: str) -> DataFrame:
    return _bars(spark, root, "1d")


def volume_profile(spark: SparkSession, root: str) -> DataFrame:
    """Share of each symbol's daily volume that trades in each 15-minute bucket.

    Prints are summed per bucket first, so the daily total is taken over at
    most 96 rows a symbol and day.  Infinite sizes are left out."""
    ensure_utc(spark)
    prints = clean_prints(spark, root).where(F.col("size") < float("inf"))
    buckets = prints.groupBy("symbol", bucket_start("ts", BAR_SECONDS["15m"]).alias("bar_time")).agg(
        F.sum("size").alias("volume")
    )
    day = F.to_date("bar_time")
    total = F.sum("volume").over(Window.partitionBy("symbol", "day"))
    return buckets.select("symbol", day.alias("day"), "bar_time", "volume").withColumn("share", F.col("volume") / total)


def bar_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Daily bars built from prints against provider daily bars over the
    days the prints cover: status, both closes and volumes, close gap %."""
    ticks = _bars(spark, root, "1d").select(
        "symbol", "bar_time", F.col("close").alias("tick_close"), F.col("volume").alias("tick_volume")
    )
    lo = ticks.select(F.min("bar_time")).scalar()
    hi = ticks.select(F.max("bar_time")).scalar()
    daily = provider.daily_bars(spark, root)
    prov = daily.where((F.col("bar_time") >= lo) & (F.col("bar_time") <= hi)).select(
        "symbol",
        "bar_time",
        F.col("close").alias("provider_close"),
        F.col("volume").alias("provider_volume"),
        F.lit(True).alias("_p"),
    )
    joined = ticks.withColumn("_t", F.lit(True)).join(prov, ["symbol", "bar_time"], "full_outer")
    status = (
        F.when(F.col("_t") & F.col("_p"), F.lit("both"))
        .when(F.col("_t"), F.lit("ticks_only"))
        .otherwise(F.lit("provider_only"))
    )
    pc = F.col("provider_close")
    diff = F.when(
        F.col("tick_close").isNotNull() & pc.isNotNull() & (pc != 0.0),
        (F.col("tick_close") - pc) / pc * F.lit(100.0),
    )
    return joined.select(
        "symbol",
        "bar_time",
        status.alias("status"),
        "tick_close",
        "provider_close",
        diff.alias("close_diff_pct"),
        "tick_volume",
        "provider_volume",
    )


def active_symbols_approx(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Per UTC day and venue: exact print count and an approximate count of
    distinct symbols (HyperLogLog++, relative standard deviation ``rsd``)."""
    ensure_utc(spark)
    clean = clean_prints(spark, root)
    return clean.groupBy(F.to_date("ts").alias("day"), "venue").agg(
        F.count(F.lit(1)).alias("prints"),
        F.approx_count_distinct("symbol", rsd).alias("symbols"),
    )
