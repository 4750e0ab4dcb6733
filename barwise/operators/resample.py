"""OHLCV bars from trade prints.

Bucket start = ts floored to a multiple of the bar size, computed on epoch
microseconds (zone-free) and shown as UTC wall time.  The aggregation is
declarative (``min_by``/``max_by`` on (ts, print_id) for open/close), so
Spark combines map-side: a hot symbol is reduced to one row per bucket and
partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bar sizes in seconds.
BAR_SECONDS = {"15m": 15 * 60, "1h": 60 * 60, "1d": 24 * 60 * 60}


def bucket_start(ts: str | Column, seconds: int) -> Column:
    """``ts`` floored to a multiple of ``seconds`` since the epoch, as a
    zone-less UTC wall time."""
    c = F.col(ts) if isinstance(ts, str) else ts
    us = F.unix_micros(c)
    step = F.lit(seconds * 1_000_000)
    floored = F.timestamp_micros(us - F.pmod(us, step))
    return floored.cast("timestamp_ntz")


def ohlcv(prints: DataFrame, bar: str, time_col: str = "ts") -> DataFrame:
    """One row per (symbol, bar_time) with at least one print: open (price
    at the earliest ts, ties by smallest print_id), high, low, close (latest
    ts, ties by largest print_id), volume (sum of size), trades."""
    seconds = BAR_SECONDS[bar]
    order = F.struct(F.col(time_col), F.col("print_id"))
    return prints.groupBy("symbol", bucket_start(time_col, seconds).alias("bar_time")).agg(
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.sum("size").alias("volume"),
        F.count(F.lit(1)).alias("trades"),
    )
