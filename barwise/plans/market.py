"""Jobs that compare the symbols of a market: gaps and correlations."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise.plans.daily import price_change_pct
from barwise.session import ensure_utc
from barwise.sources import provider
from barwise.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_SYMBOLS = 256
PAIRS = "symbol_a string, symbol_b string, market string, days long, correlation double"


def backfill_plan(spark: SparkSession, root: str) -> DataFrame:
    """Ranges of bars to fetch again, per symbol and bar size.

    A market's calendar holds every time at which any of its symbols has a bar.
    Its times are numbered, so a gap is a jump in the numbers of a symbol's
    present bars, and missing bars never have to be listed one by one."""
    ensure_utc(spark)
    series, calendar = ["symbol", "interval"], ["market", "interval"]
    markets = read_table(spark, root, "assets").select("symbol", "market")
    rows = provider.read_provider_bars(spark, root, columns=[*series, "bar_time", "close", "fetched_at"])
    order = Window.partitionBy(*calendar).orderBy("bar_time")
    times = rows.join(markets, "symbol").select(*calendar, "bar_time").distinct().select(
        *calendar, "bar_time", F.row_number().over(order).alias("number"),
        F.lag("bar_time").over(order).alias("earlier"), F.lead("bar_time").over(order).alias("later"),
    )
    bars = provider.latest_revision(rows, values=["close"]).join(markets, "symbol").join(times, [*calendar, "bar_time"])
    w = Window.partitionBy(*series).orderBy("number")
    bars = bars.withColumns({"is_first": F.lag("number").over(w).isNull(), "is_last": F.lead("number").over(w).isNull()})
    # Present bars, and a step before the first and after the last bar.
    number, time = F.col("number"), F.col("bar_time")

    def place(number: Column, earlier: Column, later: Column) -> Column:
        return F.struct(number.alias("number"), earlier.alias("earlier"), later.alias("later"))

    places = F.array(
        F.when(F.col("is_first"), place(number - 1, F.lit(None).cast("timestamp_ntz"), time)),
        F.when(provider.nan_to_null("close").isNotNull(), place(number, F.col("earlier"), F.col("later"))),
        F.when(F.col("is_last"), place(number + 1, time, F.lit(None).cast("timestamp_ntz"))),
    )
    places = bars.select(*series, F.explode(F.filter(places, lambda x: x.isNotNull())).alias("_")).select(*series, "_.*")
    missing = F.col("number") - F.lag("number").over(w) - 1
    gaps = places.select(*series, F.lag("later").over(w).alias("from_time"), F.col("earlier").alias("to_time"), missing.cast("long").alias("missing_bars"))
    return gaps.where("missing_bars > 0")


def correlate(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(days, correlation) of every row of ``a`` with every row of ``b`` over the
    columns that are present in both; NaN where a row is constant over them."""
    has_a, has_b = (~np.isnan(x) * 1.0 for x in (a, b))
    # Around their means, so that little is lost when squares are subtracted.
    x, y = (np.nan_to_num(v - np.nanmean(v, axis=1, keepdims=True)) for v in (a, b))
    days = has_a @ has_b.T
    n, sum_x, sum_y = np.maximum(days, 1), x @ has_b.T, has_a @ y.T
    square_x, square_y = (x * x) @ has_b.T, has_a @ (y * y).T
    spread_x, spread_y = square_x - sum_x**2 / n, square_y - sum_y**2 / n
    with np.errstate(divide="ignore", invalid="ignore"):
        out = (x @ y.T - sum_x * sum_y / n) / np.sqrt(spread_x * spread_y)
    # Almost constant rows, where too few digits are left, are taken one by one.
    for i, j in np.argwhere((days > 0) & ~((spread_x > 1e-6 * square_x) & (spread_y > 1e-6 * square_y))):
        both = (has_a[i] * has_b[j]).astype(bool)
        p, q = a[i, both], b[j, both]
        constant = p.min() == p.max() or q.min() == q.max()
        p, q = p - p.mean(), q - q.mean()
        out[i, j] = np.nan if constant else (p @ q) / np.sqrt((p @ p) * (q @ q))
    return days.astype(np.int64), np.clip(np.where(days > 0, out, np.nan), -1, 1)


def asset_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of the daily changes of every two assets of a market.

    Symbols are dealt into blocks, and a task gets the changes of two blocks; all
    its pairs come from a few matrix products, not from a join on days."""
    catalog = read_table(spark, root, "assets").select("symbol", "market")
    largest = catalog.groupBy("market").count().agg(F.max("count")).first()[0] or 0
    blocks = 1 + largest // BLOCK_SYMBOLS
    changes = price_change_pct(spark, root).where("change_pct is not null").join(catalog, "symbol")
    own = F.pmod(F.xxhash64("symbol"), F.lit(blocks)).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.lit(blocks - 1)), lambda x: F.struct(F.least(x, "own").alias("i"), F.greatest(x, "own").alias("j")))
    cells = changes.withColumn("own", own).select("*", F.explode(pairs).alias("cell")).select("market", "cell.*", "own", "symbol", "bar_time", "change_pct")

    def pairs_of(cell: pa.Table) -> pa.Table:
        wide = cell.to_pandas().pivot(index=["own", "symbol"], columns="bar_time", values="change_pct")
        i, j = cell["i"][0].as_py(), cell["j"][0].as_py()
        a, b = (wide[wide.index.get_level_values("own") == k] for k in (i, j))
        days, r = correlate(a.to_numpy(), b.to_numpy()) if len(a) and len(b) else (np.zeros((0, 0)),) * 2
        names = [x.index.get_level_values("symbol").to_numpy() for x in (a, b)]
        found = [(min(p, q), max(p, q), days[k, m], r[k, m]) for k, m in np.argwhere(~np.isnan(r)) for p, q in [(names[0][k], names[1][m])] if i != j or p < q]
        first, second, n, values = zip(*found) if found else ([],) * 4
        columns = [pa.array(first, pa.string()), pa.array(second, pa.string()), pa.array([cell["market"][0].as_py()] * len(first), pa.string())]
        return pa.table([*columns, pa.array(n, pa.int64()), pa.array(values, pa.float64())], names=["symbol_a", "symbol_b", "market", "days", "correlation"])

    return cells.groupBy("market", "i", "j").applyInArrow(pairs_of, PAIRS)
