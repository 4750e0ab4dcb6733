"""Provider bars: OHLCV rows as a data provider delivers them.

Rows arrive in any order and may repeat; a bar fetched again later (a
revision) replaces the earlier fetch.  Two ways to pick the current version:

- ``latest_revision``: a grouped ``max_by`` with map-side partial
  aggregation, for jobs that only need the bar table itself.
- ``current_series``: one hash shuffle on the series key followed by a
  window ranking, so the later per-series windows reuse both the shuffle
  and the sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise.sources.tables import read_table

BAR_KEY = ("symbol", "interval", "bar_time")
PRICE_COLUMNS = ("open", "high", "low", "close", "adj_close", "volume")
INTERVALS = ("1d", "1h", "15m")


def nan_to_null(col: str | Column) -> Column:
    """NaN becomes NULL (Spark orders NaN above every number; NULL compares
    as unknown, which is what the indicator rules expect)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c, F.lit(None).cast("double"))


def read_provider_bars(
    spark: SparkSession,
    root: str,
    intervals: Sequence[str] | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Provider rows, optionally restricted to bar sizes (pushed to the scan)."""
    df = read_table(spark, root, "provider_bars")
    if intervals is not None:
        df = df.where(F.col("interval").isin(list(intervals)))
    if columns is not None:
        df = df.select(*columns)
    return df


def latest_revision(
    rows: DataFrame,
    key: Sequence[str] = BAR_KEY,
    version: str = "fetched_at",
    values: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key: the values of the latest ``version``.

    Rows sharing key and version are copies, so any of them is the answer.
    ``max_by`` is a declarative aggregate: Spark combines map-side before the
    shuffle, so repeated fetches of a hot key shrink before they move.
    """
    values = list(values) if values is not None else [
        c for c in rows.columns if c not in key and c != version
    ]
    packed = F.struct(*[F.col(c) for c in values], F.col(version).alias(version))
    return (
        rows.groupBy(*key)
        .agg(F.max_by(packed, F.col(version)).alias("_latest"))
        .select(*key, *[F.col("_latest")[c].alias(c) for c in [*values, version]])
    )


def current_series(
    rows: DataFrame,
    series_key: Sequence[str],
    time_col: str = "bar_time",
    version: str = "fetched_at",
    deal_by: Sequence[str] | None = None,
) -> DataFrame:
    """Latest version per (series_key, time), hash-partitioned by series_key, or
    by those of its columns that ``deal_by`` names.

    The ranking window sorts by (series_key, time, version desc); later
    windows over ``partitionBy(series_key).orderBy(time)`` find that order
    already in place, so the whole indicator chain costs one shuffle.
    """
    w = Window.partitionBy(*series_key, time_col).orderBy(F.col(version).desc())
    return (
        rows.repartition(*(deal_by or series_key))
        .withColumn("_rev", F.row_number().over(w))
        .where(F.col("_rev") == 1)
        .drop("_rev")
    )


def daily_series(
    spark: SparkSession,
    root: str,
    extra: Sequence[str] = (),
    where: Column | None = None,
    symbols: DataFrame | None = None,
) -> DataFrame:
    """Current daily bars (interval '1d'), NaN closes as NULL, partitioned by
    symbol for the per-symbol windows that follow.

    ``where`` (on raw provider columns) and ``symbols`` (a one-column
    DataFrame of wanted symbols, semi-joined) cut rows before the shuffle."""
    cols = ["symbol", "bar_time", "open", "high", "low", "close", "volume", *extra, "fetched_at"]
    rows = read_provider_bars(spark, root, intervals=["1d"])
    if where is not None:
        rows = rows.where(where)
    rows = rows.select(*cols)
    if symbols is not None:
        rows = rows.join(symbols, "symbol", "left_semi")
    return current_series(rows, ["symbol"]).drop("fetched_at").withColumn(
        "close", nan_to_null("close")
    )


def daily_bars(spark: SparkSession, root: str) -> DataFrame:
    """The current daily bar table: one row per (symbol, bar_time), latest
    fetch, NaN close as NULL, other values as stored."""
    rows = read_provider_bars(
        spark,
        root,
        intervals=["1d"],
        columns=["symbol", "bar_time", *PRICE_COLUMNS, "fetched_at"],
    )
    cur = latest_revision(rows, key=("symbol", "bar_time"))
    return cur.select(
        "symbol",
        "bar_time",
        "open",
        "high",
        "low",
        nan_to_null("close").alias("close"),
        "adj_close",
        "volume",
    )


def interval_series(
    spark: SparkSession, root: str, intervals: Sequence[str] | None = INTERVALS
) -> DataFrame:
    """Current bars of every (symbol, interval) series, partitioned by series;
    without ``intervals``, of whatever bar sizes are stored."""
    cols = ["symbol", "interval", "bar_time", "open", "high", "low", "close", "volume", "fetched_at"]
    rows = read_provider_bars(spark, root, intervals=intervals, columns=cols)
    return (
        current_series(rows, ["symbol", "interval"])
        .drop("fetched_at")
        .withColumn("close", nan_to_null("close"))
    )
