"""Dashboard jobs: what each logged view request shows (overview tiles,
chart series, backtest), request validation, and usage reports.

Per-request indicators are seeded at the first bar the request sees, as the
dashboard computes them on the bars it loaded; the same bar can therefore
carry different EMA values in different requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise.functions import labels, periods
from barwise.operators import windows as win
from barwise.operators.requests import missing_bars, request_bars, request_rows, resolve_labels, valid_requests
from barwise.operators.ttl_cache import count_fetches_blocked
from barwise.plans.backtest import INITIAL_BALANCE, balances, crossover_bars
from barwise.plans.daily import overview_frame
from barwise.plans import daily
from barwise.session import ensure_utc
from barwise.sources import provider
from barwise.sources.tables import read_table


def _requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "dashboard_requests")


def _assets(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "assets")


def _provider_rows(spark: SparkSession, root: str) -> DataFrame:
    return provider.read_provider_bars(
        spark,
        root,
        intervals=list(periods.INTERVAL_TOKENS),
        columns=["symbol", "interval", "bar_time", "open", "high", "low", "close", "volume", "fetched_at"],
    )


def clamp_period(spark: SparkSession, root: str) -> DataFrame:
    """Effective look-back of each request: intraday sizes at most 60d."""
    req = _requests(spark, root)
    eff = periods.clamp_period()
    return req.select(
        "request_id",
        "interval",
        "period",
        eff.alias("effective_period"),
        F.coalesce(eff != F.col("period"), F.lit(False)).alias("clamped"),
    )


def resolve_assets(spark: SparkSession, root: str) -> DataFrame:
    """Each request's display label mapped to its catalog symbol."""
    return resolve_labels(_requests(spark, root), _assets(spark, root)).select(
        "request_id", "asset_label", "symbol", "asset_class", "market"
    )


def scan_bars(spark: SparkSession, root: str) -> DataFrame:
    """The bars each valid request sees, as known at its request time."""
    ensure_utc(spark)
    valid = valid_requests(_requests(spark, root), _assets(spark, root))
    bars = request_bars(valid, _provider_rows(spark, root), by_request=False)
    return bars.select(
        "request_id", "symbol", "interval", "period", "bar_time", "open", "high", "low", "close", "volume"
    )


def require_bars(spark: SparkSession, root: str) -> DataFrame:
    """Requests that get no bars, with the reason, for the 'no data' page."""
    ensure_utc(spark)
    req = _requests(spark, root)
    assets = _assets(spark, root)
    bars = request_rows(valid_requests(req, assets), _provider_rows(spark, root))
    return missing_bars(req, assets, bars)


def _request_indicators(spark: SparkSession, root: str, columns: list[str], keep: list[str]) -> DataFrame:
    ensure_utc(spark)
    valid = valid_requests(_requests(spark, root), _assets(spark, root))
    bars = request_bars(valid, _provider_rows(spark, root))
    from barwise.operators.indicators import add_indicators

    return add_indicators(bars, ["request_id"], columns, keep=keep).withColumnRenamed("sma_strict", "sma_20")


def dashboard_overview(spark: SparkSession, root: str) -> DataFrame:
    """Overview tiles of every request that gets bars, from its last bar."""
    df = _request_indicators(
        spark, root, ["is_last", "prev_close", "sma_strict", "ema_12", "rsi_14"], keep=["symbol", "volume"]
    )
    ov = overview_frame(df, key=["request_id", "symbol"])
    return ov


def dashboard_chart(spark: SparkSession, root: str) -> DataFrame:
    """Candlestick series of every request with strict SMA 20 and EMA 12."""
    df = _request_indicators(spark, root, ["sma_strict", "ema_12"], keep=["symbol", "open", "high", "low"])
    return df.select("request_id", "symbol", "bar_time", "open", "high", "low", "close", "sma_20", "ema_12")


def dashboard_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Final balance of the crossover rule on each request's own bars."""
    ensure_utc(spark)
    valid = valid_requests(_requests(spark, root), _assets(spark, root))
    bars = request_bars(valid, _provider_rows(spark, root))
    per_bar = crossover_bars(bars.select("request_id", "symbol", "bar_time", "close"), ["request_id"])
    return balances(per_bar, ["request_id", "symbol"]).select("request_id", "symbol", "final_balance", "trades")


def period_sweep_backtest(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Crossover backtest of every catalog asset under all 18 bar-size and
    look-back choices, as of one time (default: one day after the latest
    provider bar_time, read as UTC)."""
    ensure_utc(spark)
    assets = _assets(spark, root).select("symbol", "label")
    rows = _provider_rows(spark, root)
    if as_of is None:
        as_of_col = (rows.select(F.max("bar_time")).scalar() + F.make_dt_interval(F.lit(1))).cast("timestamp")
    else:
        as_of_col = F.lit(as_of).cast("timestamp")
    choices = F.array(
        *[
            F.struct(F.lit(i).alias("interval"), F.lit(p).alias("period"))
            for i in periods.INTERVAL_TOKENS
            for p in periods.PERIOD_TOKENS
        ]
    )
    sweep = assets.select(
        "symbol",
        F.col("label").alias("asset_label"),
        F.explode(choices).alias("c"),
    ).select(
        "symbol",
        "asset_label",
        F.col("c.interval").alias("interval"),
        F.col("c.period").alias("period"),
        as_of_col.alias("requested_at"),
    )
    # Long look-backs of intraday bars end up the same: each is computed once.
    sweep = sweep.withColumn("effective_period", periods.clamp_period())
    sweep = sweep.withColumn("request_id", F.concat_ws("|", "symbol", "interval", "effective_period"))
    different = sweep.where(F.col("period") == F.col("effective_period")).drop("symbol", "effective_period")
    valid = valid_requests(different, _assets(spark, root))
    bars = request_bars(valid, rows)
    per_bar = crossover_bars(bars.select("request_id", "bar_time", "close"), ["request_id"])
    result = per_bar.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("bars"),
        (F.lit(INITIAL_BALANCE) + F.coalesce(F.sum("pnl"), F.lit(0.0))).alias("final_balance"),
        F.count("pnl").alias("trades"),
    )
    return sweep.join(result, "request_id", "left").select(
        "symbol",
        "interval",
        "period",
        "effective_period",
        F.coalesce("bars", F.lit(0)).cast("long").alias("bars"),
        F.coalesce("final_balance", F.lit(INITIAL_BALANCE)).alias("final_balance"),
        F.coalesce("trades", F.lit(0)).cast("long").alias("trades"),
    )


def cache_refreshes(spark: SparkSession, root: str, ttl_seconds: int = 300) -> DataFrame:
    """Fetches a shared cache with a ``ttl_seconds`` lifetime needs per
    (symbol, interval, effective period), and its hit rate.  Each key's
    request log is replayed in parallel time blocks, so a popular key is
    spread over many tasks."""
    ensure_utc(spark)
    valid = valid_requests(_requests(spark, root), _assets(spark, root))
    key = ["symbol", "interval", "period"]
    reqs = valid.select(*key, "request_id", "requested_at")
    agg = count_fetches_blocked(reqs, key, "requested_at", "request_id", ttl_seconds)
    return agg.select(
        "symbol",
        "interval",
        F.col("period").alias("effective_period"),
        "requests",
        "fetches",
        ((F.col("requests") - F.col("fetches")) / F.col("requests")).alias("hit_rate"),
    )


def popular_assets(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` most requested assets per UTC day, with distinct sessions."""
    ensure_utc(spark)
    resolved = resolve_labels(_requests(spark, root), _assets(spark, root))
    per_day = resolved.groupBy(F.to_date("requested_at").alias("day"), "symbol").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("session_id").alias("sessions"),
    )
    w = Window.partitionBy("day").orderBy(F.col("requests").desc(), F.col("symbol").asc())
    return win.top_rows(per_day, w, k, "rank").select(
        "day", F.col("rank").cast("int"), "symbol", "requests", "sessions"
    )


def market_scanner(spark: SparkSession, root: str) -> DataFrame:
    """Catalog assets whose latest daily bar is overbought or oversold."""
    ov = daily.overview(spark, root)
    assets = _assets(spark, root).select("symbol", "label", "market", "currency")
    hits = ov.where(F.col("rsi_zone").isin(labels.OVERBOUGHT, labels.OVERSOLD))
    return hits.join(assets, "symbol").select(
        "symbol", "label", "market", "currency", "bar_time", "close", "rsi_14", "rsi_zone", "trend", "signal"
    )
