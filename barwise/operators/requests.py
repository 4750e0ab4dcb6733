"""Dashboard requests: validation, label resolution and the bars each
request sees.

A request asks for one asset (by display label), a bar size and a
look-back period, as of its request time.  The bars it sees are the provider
rows of that symbol and bar size already fetched at the request time, the
latest such fetch per bar, with bar_time inside (as_of - period, as_of].

The time-range lookup is a bucketed equi-join: each request is expanded to
the UTC days its window touches (at most 367) and joined to provider rows on
(symbol, interval, day).  A popular symbol's requests therefore spread over
as many join keys as there are days, instead of one key pairing every
request with the symbol's whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions import periods
from barwise.sources.provider import current_series, nan_to_null

LOOKUP_KEY = ("symbol", "interval", "day")

REASON_INTERVAL = "invalid_interval"
REASON_PERIOD = "invalid_period"
REASON_ASSET = "unknown_asset"
REASON_NO_DATA = "no_data"


def resolve_labels(requests: DataFrame, assets: DataFrame) -> DataFrame:
    """Requests whose label equals a catalog label exactly, with symbol,
    asset_class and market.  Labels are unique in the catalog."""
    catalog = assets.select(
        F.col("label").alias("asset_label"), "symbol", "asset_class", "market"
    )
    return requests.join(catalog, "asset_label", "inner")


def valid_requests(requests: DataFrame, assets: DataFrame) -> DataFrame:
    """Valid requests with symbol, clamped ``period``, the raw period as
    ``requested_period``, ``as_of`` (UTC wall time) and ``start``."""
    ok = requests.where(periods.valid_interval() & periods.valid_period())
    resolved = resolve_labels(ok, assets)
    as_of = F.col("requested_at").cast("timestamp_ntz")
    eff = periods.clamp_period()
    return resolved.select(
        "request_id",
        "symbol",
        "interval",
        F.col("period").alias("requested_period"),
        eff.alias("period"),
        as_of.alias("as_of"),
        periods.period_start(as_of, eff).alias("start"),
        "requested_at",
    )


def request_rows(valid: DataFrame, provider_rows: DataFrame, latest: bool = False) -> DataFrame:
    """Provider rows each valid request sees: every fetch of a bar, or with
    ``latest`` only the last one before the request.

    Rows outside the range that all requests span are cut before the shuffle."""
    first, last = valid.select(F.min("start")).scalar(), valid.select(F.max("as_of")).scalar()
    provider_rows = provider_rows.where((F.col("bar_time") > first) & (F.col("bar_time") <= last))
    days = valid.select(
        "request_id",
        "symbol",
        "interval",
        "period",
        "as_of",
        "start",
        "requested_at",
        F.explode(F.sequence(F.to_date("start"), F.to_date("as_of"))).alias("day"),
    )
    rows = provider_rows.select(
        "symbol", "interval", "bar_time", "open", "high", "low", "close", "volume", "fetched_at",
        F.to_date("bar_time").alias("day"),
    )
    seen = F.col("fetched_at") <= F.col("requested_at")
    if latest:
        # Requests see a fetch until the next one of its bar.  Finding that on the
        # stored bars takes no further shuffle, as they are joined by the same key.
        bar = [*LOOKUP_KEY, "bar_time"]
        fetches = current_series(rows, bar, time_col="fetched_at", deal_by=LOOKUP_KEY)
        next_fetch = F.lead("fetched_at").over(Window.partitionBy(*bar).orderBy("fetched_at"))
        rows = fetches.withColumn("next_fetch", next_fetch)
        seen &= F.col("next_fetch").isNull() | (F.col("next_fetch") > F.col("requested_at"))
    return days.join(rows, list(LOOKUP_KEY)).where(
        (F.col("bar_time") > F.col("start")) & (F.col("bar_time") <= F.col("as_of")) & seen
    )


def request_bars(valid: DataFrame, provider_rows: DataFrame, by_request: bool = True) -> DataFrame:
    """Bars each valid request sees: one row per (request_id, bar_time),
    latest fetch at or before the request, NaN close as NULL; hash
    partitioned by request_id for per-request windows.

    Without ``by_request`` the rows stay where the range lookup joined them, so
    that the bars of all requests, many times the stored ones, aren't shuffled."""
    if by_request:
        current = current_series(request_rows(valid, provider_rows).drop("day"), ["request_id"])
    else:
        current = request_rows(valid.dropDuplicates(["request_id"]), provider_rows, latest=True).drop("day", "next_fetch")
    return current.withColumn("close", nan_to_null("close")).drop("fetched_at", "requested_at", "start", "as_of")


def missing_bars(requests: DataFrame, assets: DataFrame, bars: DataFrame) -> DataFrame:
    """Requests that get no bars, with the first reason that applies."""
    catalog = assets.select(F.col("label").alias("asset_label"), "symbol")
    with_symbol = requests.join(catalog, "asset_label", "left")
    has_bars = bars.select("request_id").distinct()
    reason = (
        F.when(~periods.valid_interval(), F.lit(REASON_INTERVAL))
        .when(~periods.valid_period(), F.lit(REASON_PERIOD))
        .when(F.col("symbol").isNull(), F.lit(REASON_ASSET))
        .otherwise(F.lit(REASON_NO_DATA))
    )
    out = with_symbol.select("request_id", reason.alias("reason"), "symbol")
    out = out.withColumn(
        "symbol", F.when(F.col("reason") == REASON_NO_DATA, F.col("symbol"))
    )
    return out.join(has_bars, "request_id", "left_anti")
