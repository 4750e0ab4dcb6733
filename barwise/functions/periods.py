"""Bar-size and look-back tokens of the dashboard.

Tokens compare exactly: no trimming, no case folding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bar sizes and look-back periods the dashboard offers.
INTERVAL_TOKENS = ("1d", "1h", "15m")
PERIOD_TOKENS = ("7d", "30d", "60d", "90d", "180d", "1y")
# Intraday bar sizes, the periods they may use, and the clamp target.
INTRADAY_TOKENS = ("1h", "15m")
INTRADAY_PERIODS = ("7d", "30d", "60d")
INTRADAY_FALLBACK = "60d"
# Look-back periods counted in 24-hour days; '1y' is one calendar year.
PERIOD_DAYS = {"7d": 7, "30d": 30, "60d": 60, "90d": 90, "180d": 180}


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def clamp_period(interval: str | Column = "interval", period: str | Column = "period") -> Column:
    """Intraday bar sizes look back at most 60 days: '1h'/'15m' with any
    period other than 7d/30d/60d becomes '60d'."""
    i, p = _c(interval), _c(period)
    return F.when(
        i.isin(*INTRADAY_TOKENS) & ~p.isin(*INTRADAY_PERIODS), F.lit(INTRADAY_FALLBACK)
    ).otherwise(p)


def valid_interval(interval: str | Column = "interval") -> Column:
    return F.coalesce(_c(interval).isin(*INTERVAL_TOKENS), F.lit(False))


def valid_period(period: str | Column = "period") -> Column:
    return F.coalesce(_c(period).isin(*PERIOD_TOKENS), F.lit(False))


def period_start(as_of: Column, period: str | Column) -> Column:
    """Exclusive lower bound of the look-back window ending at ``as_of``;
    NULL for an unknown token."""
    p = _c(period)
    expr = F.when(p == "1y", as_of - F.make_ym_interval(F.lit(1), F.lit(0)))
    for token, days in PERIOD_DAYS.items():
        expr = expr.when(p == token, as_of - F.make_dt_interval(F.lit(days)))
    return expr
