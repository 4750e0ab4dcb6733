"""Signal labels as column expressions.

Comparisons with a NULL side are unknown and fall to the ``otherwise``
branch, so missing indicators read as Bearish / SELL / neutral.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Display strings of the dashboard labels.
BULLISH = "Bullish"
BEARISH = "Bearish"
MOMENTUM_POSITIVE = "Momentum is positive"
MOMENTUM_WEAK = "Momentum is weak"
OVERBOUGHT = "Overbought"
OVERSOLD = "Oversold"
RSI_NEUTRAL = "RSI neutral"
BUY = "BUY"
SELL = "SELL"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def trend_label(ema: str | Column = "ema_12", sma: str | Column = "sma_20") -> Column:
    """'Bullish' if EMA > SMA, else 'Bearish' (ties and NULLs included)."""
    return F.when(_c(ema) > _c(sma), F.lit(BULLISH)).otherwise(F.lit(BEARISH))


def momentum_label(trend: str | Column = "trend") -> Column:
    return F.when(_c(trend) == BULLISH, F.lit(MOMENTUM_POSITIVE)).otherwise(F.lit(MOMENTUM_WEAK))


def rsi_zone(rsi: str | Column = "rsi_14", high: float = 70.0, low: float = 30.0) -> Column:
    """'Overbought' above ``high``, 'Oversold' below ``low``, else neutral
    (the thresholds themselves and NULL included)."""
    r = _c(rsi)
    return (
        F.when(r > F.lit(high), F.lit(OVERBOUGHT))
        .when(r < F.lit(low), F.lit(OVERSOLD))
        .otherwise(F.lit(RSI_NEUTRAL))
    )


def trade_signal(ema: str | Column = "ema_12", sma: str | Column = "sma_20") -> Column:
    """'BUY' if EMA > SMA, else 'SELL'; there is no hold state."""
    return F.when(_c(ema) > _c(sma), F.lit(BUY)).otherwise(F.lit(SELL))
