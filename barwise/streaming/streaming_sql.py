"""Reference SQL (DuckDB dialect) for the final results of the streaming
jobs: what the stream must equal once every input row has been processed."""

from __future__ import annotations

from barwise.plans.indicator_sql import indicator_cte


def counted_bars_sql(interval: str = "1h", lateness_hours: int = 6) -> str:
    """Provider rows of ``interval`` that count for live signals: not late
    against rows fetched strictly earlier, first per (symbol, bar_time)."""
    return f"""
SELECT symbol, bar_time, close FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, bar_time ORDER BY fetched_at) AS r FROM (
    SELECT symbol, bar_time, CASE WHEN (isnan(close) OR close::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE close END AS close, fetched_at,
           max(bar_time) OVER (ORDER BY epoch_us(fetched_at)
                               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
    FROM provider_bars WHERE interval = '{interval}'
  ) WHERE m IS NULL OR bar_time > m - INTERVAL {lateness_hours} HOUR
) WHERE r = 1
"""


LIVE_SIGNALS_SQL = indicator_cte(counted_bars_sql(), ["symbol"]) + """
SELECT symbol, bar_time, close, sma_strict AS sma_20, ema_12, rsi_14,
       CASE WHEN ema_12 > sma_strict THEN 'Bullish' ELSE 'Bearish' END AS trend,
       CASE WHEN rsi_14 > 70 THEN 'Overbought' WHEN rsi_14 < 30 THEN 'Oversold' ELSE 'RSI neutral' END AS rsi_zone,
       CASE WHEN ema_12 > sma_strict THEN 'BUY' ELSE 'SELL' END AS signal
FROM ind
"""


# Prints that count for the tick-bar stream: valid, not late against valid
# prints received strictly earlier, once per print_id.
COUNTED_PRINTS_SQL = """
SELECT * FROM (
  SELECT *, max(ts) OVER (ORDER BY epoch_us(received_at)
                          RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wmax
  FROM (
    SELECT print_id, upper(trim(symbol)) AS symbol, ts, price, size, received_at FROM trade_prints
    WHERE ts IS NOT NULL AND price IS NOT NULL AND NOT (isnan(price) OR price::VARCHAR IN ('nan', '-nan')) AND price > 0
      AND size IS NOT NULL AND NOT (isnan(size) OR size::VARCHAR IN ('nan', '-nan')) AND size > 0
  )
) WHERE wmax IS NULL OR ts >= wmax - INTERVAL 10 MINUTE
QUALIFY row_number() OVER (PARTITION BY print_id ORDER BY received_at) = 1
"""

TICK_BAR_STREAM_SQL = f"""
SELECT symbol, make_timestamp((epoch_us(ts) // 900000000) * 900000000) AS bar_time,
       arg_min(price, (ts, print_id)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (ts, print_id)) AS close, sum(size) AS volume, count(*) AS trades
FROM ({COUNTED_PRINTS_SQL}) GROUP BY 1, 2
"""

TICK_SIGNALS_STREAM_SQL = indicator_cte(TICK_BAR_STREAM_SQL, ["symbol"]) + """
SELECT symbol, bar_time, close, sma_strict AS sma_20, ema_12, rsi_14,
       CASE WHEN ema_12 > sma_strict THEN 'Bullish' ELSE 'Bearish' END AS trend,
       CASE WHEN rsi_14 > 70 THEN 'Overbought' WHEN rsi_14 < 30 THEN 'Oversold' ELSE 'RSI neutral' END AS rsi_zone,
       CASE WHEN ema_12 > sma_strict THEN 'BUY' ELSE 'SELL' END AS signal
FROM ind
"""


BAR_UPSERT_SQL = """
SELECT symbol, interval, bar_time, open, high, low,
       CASE WHEN (isnan(close) OR close::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE close END AS close,
       adj_close, volume, fetched_at, first_fetched_at, revisions
FROM (
  SELECT *, min(fetched_at) OVER k AS first_fetched_at,
         count(DISTINCT fetched_at) OVER k AS revisions,
         row_number() OVER (PARTITION BY symbol, interval, bar_time ORDER BY fetched_at DESC) AS r
  FROM provider_bars WINDOW k AS (PARTITION BY symbol, interval, bar_time)
) WHERE r = 1
"""
