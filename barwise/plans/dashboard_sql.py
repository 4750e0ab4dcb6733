"""Reference SQL (DuckDB dialect) for the dashboard jobs."""

from __future__ import annotations

from barwise.plans.indicator_sql import OVERVIEW_SQL, indicator_cte

_CLAMP = "CASE WHEN r.interval IN ('1h', '15m') AND r.period NOT IN ('7d', '30d', '60d') THEN '60d' ELSE r.period END"
_START = """CASE period WHEN '1y' THEN as_of - INTERVAL 1 YEAR WHEN '7d' THEN as_of - INTERVAL 7 DAY
  WHEN '30d' THEN as_of - INTERVAL 30 DAY WHEN '60d' THEN as_of - INTERVAL 60 DAY
  WHEN '90d' THEN as_of - INTERVAL 90 DAY WHEN '180d' THEN as_of - INTERVAL 180 DAY END"""


def _request_bars(requests: str) -> str:
    """SELECT of the bars each request in ``requests`` sees (columns
    request_id, symbol, interval, period, bar_time, OHLC, volume)."""
    return f"""
SELECT w.request_id, w.symbol, w.interval, w.period, p.bar_time, p.open, p.high, p.low,
       CASE WHEN (isnan(p.close) OR p.close::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE p.close END AS close, p.volume
FROM (SELECT *, {_START} AS start FROM ({requests})) w
JOIN provider_bars p ON p.symbol = w.symbol AND p.interval = w.interval
WHERE p.fetched_at <= w.requested_at AND p.bar_time > w.start AND p.bar_time <= w.as_of
QUALIFY row_number() OVER (PARTITION BY w.request_id, p.bar_time ORDER BY p.fetched_at DESC) = 1
"""


# Valid requests with symbol, clamped period and as_of as UTC wall time.
VALID_REQUESTS_SQL = f"""
SELECT r.request_id, a.symbol, r.interval, {_CLAMP} AS period, r.requested_at,
       r.requested_at::TIMESTAMP AS as_of
FROM dashboard_requests r JOIN assets a ON a.label = r.asset_label
WHERE r.interval IN ('1d', '1h', '15m') AND r.period IN ('7d', '30d', '60d', '90d', '180d', '1y')
"""

REQUEST_BARS_SQL = _request_bars(VALID_REQUESTS_SQL)

CLAMP_PERIOD_SQL = f"""
SELECT request_id, interval, period, {_CLAMP} AS effective_period,
       coalesce({_CLAMP} <> period, false) AS clamped
FROM dashboard_requests r
"""

RESOLVE_ASSETS_SQL = """
SELECT r.request_id, r.asset_label, a.symbol, a.asset_class, a.market
FROM dashboard_requests r JOIN assets a ON a.label = r.asset_label
"""

SCAN_BARS_SQL = REQUEST_BARS_SQL

REQUIRE_BARS_SQL = f"""
WITH got AS (SELECT DISTINCT request_id FROM ({REQUEST_BARS_SQL}))
SELECT r.request_id,
       CASE WHEN r.interval IS NULL OR r.interval NOT IN ('1d', '1h', '15m') THEN 'invalid_interval'
            WHEN r.period IS NULL OR r.period NOT IN ('7d', '30d', '60d', '90d', '180d', '1y') THEN 'invalid_period'
            WHEN a.symbol IS NULL THEN 'unknown_asset'
            ELSE 'no_data' END AS reason,
       CASE WHEN r.interval IN ('1d', '1h', '15m') AND r.period IN ('7d', '30d', '60d', '90d', '180d', '1y')
            THEN a.symbol END AS symbol
FROM dashboard_requests r LEFT JOIN assets a ON a.label = r.asset_label
WHERE r.request_id NOT IN (SELECT request_id FROM got)
"""

_REQ_IND = indicator_cte(REQUEST_BARS_SQL, ["request_id"])

DASHBOARD_OVERVIEW_SQL = _REQ_IND + """
SELECT request_id, symbol, bar_time, close, prev_close, close - prev_close AS change,
       CASE WHEN prev_close <> 0 THEN (close - prev_close) / prev_close * 100 END AS change_pct,
       volume, sma_strict AS sma_20, ema_12, rsi_14,
       CASE WHEN ema_12 > sma_strict THEN 'Bullish' ELSE 'Bearish' END AS trend,
       CASE WHEN ema_12 > sma_strict THEN 'Momentum is positive' ELSE 'Momentum is weak' END AS momentum,
       CASE WHEN rsi_14 > 70 THEN 'Overbought' WHEN rsi_14 < 30 THEN 'Oversold' ELSE 'RSI neutral' END AS rsi_zone,
       CASE WHEN ema_12 > sma_strict THEN 'BUY' ELSE 'SELL' END AS signal
FROM ind WHERE is_last
"""

DASHBOARD_CHART_SQL = _REQ_IND + """
SELECT request_id, symbol, bar_time, open, high, low, close, sma_strict AS sma_20, ema_12 FROM ind
"""

_REQ_RULE = _REQ_IND + """
, want AS (
  SELECT *, CASE WHEN ema_12 > sma_strict THEN 1 WHEN ema_12 < sma_strict THEN 0 END AS target FROM ind
), pos AS (
  SELECT *, coalesce(last_value(target IGNORE NULLS) OVER (PARTITION BY request_id ORDER BY bar_time
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS position FROM want
), st AS (
  SELECT *, position - coalesce(lag(position) OVER (PARTITION BY request_id ORDER BY bar_time), 0) AS step FROM pos
), rule AS (
  SELECT *, last_value(CASE WHEN step = 1 THEN close END IGNORE NULLS) OVER (PARTITION BY request_id ORDER BY bar_time
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS entry_price
  FROM st
)
"""

DASHBOARD_BACKTEST_SQL = _REQ_RULE + """
SELECT request_id, symbol, 10000 + coalesce(sum(CASE WHEN step = -1 THEN close - entry_price END), 0) AS final_balance,
       count(CASE WHEN step = -1 THEN 1 END) AS trades
FROM rule GROUP BY request_id, symbol
"""

CACHE_REFRESHES_SQL = f"""
WITH RECURSIVE v AS (
  SELECT symbol, interval, period, request_id, epoch_us(requested_at) AS t,
         row_number() OVER (PARTITION BY symbol, interval, period ORDER BY requested_at, request_id) AS rn
  FROM ({VALID_REQUESTS_SQL})
), walk AS (
  SELECT symbol, interval, period, rn, t AS last_fetch, 1 AS fetches FROM v WHERE rn = 1
  UNION ALL
  SELECT v.symbol, v.interval, v.period, v.rn,
         CASE WHEN v.t >= w.last_fetch + 300000000 THEN v.t ELSE w.last_fetch END,
         w.fetches + CASE WHEN v.t >= w.last_fetch + 300000000 THEN 1 ELSE 0 END
  FROM walk w JOIN v ON v.symbol = w.symbol AND v.interval = w.interval AND v.period = w.period AND v.rn = w.rn + 1
)
SELECT symbol, interval, period AS effective_period, max(rn) AS requests, max(fetches) AS fetches,
       (max(rn) - max(fetches)) / max(rn) AS hit_rate
FROM walk GROUP BY symbol, interval, period
"""

POPULAR_ASSETS_SQL = """
WITH per_day AS (
  SELECT (r.requested_at::TIMESTAMP)::DATE AS day, a.symbol, count(*) AS requests,
         count(DISTINCT r.session_id) AS sessions
  FROM dashboard_requests r JOIN assets a ON a.label = r.asset_label
  GROUP BY 1, 2
)
SELECT day, rank::INTEGER AS rank, symbol, requests, sessions FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY requests DESC, symbol COLLATE "C") AS rank FROM per_day
) WHERE rank <= 5
"""

_SWEEP_REQUESTS = f"""
SELECT a.symbol || '|' || c.interval || '|' || c.period AS request_id, a.symbol, c.interval,
       CASE WHEN c.interval IN ('1h', '15m') AND c.period NOT IN ('7d', '30d', '60d') THEN '60d' ELSE c.period END AS period,
       c.period AS requested_period,
       ((SELECT max(bar_time) FROM provider_bars) + INTERVAL 1 DAY)::TIMESTAMPTZ AS requested_at,
       (SELECT max(bar_time) FROM provider_bars) + INTERVAL 1 DAY AS as_of
FROM assets a,
     (SELECT * FROM (VALUES ('1d'), ('1h'), ('15m')) i(interval), (VALUES ('7d'), ('30d'), ('60d'), ('90d'), ('180d'), ('1y')) p(period)) c
"""

_SWEEP_IND = indicator_cte(_request_bars(_SWEEP_REQUESTS), ["request_id"])

PERIOD_SWEEP_BACKTEST_SQL = _SWEEP_IND + f"""
, want AS (
  SELECT *, CASE WHEN ema_12 > sma_strict THEN 1 WHEN ema_12 < sma_strict THEN 0 END AS target FROM ind
), pos AS (
  SELECT *, coalesce(last_value(target IGNORE NULLS) OVER (PARTITION BY request_id ORDER BY bar_time
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS position FROM want
), st AS (
  SELECT *, position - coalesce(lag(position) OVER (PARTITION BY request_id ORDER BY bar_time), 0) AS step FROM pos
), rule AS (
  SELECT *, last_value(CASE WHEN step = 1 THEN close END IGNORE NULLS) OVER (PARTITION BY request_id ORDER BY bar_time
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS entry_price
  FROM st
), res AS (
  SELECT request_id, count(*) AS bars,
         10000 + coalesce(sum(CASE WHEN step = -1 THEN close - entry_price END), 0) AS final_balance,
         count(CASE WHEN step = -1 THEN 1 END) AS trades
  FROM rule GROUP BY request_id
)
SELECT s.symbol, s.interval, s.requested_period AS period, s.period AS effective_period,
       coalesce(r.bars, 0) AS bars, coalesce(r.final_balance, 10000) AS final_balance, coalesce(r.trades, 0) AS trades
FROM ({_SWEEP_REQUESTS}) s LEFT JOIN res r USING (request_id)
"""

MARKET_SCANNER_SQL = f"""
SELECT o.symbol, a.label, a.market, a.currency, o.bar_time, o.close, o.rsi_14, o.rsi_zone, o.trend, o.signal
FROM ({OVERVIEW_SQL}) o JOIN assets a ON a.symbol = o.symbol
WHERE o.rsi_zone IN ('Overbought', 'Oversold')
"""
