"""Reference SQL (DuckDB dialect) for the daily bar table jobs that need no
smoothing.  Tables are registered as views under their names."""

from __future__ import annotations

from barwise.plans.indicator_sql import DAILY_BARS_SQL

DAILY_BARS_TABLE_SQL = DAILY_BARS_SQL

_DAILY = f"WITH daily AS ({DAILY_BARS_SQL})\n"

LAST_BARS_SQL = _DAILY + """
SELECT symbol, bar_time, pos::INTEGER AS pos, close FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY bar_time DESC) AS pos FROM daily
) WHERE pos <= 2
"""

SORT_BARS_SQL = _DAILY + """
SELECT row_number() OVER (ORDER BY symbol COLLATE "C", bar_time) AS seq, symbol, bar_time, close
FROM daily ORDER BY seq
"""

DROP_INCOMPLETE_SQL = _DAILY + """
SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY bar_time) - 1 AS idx FROM (
  SELECT symbol, bar_time, open, high, low, close, adj_close, volume FROM daily
  WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
    AND adj_close IS NOT NULL AND volume IS NOT NULL
)
"""

FORMAT_VOLUME_SQL = _DAILY + """
SELECT symbol, bar_time, volume, format('{:,}', volume) AS volume_text FROM daily
"""

FORMAT_MONEY_SQL = _DAILY + """
SELECT symbol, bar_time, close, '$' || printf('%.2f', close) AS close_text FROM daily
"""

FORMAT_PERCENT_SQL = _DAILY + """
, chg AS (
  SELECT symbol, bar_time, close, lag(close) OVER (PARTITION BY symbol ORDER BY bar_time) AS prev_close FROM daily
)
SELECT symbol, bar_time, change_pct, printf('%.2f', change_pct) || '%' AS change_pct_text FROM (
  SELECT symbol, bar_time,
         CASE WHEN prev_close <> 0 THEN (close - prev_close) / prev_close * 100 END AS change_pct
  FROM chg
)
"""

SELECT_CRYPTO_SYMBOLS_SQL = _DAILY + """
SELECT symbol, bar_time, open, high, low, close, volume FROM daily
WHERE symbol IN (SELECT symbol FROM assets WHERE asset_class = 'crypto')
"""

TRAILING_90D_SQL = _DAILY + """
SELECT symbol, bar_time, open, high, low, close, volume FROM daily
WHERE bar_time > (SELECT max(bar_time) FROM daily) - INTERVAL 90 DAY
  AND bar_time <= (SELECT max(bar_time) FROM daily)
"""
