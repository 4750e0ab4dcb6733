"""Reference SQL (DuckDB dialect) for the feature table jobs."""

from __future__ import annotations

from barwise.plans.indicator_sql import DAILY_BARS_SQL, DAILY_INDICATORS_CTE, indicator_cte
from barwise.plans.landing_sql import FEATURES

_COMPLETE = """
WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL
  AND sma_20 IS NOT NULL AND sma_50 IS NOT NULL AND ema_12 IS NOT NULL AND ema_26 IS NOT NULL
  AND macd IS NOT NULL AND macd_signal IS NOT NULL AND rsi_14 IS NOT NULL AND sigma_20 IS NOT NULL
  AND sma_strict IS NOT NULL
"""

# Current bars of every (symbol, interval) series.
CURRENT_BARS_SQL = """
SELECT symbol, interval, bar_time, open, high, low,
       CASE WHEN (isnan(close) OR close::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE close END AS close, volume
FROM provider_bars
QUALIFY row_number() OVER (PARTITION BY symbol, interval, bar_time ORDER BY fetched_at DESC) = 1
"""

FEATURE_TABLE_SQL = indicator_cte(CURRENT_BARS_SQL, ["symbol", "interval"]) + f"""
SELECT symbol, interval, bar_time, open, high, low, close, volume, {FEATURES} FROM ind
""" + _COMPLETE

SIGNAL_INDICATORS_SQL = indicator_cte(CURRENT_BARS_SQL, ["symbol", "interval"]) + """
SELECT symbol, interval, bar_time, close, sma_strict AS sma_20, ema_12, rsi_14 FROM ind
"""

DAILY_FEATURE_TABLE_SQL = DAILY_INDICATORS_CTE + f"""
SELECT symbol, bar_time, open, high, low, close, volume, {FEATURES} FROM ind
""" + _COMPLETE

FIRST_BARS_SQL = DAILY_INDICATORS_CTE + f"""
, feats AS (SELECT symbol, bar_time, close, rsi_14, macd FROM ind {_COMPLETE})
SELECT symbol, bar_time, idx, close, rsi_14, macd FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY bar_time) - 1 AS idx FROM feats
) WHERE idx < 5
"""

_RECENT = f"""
SELECT d.* FROM ({DAILY_BARS_SQL}) d
WHERE d.bar_time > (SELECT max(bar_time) FROM provider_bars WHERE interval = '1d') - INTERVAL 180 DAY
  AND d.bar_time <= (SELECT max(bar_time) FROM provider_bars WHERE interval = '1d')
  AND d.symbol IN (
    SELECT symbol FROM assets
    WHERE 'landing/daily/' || replace(symbol, '.', '_') || '_history.csv' NOT IN (SELECT file_path FROM bar_csv_lines))
"""

FEATURES_FROM_PROVIDER_SQL = indicator_cte(_RECENT, ["symbol"]) + f"""
SELECT symbol, bar_time, open, high, low, close, volume, {FEATURES} FROM ind
""" + _COMPLETE
