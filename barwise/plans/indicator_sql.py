"""Reference SQL (DuckDB dialect) for the indicator jobs.

The Spark jobs are tested against these statements, run by DuckDB over the
same Parquet tables registered as views under their table names.  They state
the rules in a second, independent form: smoothing is a recursive walk over
bar positions instead of a carried fold over Arrow batches.
"""

from __future__ import annotations

# Smoothing weights: EMA spans 12 and 26, MACD signal span 9, RSI a = 1/14.
A12 = "(2.0 / 13)"
A26 = "(2.0 / 27)"
A9 = "(2.0 / 10)"
A14 = "(1.0 / 14)"


def _step(prev: str, x: str, gap: str, a: str) -> str:
    """One smoothing step: seed, repeat on missing, keep on equal, else the
    gap-weighted mean of previous value and input."""
    w = f"pow(1 - {a}, {gap} + 1)"
    return (
        f"CASE WHEN {x} IS NULL THEN {prev} WHEN {prev} IS NULL THEN {x} "
        f"WHEN {x} = {prev} THEN {prev} "
        f"ELSE ({w} * {prev} + {a} * {x}) / ({w} + {a}) END"
    )


def indicator_cte(source: str, key: list[str], time_col: str = "bar_time", with_keyword: bool = True) -> str:
    """WITH clause defining view ``ind``: every row of ``source`` (one row
    per key and time, column ``close``) plus n, prev_close, the rolling
    means, bands and the exponential family."""
    k = ", ".join(key)
    on = " AND ".join(f"t.{c} IS NOT DISTINCT FROM s.{c}" for c in key)
    kt = ", ".join(f"t.{c}" for c in key)
    head = "WITH RECURSIVE\n" if with_keyword else ""
    return head + f"""
src AS ({source}),
seq AS (
  SELECT *, row_number() OVER w AS n,
         lag(close) OVER w AS prev_close,
         count(close) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS present,
         lead({time_col}) OVER w IS NULL AS is_last
  FROM src WINDOW w AS (PARTITION BY {k} ORDER BY {time_col})
),
steps AS (
  SELECT *, greatest(coalesce(close - prev_close, 0), 0) AS gain,
            greatest(coalesce(prev_close - close, 0), 0) AS loss
  FROM seq
),
smooth AS (
  SELECT {k}, n, close AS e12, close AS e26, 0 AS gap,
         NULL::DOUBLE AS sig, 0 AS sgap, 0 AS mobs, gain AS up, loss AS down
  FROM steps WHERE n = 1
  UNION ALL
  SELECT {k}, n, e12, e26, gap,
         {_step("psig", "macd", "psgap", A9)} AS sig,
         CASE WHEN macd IS NULL THEN psgap + 1 ELSE 0 END AS sgap,
         pmobs + CASE WHEN macd IS NULL THEN 0 ELSE 1 END AS mobs,
         {_step("pup", "gain", "0", A14)} AS up,
         {_step("pdown", "loss", "0", A14)} AS down
  FROM (
    SELECT *, CASE WHEN present >= 26 THEN e12 - e26 END AS macd
    FROM (
      SELECT {kt}, t.n, t.present, t.gain, t.loss,
             {_step("s.e12", "t.close", "s.gap", A12)} AS e12,
             {_step("s.e26", "t.close", "s.gap", A26)} AS e26,
             CASE WHEN t.close IS NULL THEN s.gap + 1 ELSE 0 END AS gap,
             s.sig AS psig, s.sgap AS psgap, s.mobs AS pmobs, s.up AS pup, s.down AS pdown
      FROM smooth s JOIN steps t ON {on} AND t.n = s.n + 1
    ) q1
  ) q2
),
ind AS (
  SELECT t.*,
    CASE WHEN count(t.close) OVER w20 = 20 THEN
      CASE WHEN min(t.close) OVER w20 = max(t.close) OVER w20 THEN t.close ELSE avg(t.close) OVER w20 END
    END AS sma_strict,
    CASE WHEN min(t.close) OVER w20 = max(t.close) OVER w20 THEN min(t.close) OVER w20
         ELSE avg(t.close) OVER w20 END AS sma_20,
    CASE WHEN min(t.close) OVER w50 = max(t.close) OVER w50 THEN min(t.close) OVER w50
         ELSE avg(t.close) OVER w50 END AS sma_50,
    CASE WHEN count(t.close) OVER w20 = 20 THEN stddev_pop(t.close) OVER w20 END AS sigma_20,
    s.e12 AS ema_12, s.e26 AS ema_26,
    CASE WHEN t.present >= 26 THEN s.e12 - s.e26 END AS macd,
    CASE WHEN s.mobs >= 9 THEN s.sig END AS macd_signal,
    CASE WHEN t.n >= 14 THEN CASE WHEN s.down = 0 THEN 100.0
         ELSE 100.0 - 100.0 / (1 + s.up / s.down) END END AS rsi_14
  FROM steps t JOIN smooth s ON {on} AND t.n = s.n
  WINDOW w20 AS (PARTITION BY {", ".join("t." + c for c in key)} ORDER BY t.{time_col} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
         w50 AS (PARTITION BY {", ".join("t." + c for c in key)} ORDER BY t.{time_col} ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
)
"""


# Current daily bars: latest fetch per (symbol, bar_time), NaN close as NULL.
# (NaN is also tested through its text form: DuckDB's isnan misses some
# NaN values read from Parquet.)
DAILY_BARS_SQL = """
SELECT symbol, bar_time, open, high, low,
       CASE WHEN (isnan(close) OR close::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE close END AS close, adj_close, volume
FROM provider_bars WHERE interval = '1d'
QUALIFY row_number() OVER (PARTITION BY symbol, bar_time ORDER BY fetched_at DESC) = 1
"""

DAILY_INDICATORS_CTE = indicator_cte(DAILY_BARS_SQL, ["symbol"])

SMA_STRICT_SQL = DAILY_INDICATORS_CTE + "SELECT symbol, bar_time, close, sma_strict AS sma_20 FROM ind"
SMA_20_SQL = DAILY_INDICATORS_CTE + "SELECT symbol, bar_time, close, sma_20 FROM ind"
SMA_50_SQL = DAILY_INDICATORS_CTE + "SELECT symbol, bar_time, close, sma_50 FROM ind"
EMA_12_SQL = DAILY_INDICATORS_CTE + "SELECT symbol, bar_time, close, ema_12 FROM ind"
EMA_26_SQL = DAILY_INDICATORS_CTE + "SELECT symbol, bar_time, close, ema_26 FROM ind"
MACD_SQL = DAILY_INDICATORS_CTE + "SELECT symbol, bar_time, macd FROM ind"
MACD_SIGNAL_SQL = DAILY_INDICATORS_CTE + "SELECT symbol, bar_time, macd, macd_signal FROM ind"
MACD_HIST_SQL = DAILY_INDICATORS_CTE + "SELECT symbol, bar_time, macd - macd_signal AS macd_hist FROM ind"
RSI_14_SQL = DAILY_INDICATORS_CTE + "SELECT symbol, bar_time, close, rsi_14 FROM ind"
BB_M_SQL = DAILY_INDICATORS_CTE + "SELECT symbol, bar_time, sma_strict AS bb_m FROM ind"
BB_H_SQL = DAILY_INDICATORS_CTE + "SELECT symbol, bar_time, sma_strict + 2 * sigma_20 AS bb_h FROM ind"
BB_L_SQL = DAILY_INDICATORS_CTE + "SELECT symbol, bar_time, sma_strict - 2 * sigma_20 AS bb_l FROM ind"

LATEST_BAR_SQL = DAILY_INDICATORS_CTE + """
SELECT symbol, bar_time, close, volume, ema_12, sma_strict AS sma_20, rsi_14 FROM ind WHERE is_last
"""

CHART_SERIES_SQL = DAILY_INDICATORS_CTE + """
SELECT symbol, bar_time, open, high, low, close, sma_strict AS sma_20, ema_12 FROM ind
"""

TREND_LABEL_SQL = DAILY_INDICATORS_CTE + """
SELECT symbol, bar_time, ema_12, sma_strict AS sma_20,
       CASE WHEN ema_12 > sma_strict THEN 'Bullish' ELSE 'Bearish' END AS trend
FROM ind
"""

MOMENTUM_LABEL_SQL = DAILY_INDICATORS_CTE + """
SELECT symbol, bar_time,
       CASE WHEN ema_12 > sma_strict THEN 'Bullish' ELSE 'Bearish' END AS trend,
       CASE WHEN ema_12 > sma_strict THEN 'Momentum is positive' ELSE 'Momentum is weak' END AS momentum
FROM ind
"""

RSI_ZONE_SQL = DAILY_INDICATORS_CTE + """
SELECT symbol, bar_time, rsi_14,
       CASE WHEN rsi_14 > 70 THEN 'Overbought' WHEN rsi_14 < 30 THEN 'Oversold' ELSE 'RSI neutral' END AS rsi_zone
FROM ind
"""

TRADE_SIGNAL_SQL = DAILY_INDICATORS_CTE + """
SELECT symbol, bar_time, ema_12, sma_strict AS sma_20,
       CASE WHEN ema_12 > sma_strict THEN 'BUY' ELSE 'SELL' END AS signal
FROM ind
"""

SIGNAL_CHANGES_SQL = DAILY_INDICATORS_CTE + """
, sig AS (
  SELECT symbol, bar_time, ema_12, sma_strict AS sma_20,
         CASE WHEN ema_12 > sma_strict THEN 'BUY' ELSE 'SELL' END AS signal
  FROM ind
), flips AS (
  SELECT *, lag(signal) OVER (PARTITION BY symbol ORDER BY bar_time) AS prev_signal FROM sig
)
SELECT symbol, bar_time, signal, prev_signal, ema_12, sma_20 FROM flips
WHERE prev_signal IS NOT NULL AND signal <> prev_signal
"""

PREV_CLOSE_SQL = DAILY_INDICATORS_CTE + "SELECT symbol, bar_time, close, prev_close FROM ind"
PRICE_CHANGE_SQL = DAILY_INDICATORS_CTE + "SELECT symbol, bar_time, close - prev_close AS change FROM ind"
PRICE_CHANGE_PCT_SQL = DAILY_INDICATORS_CTE + """
SELECT symbol, bar_time,
       CASE WHEN prev_close <> 0 THEN (close - prev_close) / prev_close * 100 END AS change_pct
FROM ind
"""
BAR_INDEX_SQL = DAILY_INDICATORS_CTE + "SELECT symbol, bar_time, n - 1 AS idx FROM ind"

OVERVIEW_SQL = DAILY_INDICATORS_CTE + """
SELECT symbol, bar_time, close, prev_close, close - prev_close AS change,
       CASE WHEN prev_close <> 0 THEN (close - prev_close) / prev_close * 100 END AS change_pct,
       volume, sma_strict AS sma_20, ema_12, rsi_14,
       CASE WHEN ema_12 > sma_strict THEN 'Bullish' ELSE 'Bearish' END AS trend,
       CASE WHEN ema_12 > sma_strict THEN 'Momentum is positive' ELSE 'Momentum is weak' END AS momentum,
       CASE WHEN rsi_14 > 70 THEN 'Overbought' WHEN rsi_14 < 30 THEN 'Oversold' ELSE 'RSI neutral' END AS rsi_zone,
       CASE WHEN ema_12 > sma_strict THEN 'BUY' ELSE 'SELL' END AS signal,
       '$' || printf('%.2f', close) AS price_text,
       printf('%.2f', CASE WHEN prev_close <> 0 THEN (close - prev_close) / prev_close * 100 END) || '%' AS change_pct_text,
       format('{:,}', trunc(volume)::BIGINT) AS volume_text
FROM ind WHERE is_last
"""
