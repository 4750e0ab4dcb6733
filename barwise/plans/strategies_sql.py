"""Reference SQL (DuckDB dialect) for the strategy jobs."""

from __future__ import annotations

from barwise.plans.backtest_sql import _rule
from barwise.plans.features_sql import CURRENT_BARS_SQL
from barwise.plans.indicator_sql import DAILY_INDICATORS_CTE, indicator_cte
from barwise.plans.ticks_sql import CLEAN_PRINTS_SQL

SIGNAL_FILLS_SQL = _rule(indicator_cte(f"SELECT * FROM ({CURRENT_BARS_SQL}) WHERE interval = '15m'", ["symbol"])) + f"""
, prints AS (SELECT symbol, ts::TIMESTAMP AS ts, print_id, price FROM ({CLEAN_PRINTS_SQL})),
signals AS (
  SELECT symbol, bar_time, CASE WHEN step = 1 THEN 'BUY' ELSE 'SELL' END AS side, close,
         bar_time + INTERVAL 15 MINUTE AS known_at
  FROM rule WHERE step <> 0
), matched AS (
  SELECT s.*, p.ts, p.price FROM signals s LEFT JOIN prints p ON p.symbol = s.symbol AND p.ts >= s.known_at
  WHERE s.known_at BETWEEN (SELECT min(ts) FROM prints) AND (SELECT max(ts) FROM prints)
  QUALIFY row_number() OVER (PARTITION BY s.symbol, s.bar_time ORDER BY p.ts, p.print_id) = 1
)
SELECT symbol, bar_time, side, close, ts AS fill_time, price AS fill_price,
       (epoch_us(ts) - epoch_us(known_at)) / 1000000.0 AS wait_seconds,
       CASE WHEN close <> 0 THEN (price - close) / close * 100 END AS slippage_pct
FROM matched
"""

_SO_FAR = "(PARTITION BY symbol, rule ORDER BY bar_time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
_BEFORE = "(PARTITION BY symbol, rule ORDER BY bar_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"

# Each rule's bars with its position after and before the bar and its earnings.
_WALKED = f"""
placed AS (
  SELECT *, coalesce(last_value(want IGNORE NULLS) OVER {_SO_FAR}, 0) AS position,
         last_value(close IGNORE NULLS) OVER {_SO_FAR} AS price,
         last_value(close IGNORE NULLS) OVER {_BEFORE} AS price_before
  FROM wanted
), stepped AS (
  SELECT *, coalesce(lag(position) OVER (PARTITION BY symbol, rule ORDER BY bar_time), 0) AS before FROM placed
), walked AS (
  SELECT *, CASE WHEN before = 1 THEN coalesce(close - price_before, 0) ELSE 0 END AS earned FROM stepped
)
"""

STRATEGY_REPORT_SQL = DAILY_INDICATORS_CTE + f"""
, wanted AS (
  SELECT symbol, bar_time, close, 'crossover' AS rule,
         CASE WHEN ema_12 > sma_strict THEN 1 WHEN ema_12 < sma_strict THEN 0 END AS want FROM ind
  UNION ALL
  SELECT symbol, bar_time, close, 'rsi', CASE WHEN rsi_14 < 30 THEN 1 WHEN rsi_14 > 70 THEN 0 END FROM ind
  UNION ALL
  SELECT symbol, bar_time, close, 'hold', CASE WHEN close IS NOT NULL THEN 1 END FROM ind
), {_WALKED}, valued AS (
  SELECT *, 10000 + sum(earned) OVER {_SO_FAR} AS equity,
         last_value(CASE WHEN position = 1 AND before = 0 THEN price END IGNORE NULLS) OVER {_SO_FAR} AS bought
  FROM walked
), peaks AS (
  SELECT *, max(equity) OVER {_SO_FAR} AS peak, position = 0 AND before = 1 AS sold FROM valued
)
SELECT symbol, rule, round(10000 + sum(earned), 6) AS final_equity, count(CASE WHEN sold THEN 1 END) AS trades,
       avg(CASE WHEN sold THEN CASE WHEN price > bought THEN 1.0 ELSE 0.0 END END) AS win_rate,
       round(max(peak - equity), 6) AS max_drawdown, avg(CASE WHEN close IS NOT NULL THEN position END) AS exposure
FROM peaks GROUP BY symbol, rule HAVING count(close) > 0
"""

WALK_FORWARD_BACKTEST_SQL = DAILY_INDICATORS_CTE + f"""
, means AS (
  SELECT symbol, bar_time, close, ema_12, ema_26, sma_strict AS sma_20,
         CASE WHEN count(close) OVER w = 50 THEN
           CASE WHEN min(close) OVER w = max(close) OVER w THEN close ELSE avg(close) OVER w END END AS sma_50
  FROM ind WINDOW w AS (PARTITION BY symbol ORDER BY bar_time ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
), wanted AS (
  SELECT symbol, bar_time, close, span, sma, span * 100 + sma AS rule,
         CASE WHEN fast > slow THEN 1 WHEN fast < slow THEN 0 END AS want
  FROM (
    SELECT *, 12 AS span, 20 AS sma, ema_12 AS fast, sma_20 AS slow FROM means UNION ALL
    SELECT *, 12, 50, ema_12, sma_50 FROM means UNION ALL
    SELECT *, 26, 20, ema_26, sma_20 FROM means UNION ALL
    SELECT *, 26, 50, ema_26, sma_50 FROM means
  )
), {_WALKED}, quarters AS (
  SELECT symbol, date_trunc('quarter', bar_time)::DATE AS quarter, span, sma, sum(earned) AS profit
  FROM walked WHERE close IS NOT NULL GROUP BY ALL
), folds AS (
  SELECT *, round(sum(profit) OVER (PARTITION BY symbol, span, sma ORDER BY quarter
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 6) AS train FROM quarters
)
SELECT f.symbol, f.quarter, f.span AS ema_span, f.sma AS sma_window, f.train AS train_profit,
       round(f.profit, 6) AS test_profit, round(d.profit, 6) AS default_profit
FROM folds f JOIN quarters d ON d.symbol = f.symbol AND d.quarter = f.quarter AND d.span = 12 AND d.sma = 20
WHERE f.train IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY f.symbol, f.quarter ORDER BY f.train DESC, f.span, f.sma) = 1
"""
