"""Reference SQL (DuckDB dialect) for the crossover backtest jobs."""

from __future__ import annotations

from barwise.plans.features_sql import CURRENT_BARS_SQL
from barwise.plans.indicator_sql import DAILY_INDICATORS_CTE, indicator_cte


def _rule(indicators: str, key: str = "symbol") -> str:
    """View ``rule``: the crossover rule walked over each series of ``ind``."""
    return indicators + f"""
, want AS (
  SELECT *, CASE WHEN ema_12 > sma_strict THEN 1 WHEN ema_12 < sma_strict THEN 0 END AS target FROM ind
), pos AS (
  SELECT *, coalesce(last_value(target IGNORE NULLS) OVER (PARTITION BY {key} ORDER BY bar_time
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS position FROM want
), steps2 AS (
  SELECT *, position - coalesce(lag(position) OVER (PARTITION BY {key} ORDER BY bar_time), 0) AS step FROM pos
), rule AS (
  SELECT *, last_value(CASE WHEN step = 1 THEN close END IGNORE NULLS) OVER (PARTITION BY {key} ORDER BY bar_time
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS entry_price,
            last_value(CASE WHEN step = 1 THEN bar_time END IGNORE NULLS) OVER (PARTITION BY {key} ORDER BY bar_time
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS entry_time
  FROM steps2
)
"""


_RULE = _rule(DAILY_INDICATORS_CTE)

POSITION_SQL = _RULE + "SELECT symbol, bar_time, position::INTEGER AS position FROM rule"
ENTRY_PRICE_SQL = _RULE + "SELECT symbol, bar_time, entry_price FROM rule"
TRADE_PNL_SQL = _RULE + "SELECT symbol, bar_time, close - entry_price AS pnl FROM rule WHERE step = -1"
CROSSOVER_BACKTEST_SQL = _RULE + """
SELECT symbol, 10000 + coalesce(sum(CASE WHEN step = -1 THEN close - entry_price END), 0) AS final_balance,
       count(CASE WHEN step = -1 THEN 1 END) AS trades
FROM rule GROUP BY symbol
"""
FINAL_BALANCE_SQL = _RULE + """
SELECT symbol, 10000 + coalesce(sum(CASE WHEN step = -1 THEN close - entry_price END), 0) AS final_balance
FROM rule GROUP BY symbol
"""
_TRADES = """
       entry_time, entry_price,
       CASE WHEN step = -1 THEN bar_time END AS exit_time,
       CASE WHEN step = -1 THEN close END AS exit_price,
       CASE WHEN step = -1 THEN close - entry_price END AS pnl
FROM rule WHERE step = -1 OR (is_last AND position = 1)
"""
TRADE_LIST_SQL = _RULE + "SELECT symbol," + _TRADES

_INTRADAY_BARS = f"SELECT * FROM ({CURRENT_BARS_SQL}) WHERE interval IN ('1h', '15m')"
TRADE_LIST_INTRADAY_SQL = (
    _rule(indicator_cte(_INTRADAY_BARS, ["symbol", "interval"]), "symbol, interval")
    + "SELECT symbol, interval," + _TRADES
)
BACKTEST_LEADERBOARD_SQL = _RULE + """
, bal AS (
  SELECT symbol, 10000 + coalesce(sum(CASE WHEN step = -1 THEN close - entry_price END), 0) AS final_balance,
         count(CASE WHEN step = -1 THEN 1 END) AS trades
  FROM rule GROUP BY symbol
), ranked AS (
  SELECT a.market, row_number() OVER (PARTITION BY a.market ORDER BY b.final_balance DESC, b.symbol COLLATE "C") AS rank,
         b.symbol, b.final_balance, b.trades
  FROM bal b JOIN assets a ON a.symbol = b.symbol
)
SELECT market, rank::INTEGER AS rank, symbol, final_balance, trades FROM ranked WHERE rank <= 10
"""
