"""Reference SQL (DuckDB dialect) for the jobs that compare symbols."""

from __future__ import annotations

from barwise.plans.backtest_sql import _RULE
from barwise.plans.features_sql import CURRENT_BARS_SQL
from barwise.plans.indicator_sql import PRICE_CHANGE_PCT_SQL

BACKFILL_PLAN_SQL = f"""
WITH bars AS (SELECT b.symbol, b.interval, b.bar_time, b.close, a.market FROM ({CURRENT_BARS_SQL}) b JOIN assets a USING (symbol)),
calendar AS (SELECT DISTINCT market, interval, bar_time FROM bars),
spans AS (SELECT symbol, market, interval, min(bar_time) AS lo, max(bar_time) AS hi FROM bars GROUP BY ALL),
expected AS (
  SELECT s.symbol, s.interval, c.bar_time, b.close IS NULL AS missing,
         row_number() OVER (PARTITION BY s.symbol, s.interval ORDER BY c.bar_time) AS n
  FROM spans s JOIN calendar c ON c.market = s.market AND c.interval = s.interval AND c.bar_time BETWEEN s.lo AND s.hi
  LEFT JOIN bars b ON b.symbol = s.symbol AND b.interval = s.interval AND b.bar_time = c.bar_time
), runs AS (
  SELECT *, n - row_number() OVER (PARTITION BY symbol, interval ORDER BY bar_time) AS run FROM expected WHERE missing
)
SELECT symbol, interval, min(bar_time) AS from_time, max(bar_time) AS to_time, count(*) AS missing_bars
FROM runs GROUP BY symbol, interval, run
"""

ASSET_CORRELATIONS_SQL = f"""
WITH changes AS MATERIALIZED (
  SELECT c.*, a.market FROM ({PRICE_CHANGE_PCT_SQL}) c JOIN assets a USING (symbol) WHERE change_pct IS NOT NULL
)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, a.market, count(*) AS days,
       greatest(-1, least(1, corr(a.change_pct, b.change_pct))) AS correlation
FROM changes a JOIN changes b ON a.market = b.market AND a.bar_time = b.bar_time AND a.symbol < b.symbol
GROUP BY ALL
HAVING min(a.change_pct) < max(a.change_pct) AND min(b.change_pct) < max(b.change_pct)
"""


def _suspects(source: str) -> str:
    """CTEs ``closes`` and ``medians`` of the bars in ``source`` with a close."""
    return f"""
closes AS MATERIALIZED (SELECT * FROM ({source}) WHERE close IS NOT NULL),
medians AS (
  SELECT *, median(close) OVER (w ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS before,
         median(close) OVER (w ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING) AS after
  FROM closes WINDOW w AS (PARTITION BY symbol, interval ORDER BY bar_time)
)"""


_SUSPECT = "((close > 2 * before AND close > 2 * after) OR (close < before / 2 AND close < after / 2))"

SUSPECT_BARS_SQL = f"""
WITH {_suspects(CURRENT_BARS_SQL)}
SELECT symbol, interval, bar_time, close, before, after FROM medians WHERE {_SUSPECT}
"""

PORTFOLIO_BACKTEST_SQL = _RULE + f"""
, {_suspects("SELECT r.symbol, a.market, '1d' AS interval, bar_time, close, position FROM rule r JOIN assets a USING (symbol)")},
clean AS (
  SELECT *, close / lag(close) OVER w - 1 AS gain, lag(position) OVER w AS held
  FROM medians WHERE close > 0 AND NOT coalesce({_SUSPECT}, false) WINDOW w AS (PARTITION BY symbol ORDER BY bar_time)
), days AS (
  SELECT market, bar_time, count(CASE WHEN held = 1 THEN 1 END) AS held,
         1 + coalesce(avg(CASE WHEN held = 1 THEN gain END), 0) AS signal, 1 + avg(gain) AS hold
  FROM clean WHERE gain IS NOT NULL GROUP BY market, bar_time
)
SELECT market, bar_time, held, 10000 * exp(sum(ln(signal)) OVER w) AS signal_equity, 10000 * exp(sum(ln(hold)) OVER w) AS hold_equity
FROM days WINDOW w AS (PARTITION BY market ORDER BY bar_time)
"""
