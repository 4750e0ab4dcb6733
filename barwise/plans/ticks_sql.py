"""Reference SQL (DuckDB dialect) for the trade-print jobs."""

from __future__ import annotations

from barwise.plans.indicator_sql import DAILY_BARS_SQL

# Valid prints once per print_id, symbols trimmed and upper-cased.
CLEAN_PRINTS_SQL = """
SELECT print_id, upper(trim(symbol)) AS symbol, ts, price, size, venue, received_at
FROM trade_prints
WHERE ts IS NOT NULL AND price IS NOT NULL AND NOT (isnan(price) OR price::VARCHAR IN ('nan', '-nan')) AND price > 0
  AND size IS NOT NULL AND NOT (isnan(size) OR size::VARCHAR IN ('nan', '-nan')) AND size > 0
QUALIFY row_number() OVER (PARTITION BY print_id ORDER BY received_at) = 1
"""

PRINT_QUARANTINE_SQL = """
SELECT DISTINCT print_id,
       CASE WHEN ts IS NULL THEN 'null_ts'
            WHEN price IS NULL OR (isnan(price) OR price::VARCHAR IN ('nan', '-nan')) OR price <= 0 THEN 'bad_price'
            WHEN size IS NULL OR (isnan(size) OR size::VARCHAR IN ('nan', '-nan')) OR size <= 0 THEN 'bad_size' END AS reason
FROM trade_prints
WHERE ts IS NULL OR price IS NULL OR (isnan(price) OR price::VARCHAR IN ('nan', '-nan')) OR price <= 0 OR size IS NULL OR (isnan(size) OR size::VARCHAR IN ('nan', '-nan')) OR size <= 0
"""


def _resample(seconds: int) -> str:
    return f"""
SELECT symbol, make_timestamp((epoch_us(ts) // {seconds * 1_000_000}) * {seconds * 1_000_000}) AS bar_time,
       arg_min(price, (ts, print_id)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (ts, print_id)) AS close, sum(size) AS volume, count(*) AS trades
FROM ({CLEAN_PRINTS_SQL}) GROUP BY 1, 2
"""


RESAMPLE_BARS_15M_SQL = _resample(15 * 60)
RESAMPLE_BARS_1H_SQL = _resample(60 * 60)
RESAMPLE_BARS_1D_SQL = _resample(24 * 60 * 60)

VOLUME_PROFILE_SQL = f"""
SELECT symbol, bar_time::DATE AS day, bar_time, volume,
       volume / sum(volume) OVER (PARTITION BY symbol, bar_time::DATE) AS share
FROM (
  SELECT symbol, make_timestamp((epoch_us(ts) // 900000000) * 900000000) AS bar_time, sum(size) AS volume
  FROM ({CLEAN_PRINTS_SQL}) WHERE NOT isinf(size) GROUP BY 1, 2
)
"""

BAR_RECONCILIATION_SQL = f"""
WITH t AS ({RESAMPLE_BARS_1D_SQL}),
p AS (
  SELECT * FROM ({DAILY_BARS_SQL})
  WHERE bar_time >= (SELECT min(bar_time) FROM t) AND bar_time <= (SELECT max(bar_time) FROM t)
)
SELECT coalesce(t.symbol, p.symbol) AS symbol, coalesce(t.bar_time, p.bar_time) AS bar_time,
       CASE WHEN t.symbol IS NOT NULL AND p.symbol IS NOT NULL THEN 'both'
            WHEN t.symbol IS NOT NULL THEN 'ticks_only' ELSE 'provider_only' END AS status,
       t.close AS tick_close, p.close AS provider_close,
       CASE WHEN t.close IS NOT NULL AND p.close IS NOT NULL AND p.close <> 0
            THEN (t.close - p.close) / p.close * 100 END AS close_diff_pct,
       t.volume AS tick_volume, p.volume AS provider_volume
FROM t FULL OUTER JOIN p ON t.symbol = p.symbol AND t.bar_time = p.bar_time
"""

BAR_QUALITY_REPORT_SQL = """
WITH per_bar AS (
  SELECT symbol, interval, bar_time, count(*) AS n, count(DISTINCT fetched_at) AS f,
         count(*) FILTER (WHERE close IS NULL OR (isnan(close) OR close::VARCHAR IN ('nan', '-nan'))) AS missing_close,
         count(*) FILTER (WHERE close IS NOT NULL AND NOT (isnan(close) OR close::VARCHAR IN ('nan', '-nan')) AND close <= 0) AS nonpositive_close,
         count(*) FILTER (WHERE high < low) AS inverted,
         count(*) FILTER (WHERE close IS NOT NULL AND NOT (isnan(close) OR close::VARCHAR IN ('nan', '-nan')) AND (close < low OR close > high)) AS close_outside,
         count(*) FILTER (WHERE volume IS NULL) AS missing_volume
  FROM provider_bars GROUP BY 1, 2, 3
)
SELECT symbol, interval, sum(n)::BIGINT AS rows, (sum(n) - sum(f))::BIGINT AS repeated_rows,
       count(*) FILTER (WHERE f > 1) AS revised_bars,
       sum(missing_close)::BIGINT AS missing_close, sum(nonpositive_close)::BIGINT AS nonpositive_close,
       sum(inverted)::BIGINT AS inverted, sum(close_outside)::BIGINT AS close_outside,
       sum(missing_volume)::BIGINT AS missing_volume, min(bar_time) AS first_bar, max(bar_time) AS last_bar
FROM per_bar GROUP BY 1, 2
"""
