"""Reference SQL (DuckDB dialect) for the landed CSV file jobs."""

from __future__ import annotations

from barwise.plans.indicator_sql import DAILY_BARS_SQL, indicator_cte

FEATURES = "sma_20, sma_50, ema_12, ema_26, macd, macd_signal, macd - macd_signal AS macd_hist, rsi_14, " \
    "sma_strict + 2 * sigma_20 AS bb_h, sma_strict - 2 * sigma_20 AS bb_l, sma_strict AS bb_m"

_CLEAN = "CASE WHEN regexp_replace({x}, '^[ \\r]+|[ \\r]+$', '', 'g') IN ('', 'nan', 'NaN') THEN NULL " \
    "ELSE regexp_replace({x}, '^[ \\r]+|[ \\r]+$', '', 'g') END"
_NUM = "[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?"


def _field(name: str) -> str:
    return _CLEAN.format(x=f"fields[coalesce(list_position(names, '{name}'), 0)]")


# Header names of every file: trimmed, lower-cased, datetime read as date.
HEADERS_SQL = """
SELECT file_path, string_split(regexp_replace(line, '\\r$', ''), ',') AS raw_names,
       list_transform(string_split(regexp_replace(line, '\\r$', ''), ','),
           lambda x: CASE WHEN lower(trim(x)) = 'datetime' THEN 'date' ELSE lower(trim(x)) END) AS names
FROM bar_csv_lines WHERE line_no = 1
"""

NORMALIZE_BARS_SQL = f"""
WITH hdr AS ({HEADERS_SQL})
SELECT file_path, pos::INTEGER AS position, raw_names[pos] AS raw_name, names[pos] AS name
FROM hdr, range(1, len(raw_names) + 1) r(pos)
"""

_PARSED_CTES = f"""
hdr AS ({HEADERS_SQL}),
body AS (
  SELECT l.file_path, l.line_no, string_split(l.line, ',') AS fields, h.names
  FROM bar_csv_lines l JOIN hdr h USING (file_path)
  WHERE l.line_no > 1 AND regexp_replace(l.line, '^[ \\r]+|[ \\r]+$', '', 'g') <> ''
),
txt AS (
  SELECT file_path, line_no, len(fields) = len(names) AS count_ok,
         {_field('date')} AS d, {_field('open')} AS o, {_field('high')} AS h,
         {_field('low')} AS l, {_field('close')} AS c, {_field('volume')} AS v,
         list_bool_or(list_transform(range(1, len(names) + 1), lambda i:
             names[i] NOT IN ('date', 'open', 'high', 'low', 'close', 'volume')
             AND {_CLEAN.format(x='fields[i]')} IS NULL)) AS extras_missing
  FROM body
),
typed AS (
  SELECT file_path, line_no, count_ok, extras_missing,
         CASE WHEN regexp_matches(d, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN TRY_CAST(substr(d, 1, 10) AS DATE)::TIMESTAMP END AS date,
         o, h, l, c, v,
         CASE WHEN regexp_full_match(o, '{_NUM}') THEN o::DOUBLE END AS open,
         CASE WHEN regexp_full_match(h, '{_NUM}') THEN h::DOUBLE END AS high,
         CASE WHEN regexp_full_match(l, '{_NUM}') THEN l::DOUBLE END AS low,
         CASE WHEN regexp_full_match(c, '{_NUM}') THEN c::DOUBLE END AS close,
         CASE WHEN regexp_full_match(v, '{_NUM}') AND v::DOUBLE = floor(v::DOUBLE) THEN v::DOUBLE::BIGINT END AS volume
  FROM txt
),
checked AS (
  SELECT *, CASE WHEN NOT count_ok THEN 'field_count'
                 WHEN date IS NULL THEN 'bad_date'
                 WHEN (o IS NOT NULL AND open IS NULL) OR (h IS NOT NULL AND high IS NULL)
                   OR (l IS NOT NULL AND low IS NULL) OR (c IS NOT NULL AND close IS NULL)
                   OR (v IS NOT NULL AND volume IS NULL) THEN 'bad_number' END AS reason
  FROM typed
),
parsed AS (
  SELECT * FROM checked WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY file_path, date ORDER BY line_no DESC) = 1
)
"""
_PARSED = "WITH " + _PARSED_CTES

READ_BARS_CSV_SQL = _PARSED + """
SELECT file_path, date, open, high, low, close, volume, line_no::INTEGER AS line_no FROM parsed
"""

CSV_QUARANTINE_SQL = _PARSED + "SELECT file_path, line_no, reason FROM checked WHERE reason IS NOT NULL"

PARSE_DATE_SQL = f"""
WITH hdr AS ({HEADERS_SQL}),
body AS (
  SELECT l.file_path, l.line_no, string_split(l.line, ',') AS fields, h.names
  FROM bar_csv_lines l JOIN hdr h USING (file_path)
  WHERE l.line_no > 1 AND regexp_replace(l.line, '^[ \\r]+|[ \\r]+$', '', 'g') <> ''
),
t AS (
  SELECT file_path, line_no,
         regexp_replace(fields[coalesce(list_position(names, 'date'), 0)], '^[ \\r]+|[ \\r]+$', '', 'g') AS date_text
  FROM body
)
SELECT file_path, line_no, date_text,
       CASE WHEN regexp_full_match(date_text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?')
            THEN TRY_CAST(substr(date_text, 1, 10) AS DATE)::TIMESTAMP END AS date
FROM t
"""

FEATURE_JOB_SQL = "WITH RECURSIVE " + _PARSED_CTES.rstrip() + ",\n" + indicator_cte(
    "SELECT file_path, date, open, high, low, close, volume, extras_missing FROM parsed",
    ["file_path"],
    time_col="date",
    with_keyword=False,
) + f"""
SELECT file_path, date, open, high, low, close, volume, {FEATURES} FROM ind
WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL
  AND sma_20 IS NOT NULL AND sma_50 IS NOT NULL AND ema_12 IS NOT NULL AND ema_26 IS NOT NULL
  AND macd IS NOT NULL AND macd_signal IS NOT NULL AND rsi_14 IS NOT NULL AND sigma_20 IS NOT NULL
  AND sma_strict IS NOT NULL AND NOT extras_missing
"""

LOAD_BARS_SQL = _PARSED + f""",
daily AS ({DAILY_BARS_SQL}),
files AS (SELECT DISTINCT file_path FROM bar_csv_lines),
cat AS (SELECT symbol, 'landing/daily/' || replace(symbol, '.', '_') || '_history.csv' AS file_path FROM assets)
SELECT cat.symbol, p.date, p.open, p.high, p.low, p.close, p.volume, 'csv' AS source
FROM parsed p JOIN cat USING (file_path)
UNION ALL
SELECT d.symbol, d.bar_time AS date, d.open, d.high, d.low, d.close, d.volume, 'provider' AS source
FROM daily d JOIN cat ON cat.symbol = d.symbol
WHERE cat.file_path NOT IN (SELECT file_path FROM files)
  AND d.bar_time > (SELECT max(bar_time) FROM daily) - INTERVAL 180 DAY
  AND d.bar_time <= (SELECT max(bar_time) FROM daily)
"""
