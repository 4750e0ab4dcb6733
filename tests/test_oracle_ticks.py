"""Trade-print jobs and quality reports against their reference SQL, and
the approximate reports against exact answers."""

from __future__ import annotations

import math

import pytest

from barwise.plans import quality, ticks, ticks_sql
from compare import assert_same, duck

CASES = [
    (ticks.clean_prints, ticks_sql.CLEAN_PRINTS_SQL, ["print_id"]),
    (ticks.print_quarantine, ticks_sql.PRINT_QUARANTINE_SQL, ["print_id"]),
    (ticks.resample_bars_15m, ticks_sql.RESAMPLE_BARS_15M_SQL, ["symbol", "bar_time"]),
    (ticks.resample_bars_1h, ticks_sql.RESAMPLE_BARS_1H_SQL, ["symbol", "bar_time"]),
    (ticks.resample_bars_1d, ticks_sql.RESAMPLE_BARS_1D_SQL, ["symbol", "bar_time"]),
    (ticks.volume_profile, ticks_sql.VOLUME_PROFILE_SQL, ["symbol", "bar_time"]),
    (ticks.bar_reconciliation, ticks_sql.BAR_RECONCILIATION_SQL, ["symbol", "bar_time"]),
    (quality.bar_quality_report, ticks_sql.BAR_QUALITY_REPORT_SQL, ["symbol", "interval"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql, key):
    assert_same(job(spark, sf001), duck(sf001, sql), key)


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, job, sql, key):
    assert_same(job(spark, odd), duck(odd, sql), key)


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
def test_active_symbols_within_five_percent(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    exact = duck(
        root,
        f"""SELECT ts::TIMESTAMP::DATE AS day, venue, count(*) AS prints, count(DISTINCT symbol) AS symbols
            FROM ({ticks_sql.CLEAN_PRINTS_SQL}) GROUP BY 1, 2""",
    )
    want = {(r.day.date(), r.venue): (r.prints, r.symbols) for r in exact.itertuples()}
    got = {(r.day, r.venue): (r.prints, r.symbols) for r in ticks.active_symbols_approx(spark, root).collect()}
    assert set(got) == set(want)
    for k, (prints, symbols) in got.items():
        assert prints == want[k][0]
        assert abs(symbols - want[k][1]) <= 0.05 * want[k][1]


def test_return_quantiles_rank_error(spark, sf001):
    from barwise.plans import indicator_sql

    exact = duck(
        sf001,
        indicator_sql.PRICE_CHANGE_PCT_SQL.replace("SELECT symbol, bar_time,", "SELECT symbol, bar_time,", 1),
    )
    values = {}
    for r in exact.itertuples():
        if r.change_pct is not None and not (isinstance(r.change_pct, float) and math.isnan(r.change_pct)):
            values.setdefault(r.symbol, []).append(r.change_pct)
    rows = quality.return_quantiles_approx(spark, sf001).collect()
    assert {r.symbol for r in rows} == set(values)
    for r in rows:
        vals = sorted(values[r.symbol])
        n = len(vals)
        assert r.n == n
        for q, v in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            assert v in vals
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            # Some rank occupied by v lies within 0.01 * n of q * n.
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n
