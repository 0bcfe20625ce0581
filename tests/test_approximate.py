"""Approximate statistics stay within their stated rank or relative error of exact values."""

from __future__ import annotations

import bisect
import math

import duckdb
import pytest

from lendscope.plans import history, profiling
from lendscope.schema import NUMERIC_COLUMNS


def within_rank(values, x, p, tolerance):
    """True when x is an observed value whose rank is within tolerance of ceil(p n)."""
    s = sorted(values)
    n = len(s)
    lo, hi = bisect.bisect_left(s, x) + 1, bisect.bisect_right(s, x)
    if lo > hi:
        return False
    target = max(1, math.ceil(p * n))
    nearest = min(max(target, lo), hi)
    return abs(nearest - target) <= tolerance * n


def column(root, sql):
    return [r[0] for r in duckdb.connect().execute(sql.format(root=root)).fetchall()]


def test_column_quantiles(spark, medium):
    rows = {r.column_name: r for r in profiling.column_quantiles(spark, medium).collect()}
    for c in NUMERIC_COLUMNS:
        vals = column(medium, f"SELECT {c}::DOUBLE FROM (SELECT DISTINCT * FROM '{{root}}/applications.parquet') "
                              f"WHERE {c} IS NOT NULL AND NOT isnan({c}::DOUBLE)")
        assert rows[c].n == len(vals)
        assert within_rank(vals, rows[c].quantile, 0.5, 0.1)
        assert within_rank(vals, rows[c].exact_lower_median, 0.5, 0)


def test_summary_quartiles(spark, medium):
    for r in profiling.summary(spark, medium).where("stage = 'raw'").collect():
        vals = column(medium, f"SELECT {r.column_name}::DOUBLE FROM '{{root}}/applications.parquet' "
                              f"WHERE {r.column_name} IS NOT NULL AND NOT isnan({r.column_name}::DOUBLE)")
        for name, p in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
            assert within_rank(vals, r[name], p, 0.0001)


def test_income_quartiles_by_region(spark, medium):
    cur = duckdb.connect().execute(
        f"SELECT region, status, income FROM '{medium}/applications.parquet' "
        "QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC) = 1").fetchall()
    for r in history.income_median_by_region(spark, medium).collect():
        vals = [x for g, s, x in cur if g == r.region and s == r.status and x is not None]
        assert r.n == len(vals)
        if not vals:
            assert r.q50 is None
            continue
        assert r.q25 <= r.q50 <= r.q75
        for name, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            assert within_rank(vals, r[name], p, 0.01)


def test_arrival_lag_p99(spark, medium):
    rows = duckdb.connect().execute(
        f"SELECT date_trunc('month', applied_at)::DATE, "
        f"(epoch_us(received_at) - epoch_us(applied_at)) / 1e6 FROM '{medium}/applications.parquet'").fetchall()
    for r in history.arrival_lag_profile(spark, medium).collect():
        lags = [lag for m, lag in rows if m == r.month]
        assert r.rows == len(lags)
        assert r.max_lag_s == pytest.approx(max(lags))
        assert r.late_rows == sum(1 for lag in lags if lag > 86400)
        assert within_rank(lags, r.p99_lag_s, 0.99, 0.001)


def test_distinct_counts(spark, medium):
    con = duckdb.connect()
    for r in profiling.approx_distinct_counts(spark, medium).collect():
        exact, non_null = con.execute(
            f'SELECT count(DISTINCT "{r.column_name}"), count("{r.column_name}") '
            f"FROM '{medium}/applications.parquet'").fetchall()[0]
        assert r.non_null == non_null
        if exact <= 100:
            assert r.approx_distinct == exact
        else:
            assert abs(r.approx_distinct - exact) <= 0.05 * exact
