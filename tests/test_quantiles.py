"""The band method gives exact order statistics; sketches stay within their rank error."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendscope.functions import quantiles as q


@pytest.fixture(scope="module")
def values(spark):
    rng = np.random.default_rng(7)
    big = np.concatenate([rng.integers(0, 500, 30_000), rng.normal(1e6, 3e5, 15_000).round(2)])
    rows = [("big", float(v)) for v in big] + [("small", float(v)) for v in [1, 4, 9, 10]] \
        + [(None, float(v)) for v in [5, 5, 5]] + [("empty", None)]
    return spark.createDataFrame(rows, "g string, v double").repartition(6), big


def lower(sorted_vals, p):
    n = len(sorted_vals)
    return sorted_vals[max(1, math.ceil(p * n)) - 1]


def test_exact_lower_quantiles_match_sorting(values):
    df, big = values
    got = {r.g: r for r in q.exact_lower_quantiles(df, ["g"], "v", {"p25": 0.25, "p50": 0.5,
                                                                   "p99": 0.99}).collect()}
    s = np.sort(big)
    for name, p in (("p25", 0.25), ("p50", 0.5), ("p99", 0.99)):
        assert got["big"][name] == lower(s, p)
    assert got["small"].p50 == 4.0
    assert got[None].p50 == 5.0 and got[None].n == 3
    assert "empty" not in got


def test_interpolated_quantiles_match_numpy(values):
    df, big = values
    got = {r.g: r for r in q.interpolated_quantiles(df, ["g"], "v", {"q1": 0.25, "q3": 0.75}).collect()}
    assert got["big"].q1 == pytest.approx(np.quantile(big, 0.25), rel=1e-12)
    assert got["big"].q3 == pytest.approx(np.quantile(big, 0.75), rel=1e-12)
    assert got["small"].q1 == pytest.approx(np.quantile([1, 4, 9, 10], 0.25))


def test_global_group_and_repartitioning(values):
    df, big = values
    only = df.where(F.col("g") == "big").select("v")
    a = q.exact_lower_quantiles(only, [], "v", {"m": 0.5}).first().m
    b = q.exact_lower_quantiles(only.repartition(17), [], "v", {"m": 0.5}).first().m
    assert a == b == lower(np.sort(big), 0.5)


def test_approx_quantiles_within_rank_error(values):
    df, big = values
    s = np.sort(big)
    n = len(s)
    for err in (0.1, 0.01):
        r = q.approx_quantiles(df, ["g"], "v", {"m": 0.5}, err).where("g = 'big'").first()
        lo = np.searchsorted(s, r.m, side="left") + 1
        hi = np.searchsorted(s, r.m, side="right")
        target = math.ceil(0.5 * n)
        assert min(abs(k - target) for k in (lo, hi)) <= err * n or lo <= target <= hi


def test_groups_are_sketched_once(values):
    """Bounds and count of a group come from one aggregation with one sketch."""
    df, _ = values
    found = q.exact_lower_quantiles(df, ["g"], "v", {"p25": 0.25, "p75": 0.75}, few_groups=True)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("percentile_approx(") == 1 and plan.count("LogicalRDD") == 2
