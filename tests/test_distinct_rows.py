"""Medians of whole columns, and deduplication by key."""

from __future__ import annotations

import pytest

from lendscope.functions import quantiles
from lendscope.operators.clean import column_medians, drop_duplicates


@pytest.mark.parametrize("small_group", [0, 20_000])
def test_medians_of_columns_match_sorted_values(spark, monkeypatch, small_group):
    monkeypatch.setattr(quantiles, "SMALL_GROUP", small_group)
    values = [(float(i * 7919 % 5003), 360.0 if i % 3 else float(i), None, float("nan") if i % 5 else -float(i))
              for i in range(5000)]
    df = spark.createDataFrame(values, "a double, b double, c double, `d.e` double").toDF("a", "b", "c", "d")
    expected = {}
    for i, name in enumerate(df.columns):
        known = sorted(v[i] for v in values if v[i] is not None and v[i] == v[i])
        expected[name] = known[(len(known) + 1) // 2 - 1] if known else None
    assert column_medians(df, df.columns, exact=True) == expected


def test_rows_are_dealt_out_before_copies_are_dropped(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (None, "c"), (None, "c")], "id int, text string")
    distinct = drop_duplicates(rows, ["id"])
    plan = distinct._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan[plan.rindex("Exchange"):]
    assert sorted(distinct.collect(), key=str) == sorted(rows.distinct().collect(), key=str)


def test_copies_are_dropped_without_taking_rows_apart(spark):
    rows = spark.createDataFrame([(1, "a", 1.0), (1, "a", 1.0), (2, None, None)], "id int, text string, x double")
    distinct = drop_duplicates(rows, ["id"])
    assert "Aggregate" not in distinct._jdf.queryExecution().executedPlan().toString()
    assert sorted(distinct.collect()) == [(1, "a", 1.0), (2, None, None)]
