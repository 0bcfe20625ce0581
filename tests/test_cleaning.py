"""Cleaning and profiling edge cases on a five-row table with nulls, NaN and blanks."""

from __future__ import annotations

import math

import pytest

from lendscope.operators import clean, profile


@pytest.fixture(scope="module")
def dirty(spark):
    rows = [(1, "b", True, float("nan"), None, 7), (None, "", None, 1.0, None, 7),
            (4, None, False, None, None, 7), (9, "a", True, 3.0, None, 7),
            (10, "a", True, 5.0, None, 7)]
    return spark.createDataFrame(rows, "i int, s string, b boolean, x double, z double, k int")


def test_lower_median_of_even_count_is_observed_value(dirty):
    medians = clean.column_medians(dirty, ["i", "x", "z"], exact=True)
    assert medians == {"i": 4.0, "x": 3.0, "z": None}


def test_impute_widens_to_double_keeps_nan_and_reports_all_null(dirty):
    model = clean.ApplicationCleaner(categoryCols=["s", "b"], numericCols=["i", "x", "z"],
                                     exact=True).fit(dirty)
    assert model.all_null_columns() == ["z"]
    out = model.transform(dirty)
    assert dict(out.dtypes)["i"] == "double"
    rows = out.collect()
    assert sorted(r.i for r in rows) == [1.0, 4.0, 4.0, 9.0, 10.0]
    assert sum(1 for r in rows if r.x is not None and math.isnan(r.x)) == 1
    assert all(r.z is None for r in rows)
    assert sorted(r.s for r in rows) == ["", "Unknown", "a", "a", "b"]
    assert sorted(r.b for r in rows) == ["Unknown", "false", "true", "true", "true"]


def test_cleaning_is_idempotent(dirty):
    model = clean.ApplicationCleaner(categoryCols=["s"], numericCols=["i", "x"], exact=True)
    once = model.fit(dirty).transform(dirty)
    twice = model.fit(once).transform(once)
    assert sorted(map(str, once.collect())) == sorted(map(str, twice.collect()))


def test_blank_filling_is_an_option(dirty):
    rows = clean.fill_categories(dirty, ["s"], blanks=True).collect()
    assert sorted(r.s for r in rows) == ["Unknown", "Unknown", "a", "a", "b"]


def test_describe_types_and_nan(dirty):
    rows = {r.column_name: r for r in profile.describe(dirty).collect()}
    assert math.isnan(rows["x"].mean) and math.isnan(rows["x"].max_value)
    assert rows["x"].min_value == 1.0 and rows["x"].non_null == 4
    assert rows["s"].min_text == "" and rows["s"].max_text == "b" and rows["s"].mean is None
    assert rows["z"].non_null == 0 and rows["z"].mean is None
    assert "b" not in rows


def test_duplicate_count_on_full_rows(spark):
    df = spark.createDataFrame([(1, "a", float("nan")), (1, "a", float("nan")), (1, "b", 1.0),
                                (2, None, None), (2, None, None)], "id int, v string, x double")
    r = profile.duplicate_count(df).first()
    assert (r.total_rows, r.distinct_rows, r.duplicate_rows, r.ids_repeated) == (5, 3, 2, 1)
