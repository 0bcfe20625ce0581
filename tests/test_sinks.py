"""Writers round-trip their rows, and repeated runs behave as documented."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import AnalysisException

from lendscope.plans import cleaning
from lendscope.session import scratch_path, unique_table_name
from lendscope.sources.sinks import create_table, overwrite_table, read_csv, write_csv
from lendscope.sources.tables import read_applications


def test_csv_round_trip_twice_in_one_session(spark):
    df = spark.createDataFrame([(1, "a", 1.5), (2, "", None), (3, None, 2.0)],
                               "id int, s string, x double")
    path = scratch_path(spark, "csv")
    for _ in range(2):
        back = write_csv(df, path)
        rows = sorted(back.collect(), key=lambda r: r.id)
        assert [tuple(r) for r in rows] == [(1, "a", 1.5), (2, "", None), (3, None, 2.0)]
    inferred = read_csv(spark, path)
    assert dict(inferred.dtypes)["id"] == "int"


def test_csv_keeps_every_value(spark):
    # Made-up values that CSV settings tend to change.
    rows = [(1, " both ends ", dt.datetime(2019, 5, 1, 2, 3, 4, 123456)), (2, "", None), (3, None, None),
            (4, 'say "hi", twice', None), (5, "two\nlines", None), (6, "\\", None), (7, "É\t", None), (8, '"', None)]
    df = spark.createDataFrame(rows, "id int, s string, t timestamp")
    back = write_csv(df, scratch_path(spark, "csv"))
    assert sorted(map(tuple, back.collect())) == rows


def test_exported_applications_read_back_unchanged(spark, small):
    apps = read_applications(spark, small)
    back = write_csv(apps, scratch_path(spark, "csv"))
    assert back.exceptAll(apps).count() == 0 and apps.exceptAll(back).count() == 0


def test_create_fails_if_table_exists_and_overwrite_replaces(spark):
    name = unique_table_name("t")
    df = spark.createDataFrame([(1,)], "a int")
    create_table(df, name)
    with pytest.raises(AnalysisException):
        create_table(df, name)
    replaced = overwrite_table(spark.createDataFrame([(2,), (3,)], "a int"), name)
    assert sorted(r.a for r in replaced.collect()) == [2, 3]


def test_clean_export_writes_three_outputs(spark, small):
    result = cleaning.clean_and_export(spark, small, scratch_path(spark, "export"),
                                       unique_table_name("clean"), unique_table_name("clean2"))
    n = result.table.count()
    assert spark.table(result.replaced_table_name).count() == n
    assert read_csv(spark, result.csv_path, result.table.schema).count() == n
    assert result.all_null_columns == []
    types = dict(result.table.dtypes)
    assert types["income"] == "double" and types["year"] == "int"
    assert result.table.where("gender IS NULL OR income IS NULL").count() == 0


def test_publish_version_replaces_without_deleting(spark):
    import os
    from lendscope.sources.sinks import publish_version
    name = unique_table_name("current")
    first, second = scratch_path(spark, "v1"), scratch_path(spark, "v2")
    publish_version(spark.createDataFrame([(1,)], "a int"), name, first)
    table = publish_version(spark.createDataFrame([(2,), (3,)], "a int"), name, second)
    assert sorted(r.a for r in table.collect()) == [2, 3]
    assert sorted(r.a for r in spark.table(name).collect()) == [2, 3]
    assert os.path.isdir(first)
    managed = unique_table_name("managed")
    create_table(spark.createDataFrame([(1,)], "a int"), managed)
    with pytest.raises(ValueError):
        publish_version(spark.createDataFrame([(1,)], "a int"), managed, scratch_path(spark, "v3"))
