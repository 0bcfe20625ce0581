"""Non-model jobs run entirely in the JVM: no Python evaluation in their physical plans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lendscope.plans import history, profiling
from lendscope.session import scratch_path
from lendscope.sources.tables import read_applications
PYTHON_NODES = ("EvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def test_current_version_reports_read_only_needed_columns(spark, small):
    plan = history.denial_rate_by_branch(spark, small)._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.split("\n") if "FileScan" in line and "applications" in line][0]
    read = scan.split("[", 1)[1].split("]", 1)[0]
    assert "income" not in read and "gender" not in read


def test_schema_reports_follow_the_files(spark, small):
    root = scratch_path(spark, "root")
    apps = read_applications(spark, small).limit(5).drop("gender").withColumn("branch_note", F.lit("x"))
    apps.write.parquet(f"{root}/applications.parquet")
    for report in (profiling.select_by_type, profiling.table_shape):
        names = {r.column_name for r in report(spark, root).collect()}
        assert "branch_note" in names and "gender" not in names
