"""Differences between two versions of a table, against a comparison of all rows."""

from __future__ import annotations

import pytest

from lendscope.operators.reconcile import table_changes
from lendscope.session import scratch_path

ROWS = "id long, text string, n int, x double"


@pytest.mark.parametrize("buckets", [1, 4096])
def test_finds_every_kind_of_change(spark, buckets):
    nan = float("nan")
    old = [(1, "a", None, 1.0), (2, "b", 2, nan), (3, None, 3, 0.5), (4, "d", None, 4.0), (5, "e", 5, 0.0), (6, "f", 6, 6.0), (None, "g", 7, 7.0)]
    new = [(1, "a", None, 1.0), (2, "b", 2, nan), (3, "", 3, 0.25), (4, "d", 4, None), (5, "e", 5, -0.0), (7, "f", 6, 6.0)]
    a, b = (spark.createDataFrame(rows, ROWS) for rows in (old, new))
    changes = lambda x, y: {r["id"]: (r["change"], r["changed_columns"]) for r in table_changes(
        x, y, "id", ["text", "n", "x"], scratch_path(spark, "audit"), buckets).collect()}
    assert changes(a, b) == {3: ("changed", ["text", "x"]), 4: ("changed", ["n", "x"]), 6: ("lost", None), 7: ("added", None)}
    assert changes(b, a) == {3: ("changed", ["text", "x"]), 4: ("changed", ["n", "x"]), 6: ("added", None), 7: ("lost", None)}
    assert changes(a, a) == {}
    assert set(changes(a.limit(0), b)) == {1, 2, 3, 4, 5, 7}
