"""As-of joins against a plain search, also where time is cut into many spans, and what follows from them."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from lendscope.operators import asof, versions
from lendscope.plans import decisions
from lendscope.session import scratch_path

START = dt.datetime(2019, 3, 1)


def moment(minutes):
    return None if minutes is None else START + dt.timedelta(minutes=minutes)


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(1)
    times = [*range(0, 400, 5), None]
    # One key holds a third of all rows.
    keys = [7, 7, 7, 1, 2, 3, 4, 5, None]
    events = [(i, rng.choice(keys), moment(rng.choice(times))) for i in range(600)]
    records = [(i, rng.choice(keys), moment(rng.choice(times)), rng.choice([0, 1, None])) for i in range(300)]
    return (events, records, spark.createDataFrame(events, "event long, key long, at timestamp"),
            spark.createDataFrame(records + records[:50], "record long, key long, since timestamp, value int"))


@pytest.mark.parametrize("span_rows", [10, 10**9])
@pytest.mark.parametrize("following", [False, True])
@pytest.mark.parametrize("strict", [False, True])
def test_as_of_join_finds_the_record_in_force(tables, span_rows, following, strict):
    events, records, left, right = tables
    found = asof.as_of_join(left, right, ["key"], "at", "since", ["record", "value"], "record", following, strict, span_rows)
    want = []
    for event, key, at in events:
        fits = [r for r in records if key is not None and r[1] == key and None not in (at, r[2])
                and (r[2] == at and not strict or (r[2] > at if following else r[2] < at))]
        last = max(fits, key=lambda r: ((START - r[2]) if following else (r[2] - START), r[0]), default=(None,) * 4)
        want.append((event, key, at, last[0], last[3]))
    assert sorted(map(tuple, found.collect())) == want


def test_as_of_join_with_nothing_to_join(tables):
    events, _, left, right = tables
    found = asof.as_of_join(left, right.limit(0), ["key"], "at", "since", ["record"])
    assert found.count() == len(events) and found.where("record IS NOT NULL").count() == 0
    assert asof.as_of_join(left.limit(0), right, ["key"], "at", "since", ["record"]).collect() == []


def test_periods_neither_overlap_nor_leave_gaps(spark, tables, monkeypatch):
    _, records, _, right = tables
    updates = right.where("key IS NOT NULL AND since IS NOT NULL").selectExpr(
        "record AS update_id", "key AS application_id", "since AS decided_at", "value AS status")
    want = []
    for key in (1, 2, 3, 4, 5, 7):
        latest = {r[2]: r[3] for r in records if r[1] == key and r[2]}  # the last of equal times has the largest id
        periods = []
        for at, status in sorted(latest.items(), key=lambda item: item[0]):
            if periods and periods[-1][3] == status:
                periods[-1][4] += 1
            else:
                if periods:
                    periods[-1][2] = at
                periods.append([key, at, None, status, 1])
        want += map(tuple, periods)
    for span_rows in (10, 10**9):
        monkeypatch.setattr(versions, "as_of_join", lambda *a, **k: asof.as_of_join(*a, **k, span_rows=span_rows))
        found = versions.decision_periods(updates, scratch_path(spark, "starts")).collect()
        assert sorted(map(tuple, found), key=lambda r: r[:2]) == want


def test_wait_by_hand(spark, tmp_path):
    # Made-up applications: two decided after one day, one after three, one withdrawn and one without any update.
    def application(i, day):
        return i, moment(day * 1440), moment(day * 1440), [" Type1", "type1 "][i % 2]
    spark.createDataFrame([application(i, 0) for i in range(1, 6)] + [application(9, 90)], "id long, applied_at timestamp, received_at timestamp, loan_type string"
                          ).write.parquet(f"{tmp_path}/applications.parquet")
    updates = [(1, 1, 1, 1.0), (2, 2, 0, 1.5), (3, 3, 0, -1.0), (4, 3, 1, 3.0), (5, 4, None, 0.5), (6, 8, 1, 10.0)]
    spark.createDataFrame([(u, a, s, moment(d * 1440), moment(d * 1440)) for u, a, s, d in updates],
                          "update_id long, application_id long, status int, decided_at timestamp, received_at timestamp"
                          ).write.parquet(f"{tmp_path}/status_updates.parquet")
    found = decisions.time_to_decision(spark, str(tmp_path)).orderBy("day").collect()
    assert [tuple(r) for r in found] == [("type1", 1, 5, 2, pytest.approx(0.6)), ("type1", 3, 3, 1, pytest.approx(0.4))]


def test_cube_tells_missing_from_total(spark, small):
    cube = decisions.denial_rate_cube(spark, small)
    total = cube.where("NOT by_region AND NOT by_purpose AND NOT by_type").collect()
    assert len(total) == 1
    levels = cube.groupBy("by_region", "by_purpose", "by_type").agg(F.sum("applications").alias("n")).collect()
    assert len(levels) == 8 and {r.n for r in levels} == {total[0].applications}
    assert cube.where("by_region AND region IS NULL AND NOT by_purpose AND NOT by_type").count() <= 1
