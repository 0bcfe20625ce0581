"""Answers from daily summaries stay within their error, for any span of days."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from lendscope.operators.summaries import daily_summaries, summarise_spans
from lendscope.plans.history import rolling_arrival_summary
from lendscope.sources.tables import read_applications

QUANTILES = {"median_income": ("income", 0.5), "p90_loan_amount": ("loan_amount", 0.9)}


def check(answer, rows):
    """`rows` are the (id, income, loan_amount) of the answered days."""
    assert answer["records"] == len(rows)
    assert answer["distinct_ids"] == pytest.approx(len({r[0] for r in rows}), rel=0.05)
    for name, at, share in (("median_income", 1, 0.5), ("p90_loan_amount", 2, 0.9)):
        values = [r[at] for r in rows if r[at] is not None]
        if not values:
            assert answer[name] is None
            continue
        below, upto = sum(v < answer[name] for v in values), sum(v <= answer[name] for v in values)
        wanted = math.ceil(share * len(values))
        assert upto > below, "not an observed value"
        assert below + 1 - 0.02 * len(values) <= wanted <= upto + 0.02 * len(values)


def test_spans_of_any_length(spark, medium):
    rows = read_applications(spark, medium).select("id", "received_at", "income", "loan_amount").dropDuplicates(["id", "received_at"])
    spans = spark.sql("SELECT DATE'2019-02-01' AS first_day, DATE'2019-02-01' AS last_day UNION ALL "
                      "SELECT DATE'2019-01-01', DATE'2020-12-31' UNION ALL SELECT DATE'2019-05-05', DATE'2019-06-20'")
    answers = summarise_spans(daily_summaries(rows, "received_at", "id", ["income", "loan_amount"]), spans, QUANTILES).collect()
    assert len(answers) == 3
    for answer in answers:
        days = rows.where(F.to_date("received_at").between(answer["first_day"], answer["last_day"]))
        check(answer, [tuple(r) for r in days.select("id", "income", "loan_amount").collect()])


def test_each_day_looks_back_four_weeks(spark, odd):
    rows = [tuple(r) for r in read_applications(spark, odd).dropDuplicates(["id", "received_at"]).select(
        "id", "income", "loan_amount", F.to_date("received_at")).collect()]
    answers = rolling_arrival_summary(spark, odd).collect()
    assert sorted(a["day"] for a in answers) == sorted({r[3] for r in rows if r[3]})
    for answer in answers[:40]:
        check(answer, [r[:3] for r in rows if r[3] and 0 <= (answer["day"] - r[3]).days < 28])


def test_days_without_a_value(spark):
    rows = spark.sql("SELECT 1L AS id, TIMESTAMP'2019-01-01 10:00:00' AS at, CAST(NULL AS INT) AS income, 5 AS loan_amount")
    spans = spark.sql("SELECT DATE'2019-01-01' AS first_day, DATE'2019-01-01' AS last_day")
    [answer] = summarise_spans(daily_summaries(rows, "at", "id", ["income", "loan_amount"]), spans, QUANTILES).collect()
    assert (answer["records"], answer["distinct_ids"], answer["median_income"], answer["p90_loan_amount"]) == (1, 1, None, 5)
