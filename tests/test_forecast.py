"""Spending forecasts: their accuracy on known years, and what they may depend on."""

import os
from decimal import Decimal
from statistics import mean, median

import pytest
from pyspark.sql import functions as F

from helpers import data_root
from ledgerlake.functions.columns import BS_MONTHS
from ledgerlake.operators.forecast import spending_forecast
from ledgerlake.plans import jobs
from ledgerlake.sources.tables import Tables

SCHEMA = ("city string, fiscal_year string, month string, row_no int, is_total boolean, "
          "budget_total decimal(20,2), spent_total decimal(20,2)")


@pytest.fixture(scope="module")
def monthly(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("clean"))
    jobs.write_clean_table(Tables(spark, os.path.join(data_root(), "sf0.1")), "budget_expense", root)
    return jobs.read_clean_table(spark, root, "budget_expense")


def test_closer_than_the_median_of_earlier_reports(monthly):
    totals = {}
    for r in monthly.where("is_total and fiscal_year is not null").orderBy("row_no").collect():
        totals[r.city, r.fiscal_year, r.month] = r.spent_total
    for last in sorted({y for _, y, _ in totals})[-3:]:
        past = {k: float(v) for k, v in totals.items() if k[1] < last and v is not None}
        got = spending_forecast(monthly.where(F.col("fiscal_year") <= last)).collect()
        assert sorted((r.city, r.month) for r in got) == sorted(
            (c, m) for c in {c for c, y, _ in totals if y == last} for m in BS_MONTHS)
        assert all(r.predicted is not None and r.spent == totals.get((r.city, last, r.month)) for r in got)
        known = [r for r in got if r.spent is not None]
        plain = [median([v for k, v in past.items() if k[0] == r.city] or past.values()) for r in known]
        assert len(known) > 100
        assert mean(abs(r.predicted - float(r.spent)) for r in known) < 0.85 * mean(
            abs(p - float(r.spent)) for p, r in zip(plain, known))


def test_blind_to_the_spending_it_forecasts(monthly):
    last = monthly.agg(F.max("fiscal_year")).first()[0]
    altered = monthly.withColumn("spent_total", F.when(F.col("fiscal_year") < last, F.col("spent_total")))
    assert {(r.city, r.month): r.predicted for r in spending_forecast(altered).collect()} == {
        (r.city, r.month): r.predicted for r in spending_forecast(monthly).collect()}


def test_cities_and_months_without_figures(spark):
    """Cities are made up: b is new, c states no budget, and the last total row of a report counts."""
    rows = [("a", "2079-80", "asar", 9, True, 100, 10), ("a", "2079-80", "magh", 8, True, 1, 1),
            ("a", "2079-80", "magh", 9, True, 100, 10), ("a", "2080-81", "asar", 9, True, 200, 50),
            ("b", "2080-81", "asar", 9, True, 1000, None), ("c", "2080-81", "asar", 9, True, None, 7),
            ("d", "2079-80", "asar", 9, True, 300, 30), ("a", None, "asar", 9, True, 5, 5)]
    frame = spark.createDataFrame([(*r[:5], *(None if x is None else Decimal(x) for x in r[5:])) for r in rows], SCHEMA)
    got = {(r.city, r.month): (r.spent, r.predicted) for r in spending_forecast(frame).collect()}
    assert len(got) == 36
    assert got["a", "asar"] == (50, pytest.approx(20)) and got["a", "poush"] == (None, pytest.approx(20))
    assert got["b", "magh"] == (None, pytest.approx(100)) and got["c", "asar"] == (7, pytest.approx(10))
    no_budgets = frame.withColumn("budget_total", F.lit(None).cast("decimal(20,2)"))
    assert {r.predicted for r in spending_forecast(no_budgets).collect()} == {10.0}
    assert spending_forecast(frame.where("fiscal_year = '2080-81'")).count() == 0
    assert spending_forecast(frame.limit(0)).count() == 0
