"""Forecasts of monthly spending, learned from earlier fiscal years."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.columns import BS_MONTHS
from ledgerlake.sources.tables import stored

#: A city's or month's own habit counts as much as everyone's once this many reports show it.
TRUST = 20


def _median(amount: Column | str) -> Column:
    """Median from a sketch of bounded size, exact for up to 10,000 distinct values."""
    return F.percentile_approx(amount, 0.5, 10_000)


def spending_forecast(monthly: DataFrame) -> DataFrame:
    """Spending of every month of the latest fiscal year, for each city with a report in it.

    A month's forecast is the city's budget times the share of a budget that is usually
    spent in a month.  That share starts from the median of all earlier reports and moves
    towards the medians of the same month and of the same city, the further the more
    reports they rest on.  The budget is the month's own, else the median of the city's
    budgets in that year, else of its earlier ones, else of all cities'.

    The latest year's spending is returned beside the forecast and never used for it.
    Without earlier years there are no rows.
    """
    totals = stored(monthly.where("is_total and fiscal_year is not null").groupBy("city", "fiscal_year", "month").agg(
        F.max_by(F.struct("budget_total", "spent_total"), "row_no").alias("total")).select(
        "city", "fiscal_year", "month", F.col("total.budget_total").cast("double").alias("budget"),
        F.col("total.spent_total").alias("spent")), "monthly-totals")
    latest = totals.agg(F.max("fiscal_year")).first()[0]
    now = totals.where(F.col("fiscal_year") == latest)
    share = F.when(F.col("budget") > 0, F.col("spent") / F.col("budget"))
    past = totals.where(F.col("fiscal_year") < latest).withColumn("share", share)

    usual = past.agg(F.count("*").alias("n"), _median("share").alias("share"), _median("budget").alias("budget"),
                     _median("spent").cast("double").alias("spent")).first()
    by_month = past.groupBy("month").agg(F.count("share").alias("month_n"), _median("share").alias("month_share"))
    by_city = past.groupBy("city").agg(F.count("share").alias("city_n"), _median("share").alias("city_share"),
                                       _median("budget").alias("past_budget"))
    cities = now.groupBy("city").agg(_median("budget").alias("year_budget"))
    grid = cities.select("*", F.explode(F.array(*map(F.lit, BS_MONTHS))).alias("month"), F.lit(latest).alias("fiscal_year"))
    laid = grid.where(F.lit(usual["n"] > 0)).join(now.select("city", "month", "budget", "spent"), ["city", "month"], "left").join(
        by_month, "month", "left").join(by_city, "city", "left")

    def own(habit: str) -> Column:
        """How far one habit moves the share away from everyone's."""
        n = F.col(f"{habit}_n")
        return F.coalesce((F.col(f"{habit}_share") - usual["share"]) * n / (n + TRUST), F.lit(0.0))

    budget = F.coalesce("budget", "year_budget", "past_budget", F.lit(usual["budget"]))
    # Earlier reports without budgets leave only what was spent in them.
    predicted = F.lit(usual["spent"] or 0.0) if usual["share"] is None else budget * (usual["share"] + own("month") + own("city"))
    return laid.select("city", "month", "fiscal_year", "spent", predicted.alias("predicted"))
