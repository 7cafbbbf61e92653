"""Analyses over the clean report tables.

Aggregations use Spark's two-phase hash aggregate (partial on the map side),
top-k per group uses a ranked window behind a ``rank <= k`` filter, which
Spark turns into a per-partition group limit before the shuffle, and
order-dependent walks over one report run per report with ``applyInPandas``.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.columns import BS_MONTHS, ascii_digits, fiscal_month, is_plain_integer
from ledgerlake.operators.layouts import QUADRIMESTER_EXPENSE

SUM_TYPE = "decimal(30,2)"


def _one_total_per_report(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Where a report stores more than one total row, keep the last one.

    The window spans one report, so it stays small whatever the table size.
    """
    last = F.max("row_no").over(Window.partitionBy(*keys))
    return df.withColumn("_last", last).where(F.col("row_no") == F.col("_last")).drop("_last")


def monthly_spending_trend(be: DataFrame) -> DataFrame:
    """Monthly spending from stored totals with a running total over the fiscal year.

    Budgets repeat each month and are never summed; spending is per month and
    accumulates from shrawan.
    """
    totals = be.where(F.col("is_total") & F.col("fiscal_year").isNotNull())
    totals = _one_total_per_report(totals, ["city", "fiscal_year", "month"])
    through = (Window.partitionBy("city", "fiscal_year").orderBy("fiscal_month")
               .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    out = totals.select(
        "city", "fiscal_year", "month", fiscal_month("month").alias("fiscal_month"),
        F.col("budget_total").alias("budget"), F.col("spent_total").alias("spent"),
    ).withColumn("cumulative_spent", F.sum("spent").over(through).cast(SUM_TYPE))
    rate = F.when(F.col("budget").isNotNull() & (F.col("budget") != 0),
                  F.lit(100.0) * F.col("cumulative_spent").cast("double") / F.col("budget").cast("double"))
    return out.withColumn("execution_pct", rate)


def budget_execution_ranking(qe: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` cities per fiscal year by share of the yearly budget spent."""
    totals = qe.where(F.col("is_total") & F.col("budget_total").isNotNull() & (F.col("budget_total") != 0)
                      & F.col("spent_total").isNotNull())
    totals = _one_total_per_report(totals, ["city", "fiscal_year"])
    rated = totals.withColumn("rate", F.col("spent_total").cast("double") / F.col("budget_total").cast("double"))
    w = Window.partitionBy("fiscal_year").orderBy(F.col("rate").desc(), F.col("city"))
    return (
        rated.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("fiscal_year", "rank", "city", "budget_total", "spent_total", "rate")
    )


def total_row_reconciliation(be: DataFrame) -> DataFrame:
    """Stored total rows against the sums of their detail rows, per monthly report."""
    detail = ~F.col("is_total")
    agg = be.groupBy("city", "fiscal_year", "month").agg(
        F.count_if(F.col("is_total")).alias("_n_total"),
        F.sum(F.when(detail, F.col("budget_total"))).cast(SUM_TYPE).alias("detail_budget"),
        F.sum(F.when(detail, F.col("spent_total"))).cast(SUM_TYPE).alias("detail_spent"),
        F.max(F.when(F.col("is_total"), F.col("budget_total"))).alias("stored_budget"),
        F.max(F.when(F.col("is_total"), F.col("spent_total"))).alias("stored_spent"),
        F.max(F.when(F.col("is_total"), F.col("balance_total"))).alias("_stored_balance"),
    ).where(F.col("_n_total") == 1)

    def same(a: str, b: str) -> Column:
        return F.coalesce(F.col(a) == F.col(b), F.lit(False))

    balance_ok = F.coalesce(
        F.col("_stored_balance") == (F.col("stored_budget") - F.col("stored_spent")), F.lit(False)
    )
    return agg.select(
        "city", "fiscal_year", "month",
        "detail_budget", "stored_budget", same("detail_budget", "stored_budget").alias("budget_ok"),
        "detail_spent", "stored_spent", same("detail_spent", "stored_spent").alias("spent_ok"),
        balance_ok.alias("balance_ok"),
    )


def capital_spending_share(be: DataFrame) -> DataFrame:
    """Share of each city's yearly spending that went to capital, from monthly totals."""
    totals = be.where(F.col("is_total") & F.col("fiscal_year").isNotNull())
    agg = totals.groupBy("city", "fiscal_year").agg(
        F.countDistinct("month").alias("months"),
        F.sum("spent_capital").cast(SUM_TYPE).alias("spent_capital"),
        F.sum("spent_total").cast(SUM_TYPE).alias("spent_total"),
    )
    share = F.when(F.col("spent_capital").isNotNull() & F.col("spent_total").isNotNull()
                   & (F.col("spent_total") != 0),
                   F.col("spent_capital").cast("double") / F.col("spent_total").cast("double"))
    return agg.withColumn("capital_share", share)


def approx_spending_quantiles(be: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Approximate median and 90th percentile of monthly spending per fiscal year.

    ``percentile_approx`` keeps a bounded sketch per group, merged across
    partitions; it returns values that occur in the data, so zero stays zero.
    """
    values = be.where(~F.col("is_total") & F.col("fiscal_year").isNotNull() & F.col("spent_total").isNotNull())
    v = F.col("spent_total").cast("double")
    return values.groupBy("fiscal_year").agg(
        F.count("*").alias("n"),
        F.percentile_approx(v, 0.5, accuracy).alias("p50"),
        F.percentile_approx(v, 0.9, accuracy).alias("p90"),
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Null count of every column, in one aggregate pass."""
    counts = df.agg(
        F.count("*").alias("_n_rows"),
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)],
    )
    stacked = F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"n{i}").alias("n_null")) for i, c in enumerate(df.columns)
    ])
    return counts.select(F.inline(stacked), F.col("_n_rows").alias("n_rows"))


def union_years_distinct(qe: DataFrame, city: str) -> DataFrame:
    """Four-month rows of one city over all years; rows repeated within a year collapse."""
    cols = ["fiscal_year", *QUADRIMESTER_EXPENSE.columns, "is_total"]
    return qe.where(F.col("city") == city).groupBy(*cols).agg(F.count("*").alias("n_copies"))


def _year_side(qe: DataFrame, year: str, suffix: str, columns: Sequence[str]) -> DataFrame:
    return qe.where((F.col("fiscal_year") == year) & F.col("code").isNotNull()).select(
        "city", "code", *[F.col(c).alias(f"{c}_{suffix}") for c in ["row_no", *columns]]
    )


def compare_years_by_code(qe: DataFrame, year_a: str, year_b: str, measure: str = "spent_total") -> DataFrame:
    """One measure of four-month expense heads in two years, matched by (city, code)."""
    a = _year_side(qe, year_a, "a", ["title", measure])
    b = _year_side(qe, year_b, "b", [measure])
    return a.join(b, ["city", "code"]).select(
        "city", "code", "row_no_a", "row_no_b", "title_a",
        F.col(f"{measure}_a").alias("value_a"), F.col(f"{measure}_b").alias("value_b"),
    )


WIDE_COLUMNS = ("serial", "title") + tuple(QUADRIMESTER_EXPENSE.amounts)


def compare_years_wide(qe: DataFrame, year_a: str, year_b: str) -> DataFrame:
    """The two-year join keeping every column of both sides with suffixes ``_a`` and ``_b``."""
    a = _year_side(qe, year_a, "a", WIDE_COLUMNS)
    b = _year_side(qe, year_b, "b", WIDE_COLUMNS)
    pairs = [f"{c}_{s}" for c in WIDE_COLUMNS for s in ("a", "b")]
    return a.join(b, ["city", "code"]).select("city", "code", "row_no_a", "row_no_b", *pairs)


def compare_years_title(qe: DataFrame, year_a: str, year_b: str, title: str,
                        measure: str = "spent_total") -> DataFrame:
    """The two-year comparison of the heads whose first-year title equals ``title``."""
    return compare_years_by_code(qe, year_a, year_b, measure).where(F.col("title_a") == title)


# ---------------------------------------------------------------- activities

HIERARCHY_SCHEMA = "city string, fiscal_year string, row_no int, level string, parent_row_no int"


def _walk_reports(batches):
    """Walk reports sorted by (city, fiscal_year, row_no); the counter restarts per report.

    Programs are numbered through the sheet; sub-activities restart under
    each program, so a row is a program exactly when its serial equals the
    count of programs so far plus one.
    """
    key = None
    expected, parent = 1, None
    for rows in batches:
        levels, parents = [], []
        for city, year, row_no, serial in zip(rows["city"].tolist(), rows["fiscal_year"].tolist(),
                                              rows["row_no"].tolist(), rows["serial_no"].tolist()):
            if (city, year) != key:
                key, expected, parent = (city, year), 1, None
            if serial == expected:
                levels.append("program")
                parents.append(None)
                parent = row_no
                expected += 1
            else:
                levels.append("sub_activity")
                parents.append(parent)
        yield pd.DataFrame({
            "city": rows["city"].to_numpy(),
            "fiscal_year": rows["fiscal_year"].to_numpy(),
            "row_no": rows["row_no"].astype("int32").to_numpy(),
            "level": levels,
            "parent_row_no": pd.array(parents, dtype="Int32"),
        })


def activity_hierarchy(la: DataFrame) -> DataFrame:
    """Program or sub-activity for each numbered activity row, with its parent program.

    The program counter is a walk in sheet order within one report (a
    ``(city, fiscal_year)``, a single workbook bounded by the sheet size).
    Reports are hashed over partitions and sorted within them, and each
    partition is walked in one pass by ``mapInPandas``: no per-report call.
    """
    numbered = la.where(~F.col("is_total") & is_plain_integer("serial")).select(
        "city", "fiscal_year", "row_no",
        ascii_digits("serial").try_cast("long").alias("serial_no"),
    )
    return (
        numbered.repartition("city", "fiscal_year")
        .sortWithinPartitions("city", "fiscal_year", "row_no")
        .mapInPandas(_walk_reports, HIERARCHY_SCHEMA)
    )


def programs(la: DataFrame) -> DataFrame:
    """Clean activity rows that are programs."""
    levels = activity_hierarchy(la).where(F.col("level") == "program").select("city", "fiscal_year", "row_no")
    return la.join(levels, ["city", "fiscal_year", "row_no"])


def activity_category_summary(la: DataFrame) -> DataFrame:
    """Allocation and spending per category, programs only, so nothing counts twice."""
    return programs(la).groupBy("city", "fiscal_year", "category").agg(
        F.count("*").alias("n_programs"),
        F.sum("allocation").cast(SUM_TYPE).alias("allocation"),
        F.sum("spent").cast(SUM_TYPE).alias("spent"),
    )


def top_activities_by_allocation(la: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` largest programs by allocation per city and fiscal year."""
    p = programs(la).where(F.col("allocation").isNotNull())
    w = Window.partitionBy("city", "fiscal_year").orderBy(F.col("allocation").desc(), F.col("row_no"))
    return (
        p.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("city", "fiscal_year", "rank", "row_no", "activity", "category", "allocation", "spent")
    )


def monthly_vs_quadrimester(be: DataFrame, qe: DataFrame) -> DataFrame:
    """Yearly spending two ways: summed monthly totals against the four-month report's total.

    Monthly spending is per month, so it adds up over the year; the
    four-month report states the year's spending in its total row.  One row
    per (city, fiscal_year) present in either, with the months seen and the
    difference (null when either side is missing).
    """
    monthly = _one_total_per_report(
        be.where(F.col("is_total") & F.col("fiscal_year").isNotNull()), ["city", "fiscal_year", "month"]
    ).groupBy("city", "fiscal_year").agg(
        F.countDistinct("month").alias("months"),
        F.sum("spent_total").cast(SUM_TYPE).alias("monthly_spent"),
    )
    yearly = _one_total_per_report(qe.where(F.col("is_total")), ["city", "fiscal_year"]).select(
        "city", "fiscal_year", F.col("spent_total").alias("quadrimester_spent"))
    both = monthly.join(yearly, ["city", "fiscal_year"], "full_outer")
    return both.select(
        "city", "fiscal_year", F.coalesce("months", F.lit(0)).cast("long").alias("months"),
        "monthly_spent", "quadrimester_spent",
        (F.col("monthly_spent") - F.col("quadrimester_spent")).cast(SUM_TYPE).alias("difference"),
    )


def expense_peer_comparison(qe: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Each city's share of yearly spending per expense head, beside the median of cities of its kind.

    Repeated codes of a city add up.  A city without a head is no peer for it.  The
    median is exact; its groups hold one row per city at most.
    """
    detail = qe.where(~F.col("is_total") & F.col("code").isNotNull() & F.col("spent_total").isNotNull())
    spent = detail.join(municipalities.select("city", "kind"), "city").groupBy(
        "city", "fiscal_year", "code", "kind").agg(F.sum("spent_total").cast("decimal(30,2)").alias("spent"))
    whole = spent.groupBy("city", "fiscal_year").agg(F.sum("spent").alias("whole"))
    share = F.when(F.col("whole") != 0, F.col("spent").cast("double") / F.col("whole").cast("double"))
    shares = spent.join(whole, ["city", "fiscal_year"]).withColumn("share", share)
    peers = shares.groupBy("kind", "fiscal_year", "code").agg(
        F.count("share").alias("n_peers"), F.median("share").alias("peer_median"))
    return shares.join(peers, ["kind", "fiscal_year", "code"]).select(
        "city", "fiscal_year", "code", "kind", "spent", "share", "n_peers", "peer_median")


def missing_reports(workbooks: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Reports that cities owe for the fiscal years in which they published anything.

    ``workbooks`` and ``cleaned`` hold ``topic, city, fiscal_year, month``: the
    reports with a landed workbook, and those with clean rows.  A year's reports are
    twelve monthly ones and one of each yearly layout.
    """
    months = [("budget_expense", m) for m in BS_MONTHS]
    yearly = [("quadrimester_expense", None), ("local_activities", None)]
    due = F.array(*[F.struct(F.lit(t).alias("topic"), F.lit(m).cast("string").alias("month")) for t, m in months + yearly])
    years = workbooks.where("fiscal_year is not null").select("city", "fiscal_year").distinct()
    owed = years.select("city", "fiscal_year", F.inline(due)).withColumn("_month", F.coalesce("month", F.lit("")))
    keys = ["topic", "city", "fiscal_year", "_month"]
    keyed = lambda df: df.withColumn("_month", F.coalesce("month", F.lit(""))).select(*keys).distinct()
    return owed.join(keyed(cleaned), keys, "left_anti").join(
        keyed(workbooks).withColumn("_landed", F.lit(True)), keys, "left").select(
        "topic", "city", "fiscal_year", "month", F.coalesce("_landed", F.lit(False)).alias("has_workbook"))
