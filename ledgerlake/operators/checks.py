"""Checks of cleaned reports against their own figures."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What each stated amount should equal: the first part, and the others added or taken off.
ARITHMETIC = {
    "budget_expense": {
        "budget_total": ("budget_current", "+budget_capital"),
        "spent_total": ("spent_current", "+spent_capital"),
        "balance_current": ("budget_current", "-spent_current"),
        "balance_capital": ("budget_capital", "-spent_capital"),
        "balance_total": ("budget_total", "-spent_total"),
    },
    "quadrimester_expense": {
        "budget_total": ("first_budget", "+second_budget", "+third_budget"),
        "spent_total": ("first_spent", "+second_spent", "+third_spent"),
        "balance_total": ("budget_total", "-spent_total"),
    },
    "local_activities": {"balance": ("allocation", "-spent")},
}
#: Cities without capital spending leave this cell empty.
ZERO_IF_EMPTY = "spent_capital"


def _part(name: str) -> Column:
    amount = F.col(name.lstrip("+-")).cast("decimal(28,2)")
    amount = F.coalesce(amount, F.lit(0).cast("decimal(28,2)")) if name.endswith(ZERO_IF_EMPTY) else amount
    return -amount if name.startswith("-") else amount


def audit_arithmetic(rows: DataFrame, topic: str) -> DataFrame:
    """Every stated amount of a clean table that differs from what its parts give.

    Parts are the stated values.  An amount that is null or has a null part isn't tested.
    """
    tests = [F.struct(F.lit(amount).alias("amount"), F.col(amount).alias("stated"),
                      reduce(Column.__add__, map(_part, parts)).cast("decimal(30,2)").alias("computed"))
             for amount, parts in ARITHMETIC[topic].items()]
    month = F.col("month") if "month" in rows.columns else F.lit(None).cast("string")
    tested = rows.select(F.lit(topic).alias("topic"), "city", "fiscal_year", month.alias("month"), "row_no", "path",
                         F.inline(F.array(*tests)))
    return tested.where("stated <> computed").select(
        "topic", "city", "fiscal_year", "month", "row_no", "amount", "path", "stated", "computed",
        (F.col("stated") - F.col("computed")).cast("decimal(30,2)").alias("difference"))
