"""What changes from one report or crawl to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.columns import fiscal_month, squash_whitespace
from ledgerlake.operators.analytics import activity_hierarchy


def budget_amendments(monthly: DataFrame) -> DataFrame:
    """Budget lines whose budget differs from that of the latest earlier month that states one.

    A line is a code within a city's fiscal year; its rows in a report add up.  A
    line's first budget of the year is no amendment.
    """
    line = ["city", "fiscal_year", "code"]
    budgets = monthly.where("not is_total and fiscal_year is not null and code is not null").groupBy(*line, "month").agg(
        F.sum("budget_total").cast("decimal(30,2)").alias("new_budget"),
        F.min(F.struct("row_no", "name"))["name"].alias("name")).where("new_budget is not null")
    year = Window.partitionBy(*line).orderBy(fiscal_month("month"))
    return budgets.select(*line, "month", "name", F.lag("month").over(year).alias("previous_month"),
                          F.lag("new_budget").over(year).alias("old_budget"), "new_budget").where("old_budget <> new_budget")


def recurring_activities(activities: DataFrame) -> DataFrame:
    """Programs that a city funds in two or more successive yearly reports, with what they cost altogether.

    Only years with a report count, so a year without one doesn't end a run.  White
    space aside, names are compared exactly.
    """
    reports = activities.select("city", "fiscal_year").distinct().withColumn(
        "year_no", F.row_number().over(Window.partitionBy("city").orderBy("fiscal_year")))
    programs = activity_hierarchy(activities).where("level = 'program'").select("city", "fiscal_year", "row_no")
    name = squash_whitespace("activity")
    yearly = activities.join(programs, ["city", "fiscal_year", "row_no"], "left_semi").withColumn("activity", name).where(
        "activity <> ''").groupBy("city", "activity", "fiscal_year").agg(
        F.count("*").alias("n_programs"), F.sum("allocation").alias("allocation"), F.sum("spent").alias("spent"))
    in_order = Window.partitionBy("city", "activity").orderBy("year_no")
    # Within a run the year's number and the activity's own count rise together.
    runs = yearly.join(reports, ["city", "fiscal_year"]).withColumn(
        "run", F.col("year_no") - F.row_number().over(in_order))
    return runs.groupBy("city", "activity", "run").agg(
        F.min("fiscal_year").alias("first_year"), F.max("fiscal_year").alias("last_year"), F.count("*").alias("n_years"),
        F.sum("n_programs").alias("n_programs"), F.sum("allocation").cast("decimal(30,2)").alias("allocation"),
        F.sum("spent").cast("decimal(30,2)").alias("spent")).where("n_years > 1").drop("run")


def portal_changes(cards: DataFrame) -> DataFrame:
    """Datasets that a crawl of a portal's listing found added, modified or withdrawn since the one before.

    A listing page without cards is a failed crawl and doesn't count.  Each card is
    laid beside its successor by giving it to its own crawl and to the next one.
    """
    known = cards.where("href is not null")
    one_by_one = Window.partitionBy("portal").orderBy("fetched_at", "page_id")
    crawls = known.select("page_id", "portal", "fetched_at").distinct().withColumn(
        "next_page", F.lead("page_id").over(one_by_one))
    listed = known.groupBy("page_id", "href").agg(F.max(F.struct("pos", "title", "modified")).alias("card"))
    both = listed.join(crawls.select("page_id", "next_page"), "page_id").select("href", F.inline(F.array(
        F.struct("page_id", F.col("card").alias("new"), F.lit(None).cast(listed.schema["card"].dataType).alias("old")),
        F.struct(F.col("next_page").alias("page_id"), F.lit(None).cast(listed.schema["card"].dataType).alias("new"),
                 F.col("card").alias("old")))))
    pairs = both.where("page_id is not null").groupBy("page_id", "href").agg(F.max("new").alias("new"), F.max("old").alias("old"))
    same = F.col("new.title").eqNullSafe(F.col("old.title")) & F.col("new.modified").eqNullSafe(F.col("old.modified"))
    change = F.when(F.col("new").isNull(), "withdrawn").when(F.col("old").isNull(), "added").when(~same, "modified")
    return pairs.withColumn("change", change).where("change is not null").join(crawls.drop("next_page"), "page_id").select(
        "page_id", "href", "portal", "fetched_at", "change", "new.title", "new.modified",
        F.col("old.title").alias("old_title"), F.col("old.modified").alias("old_modified"))


def vacant_posts(staff: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Health posts approved, filled and vacant per fiscal year, province and post.

    A post with too many staff in one place doesn't hide a vacancy elsewhere.
    """
    vacant = F.greatest(F.col("sanctioned") - F.col("filled"), F.lit(0))
    return staff.where("not is_total and sanctioned is not null and filled is not null").join(
        municipalities.select("city", "province"), "city").groupBy(
        "fiscal_year", "province", squash_whitespace("post").alias("post")).agg(
        F.countDistinct("city").alias("n_cities"), F.sum("sanctioned").alias("sanctioned"),
        F.sum("filled").alias("filled"), F.sum(vacant).alias("vacant"))
