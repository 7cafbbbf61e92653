"""Cleaning jobs on small hand-made sheets, odd rows included."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlake.operators import analytics, ingest
from ledgerlake.operators.layouts import LOCAL_ACTIVITIES


class MemoryTables:
    def __init__(self, spark, rows, times, cities=(("bhairavnagar", "भैरवनगर"),)):
        self.sheet_rows = spark.createDataFrame(rows, "path string, row_no int, cells array<string>")
        self._times = spark.createDataFrame(times, "path string, modification_time timestamp")
        self.municipalities = spark.createDataFrame(list(cities), "city string, name_ne string")

    def file_times(self):
        return self._times


# Every sheet below is made up for the test.
BANNER = " आ.व. : २०८०/८१  अवधी :  २०८०/०४/०१-२०८१/०३/३२ "
ACT = "landing/bhairavnagar/local_activities/2080-81/"


def activity_sheet(path):
    h = list(LOCAL_ACTIVITIES.nepali)
    return [
        (path, 1, ["title"]), (path, 4, [BANNER]), (path, 5, h),
        (path, 6, ["(रकम रु. मा)", None, None, None, None, None]),   # note row above the first heading
        (path, 7, ["शिक्षा क्षेत्र ", None, None, None, None, None]),    # heading with a trailing space
        (path, 8, ["१", "वडा नं. ५  पार्क", "१,०००", "५००", "50.00", "५००"]),
        (path, 9, ["१", "उप क्रियाकलाप", "२००", "१००", "50.00", "१००"]),
        (path, 10, [None, None, None, None, None, None]),                 # blank row
        (path, 11, ["२", "सडक, पुल", "0", None, None, "0"]),
        (path, 12, ["स्वास्थ्य", "भवन", None, None, None, None]),        # heading that also has an activity
        (path, 13, ["३", "औषधि", "n/a", "१०", "1.00", "९"]),
        (path, 14, ["कुल जम्मा", None, "१,२००", "६१०", "50.83", "५९०"]),
    ]


def test_activities_categories_and_rejects(spark):
    old, new = ACT + "a.xlsx", ACT + "b.xlsx"
    rows = activity_sheet(old) + activity_sheet(new) + [(new, 9, ["१", "उप क्रियाकलाप", "२००", "१००", "50.00", "१००"])]
    times = [(old, dt.datetime(2024, 1, 1)), (new, dt.datetime(2024, 2, 1))]
    t = MemoryTables(spark, rows, times)
    cleaned = ingest.ingest_local_activities(t)
    got = {r.row_no: r for r in cleaned.rows.collect()}
    assert {r.path for r in got.values()} == {new}
    # Headings without an activity and the blank row are dropped; the heading with one stays.
    assert sorted(got) == [8, 9, 11, 12, 13, 14]
    assert got[8].category == "शिक्षा क्षेत्र " and got[8].allocation == Decimal("1000.00")
    assert got[12].category == "स्वास्थ्य" and got[12].activity == "भवन"
    assert got[14].is_total and got[14].category == "स्वास्थ्य"
    assert got[13].allocation is None
    assert [(r.row_no, r.column, r.text) for r in cleaned.rejects.collect()] == [(13, 3, "n/a")]
    # The same answer whatever the partitioning of the input.
    t.sheet_rows = t.sheet_rows.repartition(7, "row_no")
    again = {r.row_no: (r.category, r.allocation) for r in ingest.ingest_local_activities(t).rows.collect()}
    assert again == {k: (v.category, v.allocation) for k, v in got.items()}


def test_hierarchy_and_category_summary(spark):
    t = MemoryTables(spark, activity_sheet(ACT + "a.xlsx"), [(ACT + "a.xlsx", dt.datetime(2024, 1, 1))])
    la = ingest.ingest_local_activities(t).rows
    levels = {r.row_no: (r.level, r.parent_row_no) for r in analytics.activity_hierarchy(la).collect()}
    assert levels == {8: ("program", None), 9: ("sub_activity", 8), 11: ("program", None),
                      13: ("program", None)}
    summary = {r.category: (r.n_programs, r.allocation) for r in analytics.activity_category_summary(la).collect()}
    assert summary["शिक्षा क्षेत्र "] == (2, Decimal("1000.00"))
    assert summary["स्वास्थ्य"] == (1, None)


MONTHLY = "landing/bhairavnagar/budget_expense/asoj/"


def test_report_helpers(spark):
    from ledgerlake.operators import reports
    from ledgerlake.operators.layouts import QUADRIMESTER_EXPENSE

    df = spark.createDataFrame([("1", "a", True), ("2", "b", False)], "serial string, title string, is_total boolean")
    en = reports.localize_headers(df, QUADRIMESTER_EXPENSE, "en")
    assert en.columns == ["Row", "Expense head", "is_total"]
    ne = reports.localize_headers(df, QUADRIMESTER_EXPENSE, "ne")
    assert ne.columns[:2] == ["क्र.सं.", "शीर्षक"]
    assert reports.select_all(df, include_total=False).count() == 1
    more = spark.createDataFrame([("3",)], "serial string")
    assert reports.union_reports(df, more).where(F.col("title").isNull()).count() == 1
