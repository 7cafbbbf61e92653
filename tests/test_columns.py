"""Column expressions on small hand-made values, odd ones included."""

import contextlib
import datetime as dt
import io
import re
import unicodedata
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlake.functions import columns as C
from ledgerlake.operators import ingest
from ledgerlake.operators.layouts import LAYOUTS
from ledgerlake.sources.tables import Tables, stored


def one(spark, expr, value, schema="string"):
    return spark.createDataFrame([(value,)], f"v {schema}").select(expr(F.col("v")).alias("r")).first().r


def test_amounts(spark):
    assert one(spark, C.parse_amount, "१,२३,४५६.७८") == Decimal("123456.78")
    assert one(spark, C.parse_amount, None) is None
    assert one(spark, C.parse_amount, "-") is None
    assert one(spark, C.amount_reject_reason, "-") == "not_a_number"
    assert one(spark, C.amount_reject_reason, "   ") is None
    assert one(spark, C.parse_amount, " 12,000 ") == Decimal("12000.00")
    assert one(spark, C.parse_amount, "#REF!") is None
    assert one(spark, lambda c: C.parse_amount(c, drop_brackets=True), "(१,२३४.५०)") == Decimal("1234.50")
    assert one(spark, lambda c: C.parse_amount(c, drop_brackets=True, negative=True), "(१,२३४.५०)") == \
        Decimal("-1234.50")
    assert one(spark, C.parse_amount, "(1,234.50)") is None


def test_cells_passed_at_one_look_are_readable(spark):
    """Cells made up for the test: what one look lets pass is never a reject, and common forms do pass."""
    common = ["१,२३,४५६.७८", "-12", "0", "", None]
    odd = ["-", " 12 ", "(5)", "1.2.3", ".5", "5.", "12\u0085", "1e5", "-,5", "9999999.999", "9" * 18 + ".999", "9" * 19, "\u00a07", "१२ ३"]
    for scale in ("decimal(20,2)", "decimal(9,2)", "bigint"):
        cells = spark.createDataFrame([(c,) for c in common + odd], "v string")
        found = {r.v: r for r in cells.select(
            "v", C.is_surely_amount("v", scale).alias("sure"), C.amount_reject_reason("v", scale).alias("reason"),
            C.parse_amount("v", scale).alias("value")).collect()}
        assert all(r.reason is None for r in found.values() if r.sure)
        assert all((r.value is None) == (r.reason is not None or not (v or "").strip()) for v, r in found.items())
        assert all(found[c].sure for c in common[1 if scale != "decimal(20,2)" else 0:])


def test_cleaning_fits_compiled_methods(spark, sf001):
    """Java never compiles a method of 8,000 bytes or more, which made cleaning monthly workbooks slow."""
    tables = Tables(spark, sf001)
    rows = ingest.ingest_budget_expense(tables, stored(ingest.chosen_workbooks(tables, LAYOUTS["budget_expense"]), "chosen")).rows
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = io.StringIO()
        with contextlib.redirect_stdout(text):
            rows.explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", text.getvalue())]
    assert sizes and max(sizes) < 8000


def test_whitespace_and_urls(spark):
    assert one(spark, C.squash_whitespace, "a  b ") == "a b"
    assert one(spark, C.unwrap_viewer_url, "v?src=a&src=b") == "b"
    assert one(spark, C.unwrap_viewer_url, "none") == "none"


def test_dates_and_years(spark):
    assert one(spark, C.portal_date, "Last Modified: Oct 30 2024") == dt.date(2024, 10, 30)
    assert one(spark, C.portal_date, "Last Modified: Feb 30 2024") is None
    assert one(spark, C.portal_date, "no date") is None
    assert one(spark, C.danda_fiscal_year, "बाली सूची ०८०।०८१ वडा") == "2080-81"
    assert one(spark, C.brackets_fiscal_year, "पुस्तकालय सूची (२०८०-०८१).xlsx") == "2080-81"
    assert one(spark, C.devanagari_fiscal_year, " आ.व. : २०७८/७९  अवधी :  २०७८/०६/०१-२०७८/०६/३२ ") == "2078-79"
    start, end = C.banner_period(F.col("v"))
    row = spark.createDataFrame([(" आ.व. : २०७८/७९  अवधी :  २०७८/०६/०१ - २०७८/०६/३२ ",)], "v string") \
        .select(start.alias("s"), end.alias("e")).first()
    assert (row.s, row.e) == ("2078/06/01", "2078/06/32")


def test_months(spark):
    assert one(spark, C.month_no, "asoj") == 6
    assert one(spark, C.month_no, "Asoj") is None
    assert one(spark, C.fiscal_month, "shrawan") == 1
    assert one(spark, C.fiscal_month, "asar") == 12


def test_amounts_are_trimmed_without_searching_the_text(spark):
    spaces = [chr(i) for i in range(1, 0x3001) if chr(i) in "\t\n\v\f\r" or unicodedata.category(chr(i))[0] == "Z"]
    cells = spark.createDataFrame([(f"{s}१,२३४.५{s}",) for s in spaces], "cell string")
    parsed = cells.select(C.parse_amount("cell").alias("amount"))
    assert {str(r.amount) for r in parsed.collect()} == {"1234.50"}
    assert "regexp_replace" not in parsed._jdf.queryExecution().optimizedPlan().toString()
