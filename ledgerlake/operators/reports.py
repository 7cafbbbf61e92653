"""Report queries over the clean tables: filters, translation, reshaping.

Each function takes clean rows (from :mod:`ledgerlake.operators.ingest`) and
returns a DataFrame.  Filters are plain column predicates so Catalyst pushes
them towards the scan; translation is a left join to a de-duplicated glossary,
which is small enough for the planner to broadcast by its own size check.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.columns import leading_year, month_no, squash_whitespace
from ledgerlake.operators.layouts import QUADRIMESTER_EXPENSE

# Glossary domains of the translated label columns.
BUDGET_SUBHEADING = "budget_subheading"
EXPENSE_TITLE = "expense_title"
ACTIVITY = "activity"
CATEGORY = "category"

TERMS = ("first", "second", "third", "total")


def glossary_entries(glossary: DataFrame, domain: str | None = None) -> DataFrame:
    """One target per (domain, source); among repeated sources the highest ordinal wins."""
    g = glossary if domain is None else glossary.where(F.col("domain") == domain)
    return g.groupBy("domain", "source").agg(F.max_by("target", "ordinal").alias("target"))


def translate_column(df: DataFrame, column: str, glossary: DataFrame, domain: str) -> DataFrame:
    """Replace ``column`` by its glossary target; a miss keeps the value."""
    entries = glossary_entries(glossary, domain).select(
        F.col("source").alias("_src"), F.col("target").alias("_tgt")
    )
    out = df.join(entries, df[column] == entries["_src"], "left")
    return out.withColumn(column, F.coalesce(F.col("_tgt"), F.col(column))).drop("_src", "_tgt")


def _as_set(values: Iterable[str] | None) -> list[str] | None:
    if values is None:
        return None
    seen: list[str] = []
    for v in values:
        if v not in seen:
            seen.append(v)
    return seen


def _in(column: str, values: Sequence[str] | None) -> Column:
    values = _as_set(values)
    if values is None:
        return F.lit(True)
    if not values:
        return F.lit(False)
    return F.col(column).isin(*values)


def localize_headers(df: DataFrame, layout, lang: str = "en") -> DataFrame:
    """Rename layout columns to their display names in ``lang`` ('en' or 'ne'); other columns stay.

    Display names hold dots, tabs and a leading space, so this is the last
    projection of a report, after every filter on the plain names.
    """
    from ledgerlake.operators.layouts import CATEGORY_ENGLISH, CATEGORY_NEPALI

    names = layout.english_names() if lang == "en" else layout.nepali_names()
    names = dict(names, category=CATEGORY_ENGLISH if lang == "en" else CATEGORY_NEPALI)
    return df.withColumnsRenamed({c: names[c] for c in df.columns if c in names})


def select_all(df: DataFrame, include_total: bool = True) -> DataFrame:
    """Every row; without ``include_total`` the stored total rows are left out (null markers stay)."""
    return df if include_total else df.where(~F.col("is_total"))


def union_reports(*dfs: DataFrame) -> DataFrame:
    """Bag union aligned by column name; columns missing on one side become null."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out


def select_rows(df: DataFrame, selector: Sequence[str], label: str) -> DataFrame:
    """Selector ``total`` keeps stored totals, ``all`` keeps every row, else labels."""
    selector = list(selector)
    if selector and selector[0] == "total":
        return df.where(F.col("is_total"))
    if selector and selector[0] == "all":
        return df
    return df.where(_in(label, selector))


def budget_expense_report(rows: DataFrame, glossary: DataFrame, selector: Sequence[str] = ("total",),
                          cities: Sequence[str] | None = None, months: Sequence[str] | None = None,
                          lang: str = "en") -> DataFrame:
    """Monthly budget and spending across cities and months.

    Null code and name read as '', a null capital expenditure as 0; nothing
    else is filled.  With ``lang='en'`` names are translated before the
    selector is applied.
    """
    df = rows.where(_in("city", cities) & _in("month", months))
    df = df.withColumns({
        "code": F.coalesce("code", F.lit("")),
        "name": F.coalesce("name", F.lit("")),
        "spent_capital": F.coalesce("spent_capital", F.lit(0).cast("decimal(20,2)")),
    })
    if lang == "en":
        df = translate_column(df, "name", glossary, BUDGET_SUBHEADING)
    df = select_rows(df, selector, "name")
    return df.select(
        "city", "fiscal_year", "month", month_no("month").alias("month_no"), "row_no",
        "serial", "code", "name", "budget_current", "budget_capital", "budget_total",
        "spent_current", "spent_capital", "spent_total", "spent_pct",
        "balance_current", "balance_capital", "balance_total", "is_total",
    )


def quadrimester_expense_report(rows: DataFrame, glossary: DataFrame, selector: Sequence[str] = ("all",),
                                cities: Sequence[str] | None = None, years: Sequence[str] | None = None,
                                lang: str = "en") -> DataFrame:
    """Four-month expense heads by city and fiscal year."""
    df = rows.where(_in("city", cities) & _in("fiscal_year", years))
    if lang == "en":
        df = translate_column(df, "title", glossary, EXPENSE_TITLE)
    df = select_rows(df, selector, "title")
    return df.select("city", "fiscal_year", "row_no", *QUADRIMESTER_EXPENSE.columns, "is_total")


def local_activities_report(rows: DataFrame, glossary: DataFrame, selector: Sequence[str] = ("all",),
                            activities: Sequence[str] | None = None, cities: Sequence[str] | None = None,
                            years: Sequence[str] | None = None, lang: str = "en") -> DataFrame:
    """Activities by category, city and fiscal year.

    White space in activity names is collapsed first; with ``lang='en'``
    activity and category are translated; then the category selector and the
    activity filter apply.  The total row keeps its inherited category.
    """
    df = rows.where(_in("city", cities) & _in("fiscal_year", years))
    df = df.withColumn("activity", squash_whitespace("activity"))
    if lang == "en":
        df = translate_column(df, "activity", glossary, ACTIVITY)
        df = translate_column(df, "category", glossary, CATEGORY)
    df = select_rows(df, selector, "category")
    if activities is not None:
        df = df.where(_in("activity", activities))
    return df.select(
        "city", "fiscal_year", "row_no", "serial", "activity", "allocation", "spent",
        "spent_pct", "balance", "category", "is_total",
    )


def quadrimester_terms(rows: DataFrame, terms: Sequence[str] = TERMS) -> DataFrame:
    """One row per input row and requested term with that term's budget and spending.

    A single ``inline`` over an array of per-term structs: no join, no shuffle.
    """
    wanted = [t for t in TERMS if t in set(terms)]
    if not wanted:
        return rows.sparkSession.createDataFrame([], _TERMS_SCHEMA)
    null_money = F.lit(None).cast("decimal(20,2)")
    blocks = []
    for t in wanted:
        if t == "total":
            budget, spent, balance, pct = (F.col("budget_total"), F.col("spent_total"),
                                           F.col("balance_total"), F.col("spent_pct"))
        else:
            budget, spent, balance, pct = (F.col(f"{t}_budget"), F.col(f"{t}_spent"), null_money,
                                           F.lit(None).cast("decimal(9,2)"))
        blocks.append(F.struct(
            F.lit(t).alias("term"), F.lit(TERMS.index(t) + 1).alias("term_no"),
            budget.alias("budget"), spent.alias("spent"), balance.alias("balance"), pct.alias("spent_pct"),
        ))
    out = rows.select("city", "fiscal_year", "row_no", "serial", "code", "title", F.inline(F.array(*blocks)))
    return out.select("city", "fiscal_year", "row_no", "term", "term_no", "serial", "code", "title",
                      "budget", "spent", "balance", "spent_pct")


_TERMS_SCHEMA = (
    "city string, fiscal_year string, row_no int, term string, term_no int, serial string, code string, "
    "title string, budget decimal(20,2), spent decimal(20,2), balance decimal(20,2), spent_pct decimal(9,2)"
)


def period_order(topic: Column, period: Column) -> Column:
    """Sort key of a period: BS month position, or the leading year of a fiscal year."""
    return F.when(topic == F.lit("budget_expense"), month_no(period)).otherwise(leading_year(period))


def report_filter_options(periods: DataFrame) -> DataFrame:
    """Periods on offer per (topic, city), with a dense calendar position.

    ``periods`` has ``topic, city, period``; it is made distinct first, so
    the window only ever sees one row per period.
    """
    from pyspark.sql import Window

    distinct = periods.select("topic", "city", "period").distinct()
    order = Window.partitionBy("topic", "city").orderBy(
        period_order(F.col("topic"), F.col("period")).asc_nulls_last()
    )
    return distinct.withColumn("position", F.dense_rank().over(order).cast("int"))


def report_totals(be: DataFrame, qe: DataFrame, la: DataFrame) -> DataFrame:
    """Stored total rows of the three layouts in one table, values as stored."""
    def pick(df: DataFrame, topic: str, month: Column, budget: str, spent: str, balance: str) -> DataFrame:
        return df.where(F.col("is_total")).select(
            F.lit(topic).alias("topic"), "city", "fiscal_year", month.alias("month"), "row_no",
            F.col(budget).alias("budget"), F.col(spent).alias("spent"), F.col(balance).alias("balance"),
            "spent_pct",
        )
    null_month = F.lit(None).cast("string")
    return (
        pick(be, "budget_expense", F.col("month"), "budget_total", "spent_total", "balance_total")
        .unionByName(pick(qe, "quadrimester_expense", null_month, "budget_total", "spent_total", "balance_total"))
        .unionByName(pick(la, "local_activities", null_month, "allocation", "spent", "balance"))
    )


def lookup_balances(rows: DataFrame, city: str, month: str, names: Sequence[str | None],
                    limit: int = 50) -> DataFrame:
    """Balances of one city and month by subheading name; a null name finds null-named rows."""
    listed = [n for n in names if n is not None]
    match = F.col("name").isin(*listed) if listed else F.lit(False)
    if any(n is None for n in names):
        match = match | F.col("name").isNull()
    df = rows.where((F.col("city") == city) & (F.col("month") == month) & match)
    return (
        df.orderBy(F.col("fiscal_year").asc_nulls_first(), "row_no")
        .limit(limit)
        .select("fiscal_year", "row_no", "name", "balance_current", "balance_capital", "balance_total")
    )


def chart_series(rows: DataFrame, columns: Sequence[str], keys: Sequence[str] = ("city", "fiscal_year", "row_no"),
                 default_type: str = "decimal(20,2)") -> DataFrame:
    """Project columns for a chart; a requested column the table lacks reads as 0."""
    present = set(rows.columns)
    out = [F.col(k) for k in keys]
    for c in columns:
        out.append(F.col(c) if c in present else F.lit(0).cast(default_type).alias(c))
    return rows.select(*out)


def preview_rows(report: DataFrame, n: int = 20) -> DataFrame:
    """First ``n`` monthly report rows in a fixed order, numbered 1..n.

    The limit is the feature: Spark plans ``orderBy().limit()`` as a
    distributed top-k, never a full sort on one task.
    """
    from pyspark.sql import Window

    top = report.orderBy("city", F.col("fiscal_year").asc_nulls_first(), "month_no", "row_no").limit(n)
    w = Window.orderBy("city", F.col("fiscal_year").asc_nulls_first(), "month_no", "row_no")
    return top.select(
        F.row_number().over(w).cast("int").alias("position"),
        "city", "fiscal_year", "month", "row_no", "name", "budget_total", "spent_total",
    )


def order_as_requested(report: DataFrame, cities: Sequence[str] | None, months: Sequence[str]) -> DataFrame:
    """Number report rows by requested city order, then month order, then year and sheet row.

    ``cities=None`` asks for every city, in descending name order.  A
    repeated request value counts at its first position.  Positions come
    from a range-partitioned sort with per-partition offsets
    (:func:`~ledgerlake.operators.ranking.global_position`), never from a
    single-task window.
    """
    from ledgerlake.operators.ranking import global_position

    months = _as_set(months) or []
    df = report.where(F.col("month").isin(*months)) if months else report.limit(0)
    if cities is None:
        city_key = F.col("city").desc()
    else:
        cities = _as_set(cities) or []
        df = df.where(F.col("city").isin(*cities)) if cities else df.limit(0)
        df = df.withColumn("_c", F.array_position(F.array(*[F.lit(c) for c in cities]), F.col("city")))
        city_key = F.col("_c")
    df = df.withColumn("_m", F.array_position(F.array(*[F.lit(m) for m in months]), F.col("month")))
    ranked = global_position(df, [city_key, F.col("_m"), F.col("fiscal_year").asc_nulls_first(), F.col("row_no")])
    return ranked.select("position", "city", "fiscal_year", "month", "row_no", "spent_total")


def scan_report_partitions(rows: DataFrame, cities: Sequence[str], months: Sequence[str]) -> DataFrame:
    """Clean monthly rows of the requested cities and months; absent pairs add nothing."""
    return rows.where(_in("city", cities) & _in("month", months)).select(
        "city", "fiscal_year", "month", "row_no", "path"
    )
