"""Cleaning of landed workbooks into typed report tables.

The decoded sheets arrive as ``sheet_rows(path, row_no, cells)``.  For each
report layout the job

1. summarises every workbook in one pass (banner, header cells),
2. keeps one workbook per report partition: the latest modification time,
   then the smallest path,
3. rejects a kept workbook whole when its header row has the wrong width,
4. names the body cells by position, parses the amounts and records every
   cell that holds text but no number in a rejects table.

Everything is a DataFrame plan.  The big table is scanned for the summary
(a partial aggregate that shrinks to one row per workbook) and for the body,
which is joined to the chosen workbooks on ``path``; AQE turns that join into
a broadcast when the chosen list is small and keeps a shuffle join when it is
not.  The per-workbook fill-down of activity categories is a window on
``path``, which that join already partitions by.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.columns import (
    BS_MONTHS,
    amount_reject_reason,
    devanagari_fiscal_year,
    has_topic,
    is_surely_amount,
    parse_amount,
    path_depth,
    path_part,
)
from ledgerlake.operators.layouts import (
    BUDGET_EXPENSE,
    HEALTH_EMPLOYEES,
    LAYOUTS,
    LOCAL_ACTIVITIES,
    QUADRIMESTER_EXPENSE,
    Layout,
)
from ledgerlake.sources.tables import Tables

FISCAL_YEAR_FOLDER = r"^[0-9]{4}-[0-9]{2}$"

REJECT_COLUMNS = ("path", "row_no", "column", "text", "reason")


class Cleaned(NamedTuple):
    """A clean report table and the rejects found while building it."""

    rows: DataFrame
    rejects: DataFrame


def head_rows(sheet_rows: DataFrame, rows: tuple[int, ...] = (4, 5, 6)) -> DataFrame:
    """Banner (row 4 cell 1) and the cells of rows 5 and 6 of each workbook that has any of them.

    Only the few head rows are aggregated, so the string-valued aggregate
    stays small; everything else about a workbook is keyed by its path.
    """
    head = sheet_rows.where(F.col("row_no").isin(*rows))
    return head.groupBy("path").agg(
        F.max(F.when(F.col("row_no") == 4, F.try_element_at("cells", F.lit(1)))).alias("banner"),
        F.max(F.when(F.col("row_no") == 5, F.col("cells"))).alias("row5"),
        F.max(F.when(F.col("row_no") == 6, F.col("cells"))).alias("row6"),
    )


def workbook_summary(sheet_rows: DataFrame) -> DataFrame:
    """One row per workbook path: its folder parts, banner and rows 5 and 6.

    The path list is a hash aggregate on the path column alone; the head rows
    come from :func:`head_rows`; both are keyed by path, so they join without
    another shuffle of the sheet.
    """
    paths = sheet_rows.select("path").distinct()
    return (
        paths.join(head_rows(sheet_rows), "path", "left")
        .select(
            "path",
            path_part("path", 2).alias("city"),
            path_part("path", 3).alias("topic"),
            path_part("path", 4).alias("period"),
            path_part("path", 5).alias("file_name"),
            (path_depth("path") == 5).alias("well_formed"),
            "banner",
            "row5",
            "row6",
        )
    )


def _layout_filter(layout: Layout) -> Column:
    ok = F.col("well_formed") & (F.col("topic") == layout.topic) & F.col("path").endswith(".xlsx")
    if layout.yearly:
        return ok & F.col("period").rlike(FISCAL_YEAR_FOLDER)
    return ok & F.col("period").isin(*BS_MONTHS)


def partition_keys(layout: Layout) -> list[str]:
    return ["city", "fiscal_year"] if layout.yearly else ["city", "fiscal_year", "month"]


def candidate_workbooks(tables: Tables, layout: Layout) -> DataFrame:
    """Workbooks of one layout with partition keys, banner, header and file time."""
    rows = tables.sheet_rows.where(has_topic("path", layout.topic))
    summary = workbook_summary(rows).where(_layout_filter(layout))
    header = F.col("row6") if layout.header_row == 6 else F.col("row5")
    if layout.yearly:
        keyed = summary.withColumn("fiscal_year", F.col("period")).withColumn("month", F.lit(None).cast("string"))
    else:
        keyed = summary.withColumn("fiscal_year", devanagari_fiscal_year("banner")).withColumn("month", F.col("period"))
    return keyed.withColumn("header", header).join(tables.file_times(), "path", "left")


def choose_workbooks(candidates: DataFrame, keys: list[str]) -> DataFrame:
    """One workbook per partition: latest modification time, then smallest path.

    One window pass over the candidate list (a row per workbook), which also
    counts the candidates; a missing modification time loses to any known one.
    """
    per_partition = Window.partitionBy(*keys)
    newest_first = per_partition.orderBy(F.col("modification_time").desc_nulls_last(), F.col("path"))
    return (
        candidates.withColumn("_rank", F.row_number().over(newest_first))
        .withColumn("n_candidates", F.count("*").over(per_partition))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def chosen_workbooks(tables: Tables, layout: Layout) -> DataFrame:
    """Chosen workbook per partition with ``rejected`` and the reject reason."""
    chosen = choose_workbooks(candidate_workbooks(tables, layout), partition_keys(layout))
    reason = (
        F.when(F.col("header").isNull(), F.lit("no_header"))
        .when(F.size("header") != layout.width, F.lit("bad_header_width"))
    )
    chosen = chosen.withColumn("reject_reason", reason)
    if layout is BUDGET_EXPENSE:
        chosen = chosen.join(tables.municipalities.select("city", "name_ne"), "city", "left")
    return chosen


def _body(tables: Tables, layout: Layout, chosen: DataFrame) -> DataFrame:
    """Body rows of the kept workbooks.  ``(path, row_no)`` identifies a sheet row."""
    keep = chosen.where(F.col("reject_reason").isNull())
    cols = ["path", "city", "fiscal_year", "month", "banner"] + (["name_ne"] if layout is BUDGET_EXPENSE else [])
    rows = (
        tables.sheet_rows.where(has_topic("path", layout.topic) & (F.col("row_no") > layout.header_row))
        .join(keep.select(*cols), "path")
    )
    return rows


def _cell(position: int) -> Column:
    return F.try_element_at("cells", F.lit(position))


def _cell_rejects(rows: DataFrame, layout: Layout) -> DataFrame:
    checks = [
        F.struct(
            F.lit(layout.position(c)).alias("column"),
            _cell(layout.position(c)).alias("text"),
            amount_reject_reason(_cell(layout.position(c)), scale, layout.drop_brackets).alias("reason"),
        )
        for c, scale in layout.amounts.items()
    ]
    fine = [is_surely_amount(_cell(layout.position(c)), scale) for c, scale in layout.amounts.items()]
    return (
        rows.where(~reduce(Column.__and__, fine))
        .select("path", "row_no", F.inline(F.array(*checks)))
        .where(F.col("reason").isNotNull())
        .select(*REJECT_COLUMNS)
    )


def _workbook_rejects(chosen: DataFrame, layout: Layout) -> DataFrame:
    return chosen.where(F.col("reject_reason").isNotNull()).select(
        "path",
        F.lit(layout.header_row).alias("row_no"),
        F.lit(None).cast("int").alias("column"),
        F.lit(None).cast("string").alias("text"),
        F.col("reject_reason").alias("reason"),
    )


def _typed_amounts(layout: Layout) -> list[Column]:
    return [
        parse_amount(_cell(layout.position(c)), scale, layout.drop_brackets).alias(c)
        for c, scale in layout.amounts.items()
    ]


def _is_total(layout: Layout) -> Column:
    return F.coalesce(F.col("serial") == F.lit(layout.total_marker), F.lit(False)).alias("is_total")


def ingest_budget_expense(tables: Tables, chosen: DataFrame | None = None) -> Cleaned:
    """Monthly budget-expense workbooks as one typed table.

    Keyed by (city, fiscal_year, month, row_no); the fiscal year comes from the
    banner because monthly folders carry no year.  Text cells lose every
    occurrence of the city's Devanagari name followed by a space.  Nothing is
    filled or recomputed.
    """
    layout = BUDGET_EXPENSE
    chosen = chosen_workbooks(tables, layout) if chosen is None else chosen
    body = _body(tables, layout, chosen)
    prefix = F.concat(F.col("name_ne"), F.lit(" "))

    def text(c: str) -> Column:
        raw = _cell(layout.position(c))
        return F.when(F.col("name_ne").isNull(), raw).otherwise(F.replace(raw, prefix, F.lit(""))).alias(c)

    rows = body.select(
        "city", "fiscal_year", "month", "row_no", "path",
        *[text(c) for c in layout.text_columns],
        *_typed_amounts(layout),
        "banner",
    )
    rows = rows.select(*[c for c in rows.columns if c != "banner"], _is_total(layout), "banner")
    rejects = _workbook_rejects(chosen, layout).unionByName(_cell_rejects(body, layout))
    return Cleaned(rows, rejects)


def ingest_quadrimester_expense(tables: Tables, chosen: DataFrame | None = None) -> Cleaned:
    """Four-month expense workbooks as one typed table keyed by (city, fiscal_year, row_no).

    Bracketed amounts lose their brackets and are never negated.  A null
    title becomes ''; codes stay as they are, repeated or null.
    """
    layout = QUADRIMESTER_EXPENSE
    chosen = chosen_workbooks(tables, layout) if chosen is None else chosen
    body = _body(tables, layout, chosen)
    rows = body.select(
        "city", "fiscal_year", "row_no", "path",
        _cell(1).alias("serial"),
        _cell(2).alias("code"),
        F.coalesce(_cell(3), F.lit("")).alias("title"),
        *_typed_amounts(layout),
        "banner",
    )
    rows = rows.select("city", "fiscal_year", "row_no", "path", *layout.columns, _is_total(layout), "banner")
    rejects = _workbook_rejects(chosen, layout).unionByName(_cell_rejects(body, layout))
    return Cleaned(rows, rejects)


def ingest_local_activities(tables: Tables, chosen: DataFrame | None = None) -> Cleaned:
    """Sectioned activity workbooks as one typed table keyed by (city, fiscal_year, row_no).

    A row whose four amount cells are all empty is a heading: its serial
    becomes the category of the rows from there on.  Rows with neither an
    activity nor an amount are then dropped.  The fill-down is a window over
    each workbook in sheet order, so the result does not depend on how the
    rows are partitioned.
    """
    layout = LOCAL_ACTIVITIES
    chosen = chosen_workbooks(tables, layout) if chosen is None else chosen
    body = _body(tables, layout, chosen)
    amount_cells = [_cell(layout.position(c)) for c in layout.amounts]
    heading = F.coalesce(*amount_cells).isNull()
    in_sheet_order = (
        Window.partitionBy("path").orderBy("row_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    marked = body.withColumn(
        "category", F.last(F.when(heading, _cell(1)), ignorenulls=True).over(in_sheet_order)
    )
    kept = marked.where(F.coalesce(_cell(2), *amount_cells).isNotNull())
    rows = kept.select(
        "city", "fiscal_year", "row_no", "path",
        _cell(1).alias("serial"),
        F.coalesce(_cell(2), F.lit("")).alias("activity"),
        *_typed_amounts(layout),
        "category",
        "banner",
    )
    rows = rows.select(
        "city", "fiscal_year", "row_no", "path", *layout.columns, "category", _is_total(layout), "banner"
    )
    rejects = _workbook_rejects(chosen, layout).unionByName(_cell_rejects(kept, layout))
    return Cleaned(rows, rejects)


def ingest_health_employees(tables: Tables, chosen: DataFrame | None = None) -> Cleaned:
    """Health staff lists as one typed table of posts keyed by (city, fiscal_year, row_no).

    Texts stay as written, levels and numbers of posts become whole numbers, and
    repeated posts stay apart.
    """
    layout = HEALTH_EMPLOYEES
    chosen = chosen_workbooks(tables, layout) if chosen is None else chosen
    body = _body(tables, layout, chosen)
    rows = body.select(
        "city", "fiscal_year", "row_no", "path", "banner", *_typed_amounts(layout),
        *[_cell(layout.position(c)).alias(c) for c in layout.text_columns],
    ).select("city", "fiscal_year", "row_no", "path", *layout.columns, _is_total(layout), "banner")
    return Cleaned(rows, _workbook_rejects(chosen, layout).unionByName(_cell_rejects(body, layout)))


def raw_monthly_names(tables: Tables) -> DataFrame:
    """Subheading names of the chosen monthly workbooks as written, before prefix removal."""
    layout = BUDGET_EXPENSE
    body = _body(tables, layout, chosen_workbooks(tables, layout))
    return body.select("city", _cell(layout.position("name")).alias("raw")).where(F.col("raw").isNotNull())


INGESTERS = {
    BUDGET_EXPENSE.topic: ingest_budget_expense,
    QUADRIMESTER_EXPENSE.topic: ingest_quadrimester_expense,
    LOCAL_ACTIVITIES.topic: ingest_local_activities,
    HEALTH_EMPLOYEES.topic: ingest_health_employees,
}


def ingest(tables: Tables, topic: str, chosen: DataFrame | None = None) -> Cleaned:
    """Clean one layout: all of it, or only the given rows of :func:`chosen_workbooks`."""
    return INGESTERS[topic](tables, chosen)


def layout_of(topic: str) -> Layout:
    return LAYOUTS[topic]
