"""A workbook landed again with a corrected fiscal year leaves no rows under the old one."""

import datetime as dt

from ledgerlake.operators.layouts import BUDGET_EXPENSE
from ledgerlake.plans import jobs
from ledgerlake.streaming import jobs as stream_jobs

PATH = "landing/aaa/budget_expense/baisakh/report.xlsx"
ENVELOPES = "path string, body string"


def land(spark, base, year, hour):
    """Write the tables for one made-up monthly workbook of the given fiscal year; its file arrives anew."""
    body = [(4, [f" आ.व. : {year}  अवधी :  २०८०/०१/०१-२०८०/०१/३० "]), (6, list(BUDGET_EXPENSE.nepali)),
            (7, ["१", "c", "शाखा", *["१०"] * 10]), (8, ["जम्मा", None, None, *["१०"] * 10])]
    spark.createDataFrame([(PATH, n, cells) for n, cells in body], "path string, row_no int, cells array<string>").write.mode(
        "overwrite").parquet(f"{base}/sheet_rows.parquet")
    spark.createDataFrame([("aaa", "ख")], "city string, name_ne string").write.mode("overwrite").parquet(
        f"{base}/municipalities.parquet")
    spark.createDataFrame([], ENVELOPES).write.mode("overwrite").parquet(f"{base}/report_envelopes.parquet")
    spark.createDataFrame([(PATH, dt.datetime(2024, 1, 1, hour), 3, b"abc")],
                          "path string, modification_time timestamp_ntz, length long, content binary").write.mode(
        "append").parquet(f"{base}/landed_files.parquet")


def years(rows):
    return sorted((r.fiscal_year, r.row_no) for r in rows.collect())


def test_stream_moves_the_report(spark, tmp_path):
    base, root = str(tmp_path / "base"), str(tmp_path / "run")
    land(spark, base, "२०७९/८०", 1)
    assert years(stream_jobs.ingest_reports_stream(spark, base, root)) == [("2079-80", 7), ("2079-80", 8)]
    land(spark, base, "२०८०/८१", 2)
    assert years(stream_jobs.ingest_reports_stream(spark, base, root)) == [("2080-81", 7), ("2080-81", 8)]


def test_refresh_moves_the_report(spark, tmp_path):
    out = str(tmp_path / "clean")
    for i, (year, want) in enumerate([("२०७९/८०", "2079-80"), ("२०८०/८१", "2080-81")]):
        base = str(tmp_path / f"landed-{i}")
        land(spark, base, year, i + 1)
        jobs.refresh_pending_reports(spark, base, out)
        assert years(jobs.read_clean_table(spark, out, "budget_expense")) == [(want, 7), (want, 8)]
