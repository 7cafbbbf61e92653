"""Writing clean tables: partition layout, reruns and incremental refresh."""

import datetime as dt
import re

from helpers import bag
from ledgerlake.plans import jobs, queries


def test_refresh_writes_only_pending_and_is_idempotent(spark, sf001, tmp_path):
    out = str(tmp_path / "clean")
    first = jobs.refresh_pending_reports(spark, sf001, out).collect()
    assert first and all(r.n_rows >= 0 for r in first)
    pending = {(r.city, r.topic, r.period) for r in queries.pending_partitions(spark, sf001).collect()}
    assert {(r.city, r.topic, r.period) for r in first} <= pending
    written = jobs.read_clean_table(spark, out, "budget_expense").count()
    again = jobs.refresh_pending_reports(spark, sf001, out).collect()
    assert bag(first) == bag(again)
    assert jobs.read_clean_table(spark, out, "budget_expense").count() == written
    for r in first:
        if r.rejected:
            assert r.n_rows == 0


def test_clean_tables_hold_the_clean_rows_and_a_rerun_writes_nothing(spark, sf001, tmp_path):
    from ledgerlake.operators import ingest
    from ledgerlake.sources.tables import Tables

    out = str(tmp_path / "all")
    for topic in ("budget_expense", "local_activities"):
        want = ingest.ingest(Tables(spark, sf001), topic)
        got = jobs.clean_table(spark, sf001, topic, out)
        assert got.columns == want.rows.columns
        assert bag(got.collect()) == bag(want.rows.collect())
        assert bag(jobs.read_rejects(spark, out, topic).collect()) == bag(want.rejects.collect())
    files = sorted(str(p) for p in (tmp_path / "all").rglob("*.parquet"))
    assert any("/fiscal_year=" in f and "/month=" in f for f in files)
    jobs.clean_table(spark, sf001, "budget_expense", out)
    assert sorted(str(p) for p in (tmp_path / "all").rglob("*.parquet")) == files
    report = queries.budget_expense_report(spark, sf001, clean_root=out)
    assert bag(report.collect()) == bag(queries.budget_expense_report(spark, sf001).collect())
    one_year = jobs.read_clean_table(spark, out, "budget_expense").where("fiscal_year = '2080-81'")
    plan = one_year._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^]]*fiscal_year", plan)


class MadeUpTables:
    """Activity workbooks of one city: ``files`` maps a path to its time and its number of cells per row."""

    def __init__(self, spark, files):
        rows = []
        for path, (_, width) in files.items():
            rows += [(path, 4, [" आ.व. : २०८०/८१ "]), (path, 5, [f"h{i}" for i in range(width)]),
                     (path, 6, ["१", "Road", "१,०००", "500", "50.00", "x"][:width])]
        self.municipalities = spark.createDataFrame([("c", "न")], "city string, name_ne string")
        self.sheet_rows = spark.createDataFrame(rows, "path string, row_no int, cells array<string>")
        self._times = spark.createDataFrame([(p, dt.datetime(2024, 1, t)) for p, (t, _) in files.items()],
                                            "path string, modification_time timestamp")

    def file_times(self):
        return self._times


def test_a_rejected_revision_empties_its_report(spark, tmp_path):
    old, new = "landing/c/local_activities/2080-81/a.xlsx", "landing/c/local_activities/2080-81/b.xlsx"
    other = "landing/c/local_activities/2079-80/a.xlsx"
    out, topic = str(tmp_path), "local_activities"

    def state(files, **options):
        jobs.write_clean_table(MadeUpTables(spark, files), topic, out, **options)
        return ({r.path for r in jobs.read_clean_table(spark, out, topic).collect()},
                {(r.path, r.reason) for r in jobs.read_rejects(spark, out, topic).collect()})

    rows, rejects = state({old: (1, 6), other: (1, 6)})
    assert rows == {old, other} and {p for p, _ in rejects} == {old, other}
    assert state({old: (1, 6), new: (2, 5), other: (1, 6)}) == (
        {other}, {(new, "bad_header_width")} | {r for r in rejects if r[0] == other})
    # Corrected in place: cleaned again because its time changed.
    assert state({old: (1, 6), new: (3, 6), other: (1, 6)})[0] == {new, other}
    assert state({new: (3, 6)}, complete=False)[0] == {new, other}
    assert state({new: (3, 6)})[0] == {new}


def test_upload_jobs_change_the_landing_table_once(spark, sf001, tmp_path):
    changes = str(tmp_path / "changes")
    listing = lambda: {r.path: r.length for r in jobs.read_landing(spark, sf001, changes).collect()}
    before = listing()
    outcome = jobs.add_uploaded_files(spark, sf001, changes).collect()
    added = {r.target_path for r in outcome if r.outcome == "added"}
    after = listing()
    assert added and set(after) - set(before) == added
    assert not [r for r in jobs.add_uploaded_files(spark, sf001, changes).collect() if r.outcome == "added"]
    assert listing() == after
    replaced = bag(jobs.replace_changed_files(spark, sf001, changes).collect())
    assert bag(jobs.replace_changed_files(spark, sf001, changes).collect()) == replaced
    gone = {r.target_path for r in jobs.remove_datasets(spark, sf001, changes).collect() if r.outcome == "deleted"}
    assert gone and set(listing()) == set(after) - gone
    assert not [r for r in jobs.remove_datasets(spark, sf001, changes).collect() if r.outcome == "deleted"]


def test_validation_does_not_read_file_bytes(spark, sf001):
    plan = queries.validate_upload_keys(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "content" not in plan
