"""English publishing, revisions of delivered amounts and staff lists against plain replays."""

import re
from decimal import Decimal

from helpers import bag
from ledgerlake.operators.layouts import LAYOUTS
from ledgerlake.plans import jobs
from ledgerlake.sources.tables import Tables

DIGITS = str.maketrans("०१२३४५६७८९", "0123456789")


def squash(text):
    return re.sub(r"\s+", " ", text).strip()


def amount(cell, brackets, pattern=r"-?[0-9]+(\.[0-9]+)?"):
    text = (cell or "").translate(DIGITS).replace(",", "")
    text = re.sub("[()]", "", text) if brackets else text
    return Decimal(text.strip()) if re.fullmatch(pattern, text.strip()) else None


def test_published_rows_keep_amounts_and_have_english_tables(spark, sf001, tmp_path):
    clean, out = str(tmp_path / "clean"), str(tmp_path / "out")
    jobs.write_clean_tables(spark, sf001, clean)
    found = jobs.publish_english_reports(spark, sf001, clean, out).collect()
    t = Tables(spark, sf001)
    names = {r.city: r.name_ne for r in t.municipalities.collect()}
    glossary = t.glossary.collect()
    for topic, domain in jobs.LABEL_DOMAINS.items():
        rows = {(r.city, r.fiscal_year, r.asDict().get("month"), r.row_no): r
                for r in jobs.read_clean_table(spark, clean, topic).collect()}
        mine = [r for r in found if r.topic == topic]
        assert len(mine) == len(rows)
        targets = {}
        for r in mine:
            row = rows[r.city, r.fiscal_year, r.month, r.row_no]
            text = row[LAYOUTS[topic].label_column] or ""
            if r.city not in targets:
                cut = lambda x, name=names[r.city]: squash(x.replace(name + " ", ""))
                targets[r.city] = cut, {cut(g.source): g.target for g in sorted(glossary, key=lambda g: g.ordinal) if g.domain == domain}
            cut, known = targets[r.city]
            missed = squash(text) if topic == "local_activities" else text
            assert (r.label, r.translated) == (known.get(cut(text), missed), cut(text) in known)
            assert r.balance == (row.balance if topic == "local_activities" else row.balance_total)
        assert set(LAYOUTS[topic].english) <= set(spark.read.parquet(f"{out}/{topic}").columns)


def test_staff_lists_become_typed_posts(spark, sf001, tmp_path):
    out = str(tmp_path / "staff")
    found = jobs.ingest_health_employees(spark, sf001, out).collect()
    cells = {(r.path, r.row_no): r.cells for r in Tables(spark, sf001).sheet_rows.where(
        "path like '%/health_employee_details/%'").collect()}
    paths = {r.path for r in found}
    assert found and len(found) == sum(p in paths and n > 5 for p, n in cells)
    for r in found:
        row = (cells[r.path, r.row_no] + [None] * 6)[:6]
        assert (r.serial, r.post, r.institution) == (row[0], row[1], row[3])
        assert (r.level, r.sanctioned, r.filled) == tuple(amount(row[i], False, "-?[0-9]+") for i in (2, 4, 5))
        assert r.is_total == (row[0] == "जम्मा")
    files = sorted(map(str, tmp_path.rglob("*.parquet")))
    assert bag(jobs.ingest_health_employees(spark, sf001, out).collect()) == bag(found)
    assert sorted(map(str, tmp_path.rglob("*.parquet"))) == files and any("fiscal_year=" in f for f in files)
