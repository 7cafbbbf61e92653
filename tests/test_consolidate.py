"""The store of all cleaned reports against a plain replay."""

import json
import os
import re
from decimal import Decimal

from helpers import bag
from ledgerlake.functions.columns import BS_MONTHS, REPORT_TOPICS
from ledgerlake.operators import ingest
from ledgerlake.operators.layouts import LAYOUTS
from ledgerlake.plans import queries
from ledgerlake.plans.consolidate import consolidate_reports, unmet_report_requests
from ledgerlake.sources.tables import Tables

DIGITS = str.maketrans("०१२३४५६७८९", "0123456789")
COMMON = {"budget_expense": ("name", "budget_total", "spent_total", "balance_total"),
          "quadrimester_expense": ("title", "budget_total", "spent_total", "balance_total"),
          "local_activities": ("activity", "allocation", "spent", "balance")}


def amount(value, brackets):
    if value is None or not isinstance(value, str):
        return None if value is None else round(Decimal(value), 2)
    text = value.translate(DIGITS).replace(",", "")
    text = (re.sub("[()]", "", text) if brackets else text).strip()
    return Decimal(text) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text) else None


def replay(spark, base):
    t, rows, cached = Tables(spark, base), [], set()
    for r in t.report_envelopes.collect():
        _, city, topic, period, _ = r.path.split("/")
        try:
            body = json.loads(r.body, parse_float=Decimal)
            records = json.loads(body["data"], parse_float=Decimal) if isinstance(body["data"], str) else body["data"]
        except ValueError:
            continue
        if topic not in REPORT_TOPICS or not records:
            continue
        layout, names = LAYOUTS[topic], LAYOUTS[topic].nepali_names()
        found = re.search("[०-९]{4}/[०-९]{2}", body["metadata"] or "")
        report = (topic, city, period, None) if period not in BS_MONTHS else (
            topic, city, found and found[0].translate(DIGITS).replace("/", "-"), period)
        cached.add(report)
        for i, x in enumerate(records):
            label, *amounts = COMMON[topic]
            serial = x.get(names["serial"])
            rows.append((*report, i + 1, "envelope", serial, x.get(names[label]) or "",
                         *[amount(x.get(names[a]), layout.drop_brackets) for a in amounts], serial == layout.total_marker))
    for topic in REPORT_TOPICS:
        for r in ingest.ingest(t, topic).rows.collect():
            report = (topic, r.city, r.fiscal_year, r.asDict().get("month"))
            if report not in cached:
                label, *amounts = COMMON[topic]
                rows.append((*report, r.row_no, "workbook", r.serial, r[label] or "", *[r[a] for a in amounts], r.is_total))
    return rows


def files(root):
    return sorted(os.path.join(d, f) for d, _, names in os.walk(root) for f in names)


def test_equals_a_replay_and_a_rerun_writes_nothing(spark, sf001, odd, tmp_path):
    for n, base in enumerate((sf001, odd)):
        out = str(tmp_path / str(n))
        want = bag(replay(spark, base))
        assert bag(consolidate_reports(spark, base, out).collect()) == want
        written = files(out)
        assert bag(consolidate_reports(spark, base, out).collect()) == want
        assert files(out) == written


def made_up_tables(spark, base, target, bodies):
    """The tables of ``base``, with envelopes made up for the test."""
    target.mkdir()
    for table in os.listdir(base):
        if table != "report_envelopes.parquet":
            os.symlink(f"{base}/{table}", target / table)
    spark.createDataFrame(list(bodies.items()), "path string, body string").write.parquet(
        str(target / "report_envelopes.parquet"))
    return str(target)


def test_changed_emptied_and_unreadable_envelopes(spark, odd, tmp_path):
    names, out = LAYOUTS["local_activities"].nepali_names(), str(tmp_path / "out")

    def body(spent):
        return json.dumps({"metadata": "", "data": [{names["activity"]: "Road", names["spent"]: spent}, {}]})

    def run(name, bodies):
        base = made_up_tables(spark, odd, tmp_path / name, {f"landing/{c}/local_activities/2090-91/data.json": b
                                                            for c, b in bodies.items()})
        return sorted((r.city, r.row_no, r.label, r.spent) for r in consolidate_reports(spark, base, out).where(
            "fiscal_year = '2090-91'").collect())

    assert run("first", {"a": body("१,०००.5"), "b": body(7), "c": "{"}) == [
        ("a", 1, "Road", Decimal("1000.50")), ("a", 2, "", None), ("b", 1, "Road", 7), ("b", 2, "", None)]
    assert run("second", {"a": body(2.345), "b": '{"metadata": "", "data": []}', "c": "{"}) == [
        ("a", 1, "Road", Decimal("2.35")), ("a", 2, "", None)]
    assert [tuple(r)[:2] for r in spark.read.parquet(f"{out}/quarantine").select("path", "reason").collect()] == [
        ("landing/c/local_activities/2090-91/data.json", "unparsable")]


def test_unmet_requests(spark, sf001, odd):
    def value(query, key):
        found = [p.partition("=") for p in (query or "").split("&") if p.split("=")[0] == key]
        return found[0][2] if found and found[0][1] else None

    for base in (sf001, odd):
        held = {r[:3] for r in replay(spark, base)}
        anything = {r[:2] for r in held}
        asked = {}
        for r in {r.event_id: r for r in Tables(spark, base).api_requests.collect()}.values():
            topic, city, year = r.route.removeprefix("/api/"), value(r.query, "city"), value(r.query, "year")
            if r.method == "GET" and r.route.startswith("/api/") and topic in REPORT_TOPICS and city is not None:
                if (topic, city) not in anything if year is None else (topic, city, year) not in held:
                    asked.setdefault((topic, city, year), []).append(r)
        urls = {}
        manifest = sorted(queries.harvest_manifest(spark, base).collect(), key=lambda r: r.target_path, reverse=True)
        for r in sorted(manifest, key=lambda r: r.fetched_at):
            urls[r.topic, r.city, r.fiscal_year] = r.url
        want = [(*k, len(v), len({r.client_ip for r in v}), max(r.ts for r in v), k[2] and urls.get(k)) for k, v in asked.items()]
        assert want
        assert bag(unmet_report_requests(spark, base).collect()) == bag(want)
