"""Checks and changes between reports against plain replays of the same clean rows."""

import inspect
import re
from collections import defaultdict
from decimal import Decimal

import pytest

from helpers import bag
from ledgerlake.functions.columns import BS_MONTHS
from ledgerlake.operators import checks, over_time
from ledgerlake.plans import jobs, queries
from ledgerlake.sources.tables import Tables

TOPICS = ("budget_expense", "quadrimester_expense", "local_activities", "health_employee_details")
MONTHS = BS_MONTHS[3:] + BS_MONTHS[:3]


@pytest.fixture(scope="module")
def clean(spark, sf001, odd, tmp_path_factory):
    """Clean tables of both sets of test data, by their folder."""
    roots = {}
    for base in (sf001, odd):
        roots[base] = str(tmp_path_factory.mktemp("clean"))
        for topic in TOPICS:
            jobs.write_clean_table(Tables(spark, base), topic, roots[base])
    return roots


def squash(text):
    return re.sub(r"\s+", " ", text).strip()


def total(values):
    kept = [v for v in values if v is not None]
    return sum(kept) if kept else None


def test_arithmetic(spark, sf001, odd, clean):
    rules = {
        "budget_expense": lambda r: {
            "budget_total": (r.budget_current, r.budget_capital), "spent_total": (r.spent_current, r.spent_capital or 0),
            "balance_current": (r.budget_current, neg(r.spent_current)),
            "balance_capital": (r.budget_capital, neg(r.spent_capital or Decimal(0))),
            "balance_total": (r.budget_total, neg(r.spent_total))},
        "quadrimester_expense": lambda r: {
            "budget_total": (r.first_budget, r.second_budget, r.third_budget),
            "spent_total": (r.first_spent, r.second_spent, r.third_spent),
            "balance_total": (r.budget_total, neg(r.spent_total))},
        "local_activities": lambda r: {"balance": (r.allocation, neg(r.spent))},
    }

    def neg(x):
        return None if x is None else -x

    for base in (sf001, odd):
        want = []
        for topic, rule in rules.items():
            for r in jobs.read_clean_table(spark, clean[base], topic).collect():
                for name, parts in rule(r).items():
                    if r[name] is not None and None not in parts and sum(parts) != r[name]:
                        want.append((topic, r.city, r.fiscal_year, r.asDict().get("month"), r.row_no, name, r.path, r[name],
                                     sum(parts), r[name] - sum(parts)))
        assert want
        assert bag(queries.audit_report_arithmetic(spark, base, clean[base]).collect()) == bag(want)


def test_empty_capital_spending_counts_as_zero(spark):
    names = [c for parts in checks.ARITHMETIC["budget_expense"].items() for c in (parts[0], *(p.lstrip("+-") for p in parts[1]))]
    row = dict.fromkeys(names, Decimal(0)) | {"spent_capital": None, "spent_current": Decimal(4), "spent_total": Decimal(5)}
    schema = "city string, fiscal_year string, month string, row_no int, path string, " + ", ".join(
        f"{c} decimal(20,2)" for c in row)
    frame = spark.createDataFrame([("a", "2080-81", "asar", 7, "p", *row.values())], schema)
    found = {r.amount: r.computed for r in checks.audit_arithmetic(frame, "budget_expense").collect()}
    assert found == {"spent_total": 4, "balance_current": -4, "balance_total": -5}


def test_budget_amendments(spark, sf001, odd, clean):
    for base in (sf001, odd):
        lines = defaultdict(lambda: defaultdict(list))
        for r in jobs.read_clean_table(spark, clean[base], "budget_expense").collect():
            if not r.is_total and r.fiscal_year is not None and r.code is not None:
                lines[r.city, r.fiscal_year, r.code][r.month].append(r)
        want = []
        for line, months in lines.items():
            last = None
            for month in sorted(months, key=MONTHS.index):
                budget = total(r.budget_total for r in months[month])
                if budget is None:
                    continue
                if last and last[1] != budget:
                    want.append((*line, month, min(months[month], key=lambda r: r.row_no).name, *last, budget))
                last = (month, budget)
        got = queries.budget_amendments(spark, base, clean[base]).select(
            "city", "fiscal_year", "code", "month", "name", "previous_month", "old_budget", "new_budget").collect()
        assert bag(got) == bag(want)


def test_recurring_activities(spark, sf001, odd, clean):
    for base in (sf001, odd):
        rows = jobs.read_clean_table(spark, clean[base], "local_activities").collect()
        programs = {(r.city, r.fiscal_year, r.row_no) for r in queries.activity_hierarchy(spark, base, clean[base]).collect()
                    if r.level == "program"}
        years, found = defaultdict(set), defaultdict(lambda: defaultdict(list))
        for r in rows:
            years[r.city].add(r.fiscal_year)
            if (r.city, r.fiscal_year, r.row_no) in programs and squash(r.activity):
                found[r.city, squash(r.activity)][r.fiscal_year].append(r)
        want = []
        for (city, activity), yearly in found.items():
            run = []
            for year in [*sorted(years[city]), None]:
                if year in yearly:
                    run.append(year)
                    continue
                if len(run) > 1:
                    kept = [r for y in run for r in yearly[y]]
                    want.append((city, activity, run[0], run[-1], len(run), len(kept), total(r.allocation for r in kept),
                                 total(r.spent for r in kept)))
                run = []
        assert bag(queries.recurring_activities(spark, base, clean[base]).collect()) == bag(want)


def test_an_activity_that_pauses_starts_a_new_run(spark):
    """Activities are made up; the city has no report for 2078-79."""
    years = {"Road": "2075-76 2076-77 2079-80 2080-81", "School ": "2077-78 2079-80", "Fair": "2075-76 2077-78"}
    rows = [("a", year, 10 * i + 1, str(i + 1), name, Decimal(5), None, False) for y in
            sorted({y for v in years.values() for y in v.split()})
            for i, (name, year) in enumerate((n, y) for n, v in years.items() if y in v)]
    frame = spark.createDataFrame(rows, "city string, fiscal_year string, row_no int, serial string, activity string, "
                                        "allocation decimal(20,2), spent decimal(20,2), is_total boolean")
    got = {(r.activity, r.first_year, r.last_year, r.allocation, r.spent) for r in over_time.recurring_activities(frame).collect()}
    assert got == {("Road", "2075-76", "2076-77", 10, None), ("Road", "2079-80", "2080-81", 10, None),
                   ("School", "2077-78", "2079-80", 10, None)}


def test_portal_changes(spark, sf001, odd):
    for base in (sf001, odd):
        portals = defaultdict(lambda: defaultdict(dict))
        for r in sorted(queries.extract_dataset_cards(spark, base).collect(), key=lambda r: r.pos):
            if r.href is not None:
                portals[r.portal][r.fetched_at, r.page_id][r.href] = (r.title, r.modified)
        want = []
        for portal, crawls in portals.items():
            before = {}
            for (at, page), now in sorted(crawls.items()):
                for href in before.keys() | now.keys():
                    if before.get(href) != now.get(href):
                        change = "added" if href not in before else "modified" if href in now else "withdrawn"
                        want.append((page, href, portal, at, change, *now.get(href, (None, None)),
                                     *before.get(href, (None, None))))
                before = now
        assert want
        assert bag(queries.portal_changes(spark, base).collect()) == bag(want)


def test_vacant_health_posts(spark, sf001, odd, clean):
    for base in (sf001, odd):
        provinces = {r.city: r.province for r in Tables(spark, base).municipalities.collect()}
        groups = defaultdict(list)
        for r in jobs.read_clean_table(spark, clean[base], "health_employee_details").collect():
            if not r.is_total and r.sanctioned is not None and r.filled is not None and r.city in provinces:
                groups[r.fiscal_year, provinces[r.city], None if r.post is None else squash(r.post)].append(r)
        want = [(*k, len({r.city for r in v}), sum(r.sanctioned for r in v), sum(r.filled for r in v),
                 sum(max(0, r.sanctioned - r.filled) for r in v)) for k, v in groups.items()]
        assert bag(queries.vacant_health_posts(spark, base, clean[base]).collect()) == bag(want)
