"""Rules of single operators on a few rows, with the expected result written out."""

import datetime as dt
from decimal import Decimal

from ledgerlake.operators import analytics, catalog, harvest, requests
from ledgerlake.operators.grid import multi_topic_reports

UTC = dt.timezone.utc


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_identical_reports_need_equal_rows_and_different_cities(spark):
    def sheet(city, *cells):
        return [(f"landing/{city}/t/p/f.xlsx", i, list(c)) for i, c in enumerate(cells, 1)]

    data = (sheet("a", ("x", None), ("1",)) + sheet("b", ("x", None), ("1",)) + sheet("c", ("x", ""), ("1",))
            + sheet("d", ("1",), ("x", None)) + [("landing/a/t/p/g.xlsx", 1, ["x", None]), ("landing/a/t/p/g.xlsx", 2, ["1"])])
    found = catalog.identical_reports_across_cities(spark.createDataFrame(data, "path string, row_no int, cells array<string>"))
    assert rows(found) == [("landing/a/t/p/f.xlsx", "landing/b/t/p/f.xlsx", "a", "b", 2),
                           ("landing/a/t/p/g.xlsx", "landing/b/t/p/f.xlsx", "a", "b", 2)]


def test_request_grid(spark):
    periods = spark.createDataFrame([("budget_expense", "a", "asoj")] * 2 + [("local_activities", "b", "2080-81")],
                                    "topic string, city string, period string")
    cities = spark.createDataFrame([("a",), ("b",)], "city string")
    assert rows(multi_topic_reports(periods, cities, ["budget_expense", "misc"], None, None)) == sorted([
        ("budget_expense", "a", "asoj", "ok", 2), ("budget_expense", "b", None, "no_data", 0),
        ("misc", "a", None, "unknown_topic", 0), ("misc", "b", None, "unknown_topic", 0)], key=repr)
    assert rows(multi_topic_reports(periods, cities, ["budget_expense"], ["a"], ["asoj", "kartik", "asoj"])) == [
        ("budget_expense", "a", "asoj", "ok", 2), ("budget_expense", "a", "kartik", "no_data", 0)]
    assert rows(multi_topic_reports(periods, cities, [], None, None)) == []


def test_quantiles_and_distinct_clients(spark):
    spent = [("2080-81", Decimal(i), False) for i in range(1, 101)] + [("2080-81", Decimal(999), True), (None, Decimal(5), False),
                                                                      ("2081-82", Decimal(0), False), ("2081-82", None, False)]
    found = analytics.approx_spending_quantiles(spark.createDataFrame(
        spent, "fiscal_year string, spent_total decimal(20,2), is_total boolean"))
    assert rows(found) == [("2080-81", 100, 50.0, 90.0), ("2081-82", 1, 0.0, 0.0)]
    log = [(f"10.0.0.{i % 50}", dt.datetime(2024, 5, 1 + i % 2, 23), "/api/x") for i in range(400)]
    found = requests.approx_distinct_clients_per_day(spark.createDataFrame(log, "client_ip string, ts timestamp_ntz, route string"))
    assert {r.day.day: abs(r.approx_clients - 25) <= 1 for r in found.collect()} == {1: True, 2: True}


def test_manifest_and_skip_report(spark):
    at = lambda n: dt.datetime(2024, 1, n)
    routed = spark.createDataFrame([
        (1, "t", "u1", "c", "health", "2080-81", "landing/x", None, "p", at(1)),
        (2, "t", "u2", "c", "health", "2080-81", "landing/x", None, "p", at(3)),
        (3, "a", "u3", None, None, None, None, "no_city", "q", at(1)), (4, "b", "u4", None, None, None, None, "no_city", "q", at(1)),
        (5, "b", "u4", None, None, None, None, "no_city", "q", at(2))],
        "page_id long, title string, url string, city string, topic string, fiscal_year string, target_path string, "
        "skip_reason string, portal string, fetched_at timestamp")
    (kept,) = harvest.harvest_manifest(routed).collect()
    assert (kept.target_path, kept.url, kept.n_seen) == ("landing/x", "u2", 2)
    assert rows(harvest.harvest_skip_report(routed)) == [("q", "no_city", 3, 2)]


def test_recent_datasets_and_freshness(spark):
    day = dt.date(2024, 2, 1)
    cards = spark.createDataFrame(
        [(1, 1, "/a", "p/a", "wanted", day), (2, 1, "/a", "p/a", "wanted", dt.date(2023, 1, 1)), (2, 2, "/b", "p/b", "wanted", None),
         (2, 3, "/c", "p/c", "other", day)], "page_id long, pos int, href string, dataset_url string, title string, modified date")
    titles = spark.createDataFrame([("wanted",), ("wanted",)], "title string")
    assert [r.page_id for r in harvest.recently_modified_datasets(cards, titles, "2024-01-01").collect()] == [1]
    assert harvest.recently_modified_datasets(cards, titles, "2024-02-01").count() == 0
    pages = spark.createDataFrame([(1, "p", "p/datasets?1", dt.datetime(2024, 1, 1)), (2, "p", "p/datasets?1", dt.datetime(2024, 3, 1)),
                                   (3, "q", "q/datasets", dt.datetime(2024, 1, 1)), (4, "r", "r/dataset/1", dt.datetime(2024, 1, 1))],
                                  "page_id long, portal string, url string, fetched_at timestamp_ntz")
    found = {r.portal: r for r in harvest.portal_freshness(cards, pages).collect()}
    assert set(found) == {"p", "q"}
    assert (found["p"].n_datasets, found["p"].newest_modified, found["p"].n_undated) == (3, day, 1)
    assert (found["q"].n_datasets, found["q"].newest_modified, found["q"].n_undated) == (0, None, 0)


def test_peers_are_cities_of_one_kind_with_the_same_head(spark):
    qe = spark.createDataFrame(
        [("a", "y", "1", 30), ("a", "y", "1", 20), ("a", "y", "2", 50), ("b", "y", "1", 10), ("b", "y", "3", 90), ("c", "y", "1", 7),
         ("a", "y", None, 5), ("e", "y", "1", 0)], "city string, fiscal_year string, code string, spent_total int").selectExpr(
        "*", "false as is_total")
    kinds = spark.createDataFrame([("a", "k"), ("b", "k"), ("c", "other"), ("e", "k")], "city string, kind string")
    found = {(r.city, r.code): (r.spent, r.share, r.n_peers, r.peer_median)
             for r in analytics.expense_peer_comparison(qe, kinds).collect()}
    assert found["a", "1"] == (50, 0.5, 2, 0.3) and found["c", "1"] == (7, 1.0, 1, 1.0)
    assert found["e", "1"] == (0, None, 2, 0.3) and found["b", "3"] == (90, 0.9, 1, 0.9)


def test_missing_reports(spark):
    schema = "topic string, city string, fiscal_year string, month string"
    landed = spark.createDataFrame([("budget_expense", "a", "y", "asoj"), ("local_activities", "a", "y", None),
                                    ("budget_expense", "a", None, "kartik")], schema)
    cleaned = spark.createDataFrame([("budget_expense", "a", "y", "asoj"), ("budget_expense", "a", None, "kartik")], schema)
    found = rows(analytics.missing_reports(landed, cleaned))
    assert len(found) == 13 and ("local_activities", "a", "y", None, True) in found
    assert ("quadrimester_expense", "a", "y", None, False) in found and ("budget_expense", "a", "y", "kartik", False) in found


def test_unclosed_markup_and_short_paths(spark):
    items = "".join(f"<li>item {i}" for i in range(3000)) + "<div>" * 3000
    html = f'<ul>{items}<div class="datasetCard"><a href="/x">T</a><p>Last Modified: Jan 02 2024'
    pages = spark.createDataFrame([(1, "p", "p/datasets", dt.datetime(2024, 1, 1), html)],
                                  "page_id long, portal string, url string, fetched_at timestamp_ntz, html string")
    (card,) = harvest.extract_dataset_cards(pages).collect()
    assert (card.title, card.modified) == ("T", dt.date(2024, 1, 2))
    files = spark.createDataFrame([("stray.xlsx", dt.datetime(2024, 1, 1), 1)], "path string, modification_time timestamp_ntz, length long")
    assert catalog.file_catalog(files).count() <= 1
