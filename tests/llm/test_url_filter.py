import datetime as dt

from ledgerlake.llm.url_filter import filter_captures


def day(n):
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=n)


def test_the_longest_pattern_in_force_decides(spark):
    entries = spark.createDataFrame([
        ("Spam.example", "block", day(10)), ("spam.example", "remove", day(20)), ("spam.example", "block", day(30)),
        ("good.spam.example", "allow", day(12)), ("www.spam.example/docs/", "allow", day(5)),
        ("twice.example", "block", day(1)), ("twice.example", "allow", day(1)), (None, "block", day(1)),
        ("x.example", None, day(1)), ("y.example", "block", None)],
        "pattern string, action string, since timestamp")
    cases = [
        ("http://spam.example/a", 9, None), ("http://spam.example/a", 10, "block"), ("http://spam.example/a", 20, None),
        ("https://A.B.SPAM.example:80/a?x=/docs/", 31, "block"), ("http://good.spam.example", 15, "allow"),
        ("http://good.spam.example", 11, "block"), ("http://www.spam.example/docs/x", 15, "allow"),
        ("http://www.spam.example/doc", 15, "block"), ("http://notspam.example/", 15, None),
        ("http://user@spam.example/", 15, "block"), ("http://twice.example/", 3, "allow"), ("spam.example", 15, None),
        (None, 15, None), ("", 15, None), ("http://x.example", 15, None), ("http://y.example", 15, None)]
    rows = [(i, url, day(n), 1) for i, (url, n, _) in enumerate(cases)] + [(99, "http://spam.example/", None, 1)]
    captures = spark.createDataFrame(rows + rows[:3], "page_id long, url string, fetched_at timestamp, pattern int")
    found = filter_captures(captures, entries).collect()
    assert len(found) == len(rows) + 3
    for r in found:
        want = cases[r.page_id][2] if r.page_id < 99 else None
        assert (r.action, r.blocked) == (want, want == "block"), r
    assert filter_captures(captures.limit(0), entries).count() == 0
    assert not any(r.blocked for r in filter_captures(captures, entries.limit(0)).collect())


def test_a_path_covers_hosts_below_its_domain_and_keeps_its_case(spark):
    since = day(0)
    entries = spark.createDataFrame([
        ("site.example", "block", since), ("Site.example/en/", "allow", since), ("site.example/Docs/", "allow", since),
        ("ads.site.example", "block", since)], "pattern string, action string, since timestamp")
    cases = {"http://www.site.example/en/a": "site.example/en/", "http://m.site.example/Docs/a": "site.example/Docs/",
             "http://m.site.example/docs/a": "site.example", "http://site.example/en/": "site.example/en/",
             "http://www.site.example/a/en/": "site.example", "http://ads.site.example/en/a": "ads.site.example"}
    captures = spark.createDataFrame([(i, url, day(1)) for i, url in enumerate(cases)],
                                     "page_id long, url string, fetched_at timestamp")
    assert {r.url: r.pattern for r in filter_captures(captures, entries).collect()} == cases
