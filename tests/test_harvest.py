"""Portal page extraction and routing on small made-up pages."""

import datetime as dt

from ledgerlake.operators import harvest

# Everything below (portals, titles, URLs) is made up for the test.
PORTAL = "https://opendata.example-city.example"
LISTING = f"""<html><body><main>
<div class="datasetList_datasetCard__x1"><a href="/dataset/a"><h3>  बाली बिमा सूची ०८०।०८१ वडागत तालिका &amp; x </h3></a>
<p class="meta">Last Modified: Oct 30 2024</p><p>Last Modified: Nov 02 2024</p></div>
<div class="datasetList_datasetCard__x1"><a href="/dataset/b"><h3>जनसंख्या</h3></a><p>XLSX</p></div>
<div class="datasetList_datasetCard__x1"><a href="/dataset/c"><h3>c</h3></a><p>Last Modified: Feb 30 2024</p></div>
</main></body></html>"""
DATASET = f"""<html><body>
<div class="Resource_files__q9"><svg fill="purple"></svg><h4>पुस्तकालय सदस्य सूची (२०८०-०८१)</h4>
<iframe src="{PORTAL}/viewer?lang=ne&src={PORTAL}/files/1.xlsx"></iframe>
<div class="api"><a class="api-link" href="{PORTAL}/api?id=1&amp;x=2">API</a></div></div>
<div class="Resource_files__q9"><svg fill="green"></svg><h4>pdf thing</h4><iframe src="{PORTAL}/viewer?src=x.pdf"></iframe></div>
<div class="Resource_files__q9"><svg fill="purple"></svg><h4>पुस्तकालय सदस्य सूची (२०८०-०८१)</h4>
<iframe src="{PORTAL}/viewer?src={PORTAL}/files/2.xlsx"></iframe></div>
<div class="Resource_files__q9"><svg fill="purple"></svg><h4>खेल मैदान नक्सा २०७९.xlsx</h4>
<iframe src="plain.xlsx"></iframe></div>
</body></html>"""


def pages(spark):
    t = dt.datetime(2024, 7, 1)
    return spark.createDataFrame(
        [(1, PORTAL, f"{PORTAL}/datasets?formats=XLSX", t, LISTING), (2, PORTAL, f"{PORTAL}/dataset/a", t, DATASET)],
        "page_id long, portal string, url string, fetched_at timestamp_ntz, html string")


def test_cards(spark):
    cards = {r.pos: r for r in harvest.extract_dataset_cards(pages(spark)).collect()}
    assert cards[1].title == "बाली बिमा सूची ०८०।०८१ वडागत तालिका & x"
    assert cards[1].modified == dt.date(2024, 11, 2)
    assert cards[1].dataset_url == PORTAL + "/dataset/a"
    assert cards[2].modified is None and cards[3].modified is None


def test_resources_and_api_links(spark):
    links = {r.title: r for r in harvest.extract_resource_links(pages(spark)).collect()}
    assert set(links) == {"पुस्तकालय सदस्य सूची (२०८०-०८१)", "खेल मैदान नक्सा २०७९.xlsx"}
    assert links["पुस्तकालय सदस्य सूची (२०८०-०८१)"].url == PORTAL + "/files/2.xlsx"
    assert links["पुस्तकालय सदस्य सूची (२०८०-०८१)"].pos == 2
    assert links["खेल मैदान नक्सा २०७९.xlsx"].url == "plain.xlsx"
    api = {r.pos: r.api_url for r in harvest.extract_api_links(pages(spark)).collect()}
    assert api == {1: PORTAL + "/api?id=1&x=2", 2: None, 3: None, 4: None}


def test_routing(spark):
    templates = spark.createDataFrame(
        [(1, "health_employee_details", "पुस्तकालय सदस्य सूची (२०७८-०७९)", "brackets"),
         (2, "local_activities", "बाली बिमा सूची ०८०।०८१", "danda")],
        "ordinal int, topic string, title string, period_rule string")
    cities = spark.createDataFrame([("examplecity", PORTAL), ("other", None)], "city string, portal_url string")
    links = harvest.extract_resource_links(pages(spark))
    classified = harvest.classify_resource_titles(links, templates)
    routed = {r.title: r for r in harvest.route_resources(links, classified, templates, cities).collect()}
    hit = routed["पुस्तकालय सदस्य सूची (२०८०-०८१)"]
    assert (hit.topic, hit.fiscal_year, hit.skip_reason) == ("health_employee_details", "2080-81", None)
    assert hit.target_path == ("landing/examplecity/health_employee_details/2080-81/"
                               "पुस्तकालय सदस्य सूची (२०८०-०८१).xlsx")
    assert routed["खेल मैदान नक्सा २०७९.xlsx"].skip_reason == "no_topic"
