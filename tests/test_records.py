"""Tables that jobs add to: what they hold, and that a rerun adds nothing."""

from helpers import bag
from ledgerlake.plans import queries


def test_harvest_writes_its_manifest_and_the_skipped_titles(spark, sf001, tmp_path):
    out = str(tmp_path / "harvest")
    found = queries.harvest_manifest(spark, sf001, out)
    files = sorted(map(str, tmp_path.rglob("*.parquet")))
    written = spark.read.parquet(f"{out}/manifest").select(*found.columns)
    assert found.count() and bag(written.collect()) == bag(found.collect())
    skipped = spark.read.parquet(f"{out}/skipped")
    reasons = {r.skip_reason for r in queries.harvest_skip_report(spark, sf001).select("skip_reason").collect()}
    assert {r.skip_reason for r in skipped.select("skip_reason").collect()} == reasons
    queries.harvest_manifest(spark, sf001, out)
    assert sorted(map(str, tmp_path.rglob("*.parquet"))) == files
