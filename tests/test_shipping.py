"""Jobs whose Python runs on executors work from any working folder."""

import os
import subprocess
import sys

JOB = """
import sys
sys.path.insert(0, sys.argv[1])
from pyspark.sql import SparkSession
from ledgerlake.plans import queries, streams

spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "2").getOrCreate())
for job in (queries.extract_api_links, queries.throttle_requests, queries.activity_hierarchy,
            queries.label_variant_clusters):
    assert job(spark, sys.argv[2]).count() > 0, job
    assert job(spark.newSession(), sys.argv[2]).count() > 0, job
"""


def test_jobs_start_in_another_folder(tmp_path, sf001):
    package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    clean = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    clean["PYTHONPATH"] = os.pathsep.join(p for p in sys.path if p and os.path.abspath(p) != package and "spark" in p)
    base = os.path.join(os.path.dirname(sf001), "sf0.001")
    subprocess.run([sys.executable, "-c", JOB, package, base], cwd=tmp_path, env=clean, check=True)
