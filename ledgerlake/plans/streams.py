"""Streaming entry points: each runs its stream over everything available,
then returns the resolved result table.

Progress lives in a run folder under the session's checkpoint root, keyed by
the job and its input folder, so calling a job again resumes from where the
last run stopped instead of starting over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.session import run_folder, ship_package, stable_key
from ledgerlake.streaming import jobs


def _root(spark: SparkSession, job: str, base: str) -> str:
    ship_package(spark)
    return run_folder(spark, job, stable_key(base))


def catalog_stream(spark: SparkSession, base: str) -> DataFrame:
    """The file catalog kept current from the landing listing as a stream."""
    return jobs.catalog_stream(spark, base, _root(spark, "catalog_stream", base))


def ingest_reports_stream(spark: SparkSession, base: str) -> DataFrame:
    """Newly landed report workbooks cleaned once each, as files arrive."""
    return jobs.ingest_reports_stream(spark, base, _root(spark, "ingest_reports_stream", base))


def throttle_requests_stream(spark: SparkSession, base: str) -> DataFrame:
    """Rate-limit decisions over the request log as a stream."""
    return jobs.throttle_requests_stream(spark, base, _root(spark, "throttle_requests_stream", base))


def request_rate_per_minute(spark: SparkSession, base: str) -> DataFrame:
    """Requests per route and event-time minute, from the request log as a stream."""
    return jobs.request_rate_per_minute(spark, base, _root(spark, "request_rate_per_minute", base))


def apply_dataset_requests_stream(spark: SparkSession, base: str) -> DataFrame:
    """The landing listing after applying dashboard requests as a stream."""
    return jobs.apply_dataset_requests_stream(spark, base, _root(spark, "apply_dataset_requests_stream", base))
