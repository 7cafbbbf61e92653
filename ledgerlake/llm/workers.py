"""Memory of the Python processes that executors keep for their tasks."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator
from functools import wraps
from typing import Any

import pyarrow as pa
from pyspark.sql import SparkSession


def release_memory() -> None:
    """Give memory that is no longer in use back to the system, where the C library can."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def frugal(work: Callable[[Iterator[Any]], Iterator[Any]]) -> Callable[[Iterator[Any]], Iterator[Any]]:
    """``work`` over a task's batches, after which the process keeps no more memory than it needs.

    Python processes outlive their tasks.  Without this, each one that waits for
    its next task holds as much memory as its largest task ever took.
    """
    @wraps(work)
    def run(batches: Iterator[Any]) -> Iterator[Any]:
        yield from work(batches)
        release_memory()

    return run


def release_driver_memory(spark: SparkSession) -> None:
    """Let go of what earlier jobs left on the driver.

    Spark removes old broadcasts, checkpoints and shuffles once the driver's garbage has
    been collected, which a driver with memory to spare may not do for hours.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()
    release_memory()
