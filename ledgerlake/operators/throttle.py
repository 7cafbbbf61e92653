"""Per-client token-bucket rate limiting over a request log.

The rule (per client, events in ``(ts, event_id)`` order): the bucket starts
full at the first event.  An event before ``blocked_until`` is rejected and
changes nothing.  Otherwise a bucket below capacity refills by elapsed time ×
rate (capped) and moves ``last_refill``; then one token is spent, or the
client is blocked for ``block`` seconds and the event rejected.

The recurrence is sequential per client, but it forgets its past: after the
first event the bucket is never exactly full when an event arrives, so an
event that comes at least ``max(capacity / rate, block)`` after the client's
previous event always finds a full, unblocked bucket with ``last_refill`` at
its own time, exactly like a client's first event.  Such gaps cut each
client's history into independent segments:

1. events are bucketed by that gap length; a bucket's first event starts a
   segment when the previous bucket of the client is empty or ended at least
   one gap earlier (an aggregate over (client, bucket), skew-proof);
2. a fill-forward over the (far fewer) bucket rows labels every bucket with
   its segment;
3. segments are hashed over partitions, sorted within them, and replayed
   by ``mapInPandas`` in integer micro-tokens, so the arithmetic is exact.

A hot client therefore spreads over as many tasks as it has quiet gaps.
"""

from __future__ import annotations

from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.sources.tables import as_instant

MICROS = 1_000_000

# Buckets of segment starts that share one pandas call (about a day at default settings).
SEGMENTS_PER_GROUP = 2048

DECISION_SCHEMA = (
    "event_id long, client_ip string, ts timestamp, admitted boolean, tokens_after double, sets_block boolean"
)


def reset_gap_micros(capacity: float, rate: float, block: float) -> int:
    """Smallest gap after which a client's bucket state no longer depends on its past."""
    return int(max(Fraction(str(capacity)) / Fraction(str(rate)), Fraction(str(block))) * MICROS) + 1


def exact(x: float | str) -> Fraction | int:
    """A number as an integer if it is one, else as a fraction."""
    f = Fraction(str(x))
    return int(f) if f.denominator == 1 else f


class Bucket:
    """Token-bucket state of one client segment, in exact micro-tokens."""

    __slots__ = ("cap", "per_micro", "block_us", "tokens", "last_refill", "blocked_until")

    def __init__(self, capacity: float, rate: float, block: float):
        self.cap = exact(capacity) * MICROS
        self.per_micro = exact(rate)
        self.block_us = int(Fraction(str(block)) * MICROS)
        self.tokens = self.cap
        self.last_refill = None
        self.blocked_until = None

    def decide(self, t: int) -> tuple[bool, bool]:
        """``(admitted, sets_block)`` for an event at ``t`` microseconds."""
        if self.last_refill is None:
            self.last_refill = t
        if self.blocked_until is not None and t < self.blocked_until:
            return False, False
        if self.tokens < self.cap:
            self.tokens = min(self.cap, self.tokens + (t - self.last_refill) * self.per_micro)
            self.last_refill = t
        if self.tokens >= MICROS:
            self.tokens -= MICROS
            return True, False
        self.blocked_until = t + self.block_us
        return False, True


def replay(events: pd.DataFrame, capacity: float, rate: float, block: float) -> pd.DataFrame:
    """Decisions for events of one client, each segment starting from a full bucket.

    ``events`` has ``event_id, client_ip, ts, ts_us`` and optionally
    ``segment``.  Tokens are kept in micro-tokens, as integers when the
    settings allow and as exact rationals otherwise, so no rounding ever
    decides an event.
    """
    if "segment" not in events.columns:
        events = events.assign(segment=0)
    events = events.sort_values(["client_ip", "segment", "ts_us", "event_id"], kind="stable")
    return next(_replay_sorted(iter([events]), capacity, rate, block))


def _replay_sorted(batches, capacity: float, rate: float, block: float):
    """Replay batches of events sorted by (client, segment, ts, event_id); state carries across batches."""
    key = None
    bucket = None
    for pdf in batches:
        admitted, after, sets_block = [], [], []
        for c, seg, t in zip(pdf["client_ip"].tolist(), pdf["segment"].tolist(), pdf["ts_us"].tolist()):
            if (c, seg) != key:
                key, bucket = (c, seg), Bucket(capacity, rate, block)
            a, b = bucket.decide(t)
            admitted.append(a)
            sets_block.append(b)
            after.append(float(bucket.tokens / MICROS))
        yield pd.DataFrame({
            "event_id": pdf["event_id"].to_numpy(),
            "client_ip": pdf["client_ip"].to_numpy(),
            "ts": pdf["ts"].to_numpy(),
            "admitted": admitted,
            "tokens_after": after,
            "sets_block": sets_block,
        })


def distinct_events(requests: DataFrame) -> DataFrame:
    """One row per event id (deliveries repeated as exact copies collapse)."""
    return requests.select("event_id", "client_ip", as_instant("ts").alias("ts")).distinct().withColumn(
        "ts_us", F.unix_micros("ts"))


def segments(events: DataFrame, gap_us: int) -> DataFrame:
    """Label every event with the start of its independent segment."""
    ev = events.withColumn("bucket", F.floor(F.col("ts_us") / F.lit(gap_us)).cast("long"))
    buckets = ev.groupBy("client_ip", "bucket").agg(
        F.min("ts_us").alias("first_us"), F.max("ts_us").alias("last_us")
    )
    prev = buckets.select(
        "client_ip", (F.col("bucket") + 1).alias("bucket"), F.col("last_us").alias("prev_last_us")
    )
    marked = buckets.join(prev, ["client_ip", "bucket"], "left").withColumn(
        "starts", F.col("prev_last_us").isNull() | (F.col("first_us") - F.col("prev_last_us") >= gap_us)
    )
    forward = Window.partitionBy("client_ip").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    labelled = marked.withColumn(
        "segment", F.last(F.when(F.col("starts"), F.col("bucket")), ignorenulls=True).over(forward)
    ).select("client_ip", "bucket", "segment")
    return ev.join(labelled, ["client_ip", "bucket"])


def throttle_requests(requests: DataFrame, capacity: float = 35, rate: float = 1, block: float = 15) -> DataFrame:
    """Admitted or rejected, and tokens left, for every distinct request event."""
    gap = reset_gap_micros(capacity, rate, block)
    labelled = segments(distinct_events(requests), gap)

    def run(batches):
        return _replay_sorted(batches, capacity, rate, block)

    # Independent segments are packed into groups of consecutive buckets and
    # hashed over partitions, so a hot client spreads over many tasks; each
    # partition is replayed in one pass over its sorted rows, with no
    # per-group pandas call.
    pack = F.floor(F.col("segment") / F.lit(SEGMENTS_PER_GROUP))
    return (
        labelled.select("client_ip", "segment", "event_id", "ts", "ts_us")
        .repartition("client_ip", pack)
        .sortWithinPartitions("client_ip", "segment", "ts_us", "event_id")
        .mapInPandas(run, DECISION_SCHEMA)
    )


def blocked_clients_report(decisions: DataFrame) -> DataFrame:
    """Per client with at least one rejection: counts, blocks and the first block."""
    per_client = decisions.groupBy("client_ip").agg(
        F.count("*").alias("n_events"),
        F.count_if("admitted").alias("n_admitted"),
        F.count_if(~F.col("admitted")).alias("n_rejected"),
        F.count_if("sets_block").alias("n_blocks"),
        F.min(F.when(F.col("sets_block"), F.col("ts"))).alias("first_block"),
    )
    return per_client.where(F.col("n_rejected") > 0).withColumn(
        "share_rejected", F.col("n_rejected") / F.col("n_events")
    )
