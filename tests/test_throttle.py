"""Rate limiting: the segmented Spark job against a plain sequential replay."""

import datetime as dt
import random

import pandas as pd
from pyspark.sql import functions as F

from helpers import bag
from ledgerlake.operators import throttle
from ledgerlake.operators.throttle import Bucket


def brute_force(rows, capacity=35, rate=1, block=15):
    """Replay every client's whole history from its first event, one event at a time."""
    seen = {}
    for r in rows:
        seen.setdefault(r[0], r)
    by_client = {}
    for eid, ip, ts in seen.values():
        by_client.setdefault(ip, []).append((ts, eid))
    out = []
    epoch = dt.datetime(1970, 1, 1)
    for ip, evs in by_client.items():
        b = Bucket(capacity, rate, block)
        for ts, eid in sorted(evs):
            us = (ts - epoch) // dt.timedelta(microseconds=1)
            admitted, _ = b.decide(us)
            out.append((eid, ip, ts, admitted, float(b.tokens / 1_000_000)))
    return out


def made_up_requests(seed=7):
    """Request log made up for the test: bursts, quiet gaps, identical timestamps, duplicate deliveries."""
    rnd = random.Random(seed)
    t0 = dt.datetime(2024, 7, 1, 0, 0, 0)
    rows, eid = [], 0
    for ip in ["10.0.0.1", "10.0.0.2", "203.0.113.77", "10.0.0.3"]:
        t = t0
        for _ in range(400 if ip == "203.0.113.77" else 120):
            gap = rnd.choice([0, 0.001, 0.2, 0.5, 1.0, 3.0, 14.999, 15.0, 34.9, 35.0, 36.0, 300.0])
            t = t + dt.timedelta(seconds=gap)
            eid += 1
            rows.append((eid, ip, t))
            if rnd.random() < 0.03:
                rows.append((eid, ip, t))
    rnd.shuffle(rows)
    return rows


def test_first_35_admitted_then_blocked(spark):
    t0 = dt.datetime(2024, 1, 1)
    rows = [(i, "a", t0) for i in range(1, 37)]
    rows += [(37, "a", t0 + dt.timedelta(seconds=14)), (38, "a", t0 + dt.timedelta(seconds=15))]
    df = spark.createDataFrame(rows, "event_id long, client_ip string, ts timestamp_ntz")
    got = {r.event_id: r.admitted for r in throttle.throttle_requests(df).collect()}
    assert sum(got.values()) == 36
    assert got[36] is False and got[37] is False and got[38] is True


def test_segmented_job_equals_sequential_replay(spark):
    rows = made_up_requests()
    df = spark.createDataFrame(rows, "event_id long, client_ip string, ts timestamp_ntz").repartition(5)
    got = [(r.event_id, r.client_ip, r.ts, r.admitted, r.tokens_after)
           for r in throttle.throttle_requests(df).collect()]
    assert bag(got) == bag(brute_force(rows))


def test_blocked_clients_report_counts(spark):
    rows = made_up_requests(3)
    df = spark.createDataFrame(rows, "event_id long, client_ip string, ts timestamp_ntz")
    rep = {r.client_ip: r for r in throttle.blocked_clients_report(throttle.throttle_requests(df)).collect()}
    want = pd.DataFrame(brute_force(rows), columns=["eid", "ip", "ts", "admitted", "tok"])
    for ip, g in want.groupby("ip"):
        rejected = int((~g["admitted"]).sum())
        if rejected:
            assert rep[ip].n_rejected == rejected
            assert rep[ip].n_events == len(g)
        else:
            assert ip not in rep


def test_stream_equals_batch(spark, sf001):
    from ledgerlake.plans import queries, streams

    batch = queries.throttle_requests(spark, sf001).select("event_id", "admitted", "tokens_after")
    stream = streams.throttle_requests_stream(spark, sf001).select("event_id", "admitted", "tokens_after")
    assert bag(batch.collect()) == bag(stream.collect())
    # A second run resumes from the checkpoint and changes nothing.
    again = streams.throttle_requests_stream(spark, sf001).select("event_id", "admitted", "tokens_after")
    assert bag(again.collect()) == bag(batch.collect())
    assert stream.where(F.col("event_id").isNull()).count() == 0
