"""One-to-one pairing, late attribute versions and partition lags, each against a sequential version."""

import datetime as dt
import os
import random
from collections import defaultdict

import pytest

from feedlink.operators.joins import micros
from feedlink.operators.pairing import pair_closest, pair_nearby
from feedlink.plans import correlate, reports
from tests.brute import read_rows, typed_avro
from tests.conftest import data_dir

TOPICS = {"order": "feed.order", "diagnostic": "feed.order.diagnostic", "attribute": "feed.order.attribute"}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request):
    folder = data_dir(request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no tables in {folder}")
    return folder


def typed(base, feed):
    return typed_avro(f"{base}/{feed}_topic.parquet", TOPICS[feed])


def paired(orders, diagnostics, band):
    """Greedy pairing of ``(id, ts, partition, offset)`` records, candidate by candidate."""
    by_id = defaultdict(list)
    for d in diagnostics:
        by_id[d[0]].append(d)
    candidates = sorted((abs(d[1] - o[1]), o[1:], d[1:], o[0]) for o in orders for d in by_id[o[0]] if abs(d[1] - o[1]) <= band)
    taken, pairs = set(), set()
    for _, o, d, id_ in candidates:
        if ("o", id_, o) not in taken and ("d", id_, d) not in taken:
            taken |= {("o", id_, o), ("d", id_, d)}
            pairs.add((id_, o, d))
    return pairs


def test_pairing_equals_the_sequential_one(spark, base):
    records = {feed: [(id_, ts, *where) for where, (status, _, id_, _, ts) in typed(base, feed).items() if status == "ok"]
               for feed in ("order", "diagnostic")}
    want = {(id_, *o[1:], *d[1:], (d[0] - o[0]) // dt.timedelta(milliseconds=1))
            for id_, o, d in paired(records["order"], records["diagnostic"], dt.timedelta(minutes=1))}
    got = [tuple(r) for r in correlate.order_diagnostic_pairing(spark, base).collect()]
    assert len(got) == len(set(got)) and set(got) == want and len(want) > 10


def test_pairing_of_busy_ids_with_ties(spark):
    draw, start = random.Random(4), dt.datetime(2024, 3, 5)
    feeds = [[(draw.choice("ab"), start + dt.timedelta(seconds=draw.randint(0, 900)), draw.randint(0, 2), i) for i in range(400)]
             for _ in range(2)]
    frames = [spark.createDataFrame([(*r, "x") for r in feed], "id string, ts timestamp, partition int, offset long, side string")
              for feed in feeds]
    got = [(r.id, r.left.partition, r.left.offset, r.right.partition, r.right.offset)
           for r in pair_closest(*frames, "20 seconds", bucket="1 minute").collect()]
    want = {(id_, *o[1:], *d[1:]) for id_, o, d in paired(*feeds, dt.timedelta(seconds=20))}
    assert len(got) == len(set(got)) and set(got) == want and len(want) > 300


def test_a_chain_of_pairs_takes_one_pass(spark):
    # Each record is closer to the next one than to the one before, so pairs are settled from the end.
    t, rows = micros("6 hours") * 78_704, []
    for i in range(300):
        t += 40_000_000 - i * 100_000
        rows.append(("a", i % 2, t, 0, i))
    free = spark.createDataFrame(rows, "id string, side int, t long, partition int, offset long")
    found = pair_nearby(free, 60_000_000, 0).collect()
    assert {(r.offset, r.right.offset) for r in found if r.right} == {(i, i + 1) for i in range(0, 300, 2)}
    assert all(r.right for r in found)


def test_corrections_do_not_broadcast_payloads(spark, small):
    plan = correlate.enrichment_corrections(spark, small)._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line]
    assert "SortMergeJoin [partition" in joins[0]


def test_corrections_equal_the_sequential_ones(spark, base):
    clock, arrival = {}, {}
    for r in sorted(read_rows(f"{base}/attribute_topic.parquet"), key=lambda r: r["offset"]):
        clock[r["partition"]] = max(clock.get(r["partition"], r["timestamp"]), r["timestamp"])
        arrival[r["partition"], r["offset"]] = clock[r["partition"]]
    versions = defaultdict(list)
    for where, (status, _, id_, detail, ts) in typed(base, "attribute").items():
        if status != "bad":
            versions[id_].append(((ts, where[1], where[0]), arrival[where], detail))
    want = {}
    for where, (status, _, id_, own, t) in typed(base, "order").items():
        if status == "ok":
            details = []
            for known in ([v for v in versions[id_] if v[1] <= t], [v for v in versions[id_] if v[0][0] <= t]):
                detail = max(known)[2] if known else None
                details.append(own if detail is None else detail)
            if details[0] != details[1]:
                want[where] = (id_, t.replace(tzinfo=None), *details)
    got = correlate.enrichment_corrections(spark, base).collect()
    assert len(got) == len(want) > 0
    assert {(r.partition, r.offset): (r.id, r.ts, r.published_detail, r.corrected_detail) for r in got} == want


def test_lags_equal_the_sequential_ones(spark, base):
    want = {}
    for feed, topic in TOPICS.items():
        lags = defaultdict(list)
        clock = {}
        for partition, _, ts in sorted({(r["partition"], r["offset"], r["timestamp"]) for r in read_rows(f"{base}/{feed}_topic.parquet")}):
            lags[partition].append(max(clock.get(partition, ts) - ts, dt.timedelta(0)))
            clock[partition] = max(clock.get(partition, ts), ts)
        for partition, own in lags.items():
            ms = sorted(lag // dt.timedelta(milliseconds=1) for lag in own)
            quantiles = [ms[-(-len(ms) * q // 1000) - 1] for q in (500, 990, 999)]
            want[topic, partition] = (len(ms), sum(lag > dt.timedelta(0) for lag in own), *quantiles, ms[-1])
    got = {(r[0], r[1]): tuple(r)[2:] for r in reports.correlation_lag_by_partition(spark, base).collect()}
    assert got == want
