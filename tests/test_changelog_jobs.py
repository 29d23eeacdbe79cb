"""Pruning and churn of the attribute changelog and causes of unmatched diagnostics, each against a sequential version."""

import datetime as dt
import os
import tempfile
from collections import Counter, defaultdict

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from feedlink.operators.changelog import with_previous
from feedlink.operators.joins import nearest_gap
from feedlink.plans import attributes, correlate
from tests.brute import REGISTRY, decode_key, read_rows, typed_avro
from tests.compare import norm_rows, norm_value
from tests.conftest import data_dir

SINCE = dt.datetime(2024, 3, 11)
MINUTE = dt.timedelta(minutes=1)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request):
    folder = data_dir(request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no tables in {folder}")
    return folder


def changes(base):
    """Per id, its updates and deletes as ``(ts, offset, partition, detail)``."""
    out = defaultdict(list)
    for (partition, offset), (status, _, id_, detail, ts) in typed_avro(f"{base}/attribute_topic.parquet", "feed.order.attribute").items():
        if status != "bad":
            out[id_].append((norm_value(ts), offset, partition, detail))
    return out


def test_pruned_log(spark, base):
    want = set()
    for own in changes(base).values():
        want |= {v[1:3] for v in own if v[0] > SINCE}
        want |= {max(v[:3] for v in own if v[0] <= SINCE)[1:]} if any(v[0] <= SINCE for v in own) else set()
        want.add(max((v[1], v[0], v[2]) for v in own)[::2])
    stored = {(r["offset"], r["partition"]): tuple(r.values()) for r in read_rows(f"{base}/attribute_topic.parquet")}
    folder = tempfile.mkdtemp(prefix="feedlink-pruned-")
    got = attributes.attribute_log_prune(spark, base, out=f"{folder}/attribute_topic.parquet")
    rows = norm_rows(got.collect())
    assert rows == norm_rows(stored[record] for record in want) and 0 < len(rows) < len(stored)

    # The pruned log in place of the full one: the same tables, and nothing more to prune.
    os.symlink(f"{base}/schema_subjects.parquet", f"{folder}/schema_subjects.parquet")
    assert norm_rows(attributes.attribute_log_prune(spark, folder).collect()) == rows
    for job in (attributes.latest_attributes, attributes.attribute_snapshot_as_of,
                lambda s, b: attributes.attribute_snapshot_as_of(s, b, "2024-03-14 05:00:00")):
        assert norm_rows(job(spark, folder).collect()) == norm_rows(job(spark, base).collect())


def test_daily_churn(spark, base):
    updates, deletes, changed = Counter(), Counter(), defaultdict(set)
    for id_, own in changes(base).items():
        value = None
        for ts, _, _, detail in sorted(own, key=lambda v: v[:3]):
            (deletes if detail is None else updates)[ts.date()] += 1
            if detail != value:
                changed[ts.date()].add(id_)
            value = detail
    want = {(day, updates[day], deletes[day], len(changed[day])) for day in updates | deletes}
    assert {tuple(r) for r in attributes.attribute_churn_daily(spark, base).collect()} == want


def test_repeated_values_and_deletes_change_nothing(spark):
    start = dt.datetime(2024, 3, 5)
    values = [None, [1], [1], [], [], None, None, [2]]  # half a day apart, so most are alone in their time bucket
    rows = [("a", start + dt.timedelta(hours=12 * i), i, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "id string, ts timestamp, offset long, detail array<int>")
    got = {r.offset: r.previous and r.previous.detail for r in with_previous(df, "id", ["ts", "offset"], ["detail"]).collect()}
    assert got == dict(enumerate([None, *values[:-1]]))


def test_causes_of_unmatched_diagnostics(spark, base):
    if base.endswith("sf0.01"):
        # Only half of the order partitions, so that some diagnostics have no order of their id at all.
        full, base = base, tempfile.mkdtemp(prefix="feedlink-orders-")
        for table in ("diagnostic_topic", "schema_subjects"):
            os.symlink(f"{full}/{table}.parquet", f"{base}/{table}.parquet")
        log = pq.read_table(f"{full}/order_topic.parquet")
        pq.write_table(log.filter(pc.less(log["partition"], 6)), f"{base}/order_topic.parquet")
    orders = typed_avro(f"{base}/order_topic.parquet", "feed.order")
    valid, folded, unusable = defaultdict(set), defaultdict(set), defaultdict(set)
    for status, _, id_, _, ts in orders.values():
        if status == "ok":
            valid[id_].add(ts)
            folded[id_.lower()].add(ts)
    for r in read_rows(f"{base}/order_topic.parquet"):
        if r["key"] is not None and orders[r["partition"], r["offset"]][0] != "ok":
            error, id_ = decode_key(r["key"], REGISTRY["feed.order"][0])
            if not error:
                unusable[id_].add(r["timestamp"])

    def near(times, t):
        return any(abs(t - o) <= MINUTE for o in times)

    want = {}
    for where, (status, _, id_, _, t) in typed_avro(f"{base}/diagnostic_topic.parquet", "feed.order.diagnostic").items():
        if status == "ok" and not near(valid[id_], t):
            cause = ("unusable" if near(unusable[id_], t) else "case" if near(folded[id_.lower()], t)
                     else "time" if valid[id_] else "none")
            gap = min(abs(t - o) for o in valid[id_]) // dt.timedelta(milliseconds=1) if valid[id_] else None
            want[where] = (id_, norm_value(t), cause, gap)
    got = correlate.unmatched_diagnostic_causes(spark, base).collect()
    assert len(got) == len(want) > 0
    assert {(r.partition, r.offset): (r.id, r.ts, r.cause, r.gap_ms) for r in got} == want
    if "feedlink-orders-" in base:
        assert {r.cause for r in got} == {"unusable", "case", "time", "none"}


def test_nearest_events_in_both_directions(spark):
    start = dt.datetime(2024, 3, 5)
    probes = [("a", 0), ("a", 500), ("a", 5000), ("a", 90_000), ("b", 7), ("c", 1), (None, 3)]
    events = [("a", 400), ("a", 650), ("a", 5000), ("a", 5000), ("b", 40_000), (None, 3)]
    frames = [spark.createDataFrame([(k, start + dt.timedelta(seconds=s)) for k, s in rows], "k string, ts timestamp")
              for rows in (probes, events)]
    got = sorted((r.k or "", r.ts, r.gap_us) for r in nearest_gap(*frames, "k", "ts").collect())
    gaps = [None, 400, 100, 0, 85_000, 39_993, None]
    assert [g and g / 1e6 for *_, g in got] == gaps
