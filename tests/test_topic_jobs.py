"""Topic jobs checked against plain-Python decoding and nested-loop joins."""

import datetime as dt
from collections import defaultdict

import pytest

from feedlink.plans import attributes, correlate, reports, state_queries
from tests import brute
from tests.compare import norm_value
from tests.conftest import data_dir

TOPICS = {"order": "feed.order", "diagnostic": "feed.order.diagnostic", "attribute": "feed.order.attribute"}
WINDOW = dt.timedelta(seconds=60)
PAYLOAD = list(range(1, 250))


def utc(t):
    return norm_value(t)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request):
    base = data_dir(request.param)
    typed = {f: brute.typed_avro(f"{base}/{f}_topic.parquet", t) for f, t in TOPICS.items()}
    valid = {f: {k: v for k, v in typed[f].items() if v[0] == "ok"} for f in TOPICS}
    return base, typed, valid


def by_id(records):
    out = defaultdict(list)
    for (p, o), (_, _, ident, detail, ts) in records.items():
        out[ident].append((p, o, utc(ts), detail))
    return out


def brute_matches(valid, w=WINDOW):
    diags = by_id(valid["diagnostic"])
    out = []
    for ident, orders in by_id(valid["order"]).items():
        for op, oo, ots, _ in orders:
            for dp, do, dts, _ in diags.get(ident, []):
                if abs(ots - dts) <= w:
                    out.append((ident, op, oo, dp, do, max(ots, dts)))
    return out


def brute_versions(typed):
    out = defaultdict(list)
    for (p, o), (status, _, ident, detail, ts) in typed["attribute"].items():
        if status in ("ok", "tombstone"):
            out[ident].append((utc(ts), o, status == "tombstone", detail))
    return out


def version_at(versions, ident, t):
    best = None
    for v in versions.get(ident, []):
        if v[0] <= t and (best is None or (v[0], v[1]) > (best[0], best[1])):
            best = v
    return None if best is None or best[2] else best


def test_correlate_enrich(spark, case):
    base, typed, valid = case
    versions = brute_versions(typed)
    want = set()
    for ident, op, oo, dp, do, t in brute_matches(valid):
        v = version_at(versions, ident, t)
        want.add((ident, op, oo, dp, do, t, tuple(v[3]) if v else tuple(PAYLOAD)))
    got = {(r.id, r.order_partition, r.order_offset, r.diagnostic_partition, r.diagnostic_offset, utc(r.ts),
            tuple(r.detail)) for r in correlate.correlate_enrich(spark, base).collect()}
    assert got == want
    assert correlate.order_diagnostic_correlate(spark, base).count() == len(want)


def test_correlate_enrich_publish_bytes(spark, case):
    base, typed, valid = case
    versions = brute_versions(typed)
    want = sorted((brute.encode_string(ident, 7), brute.encode_int_array(
        (version_at(versions, ident, t) or (0, 0, 0, PAYLOAD))[3], 8), t)
        for ident, _, _, _, _, t in brute_matches(valid))
    got = sorted((bytes(r.key), bytes(r.value), utc(r.timestamp))
                 for r in correlate.correlate_enrich_publish(spark, base).collect())
    assert got == want


def test_order_attribute_enrich_and_asof(spark, case):
    base, typed, valid = case
    versions = brute_versions(typed)
    want = {}
    for (p, o), (_, _, ident, detail, ts) in valid["order"].items():
        v = version_at(versions, ident, utc(ts))
        want[(p, o)] = (ident, utc(ts), v[1] if v else None, tuple(v[3]) if v else tuple(detail))
    got = {(r.partition, r.offset): (r.id, utc(r.ts), r.attribute_offset, tuple(r.detail))
           for r in correlate.order_attribute_enrich(spark, base).collect()}
    assert got == want
    asof = {(r.partition, r.offset): r.attribute_offset for r in correlate.asof_left_join(spark, base).collect()}
    assert asof == {k: v[2] for k, v in want.items()}


def test_latest_and_snapshot(spark, case):
    base, typed, _ = case
    last = {}
    for (p, o), (status, _, ident, detail, ts) in typed["attribute"].items():
        if status in ("ok", "tombstone"):
            cand = (o, utc(ts), p, status == "tombstone", detail)
            if ident not in last or cand[:3] > last[ident][:3]:
                last[ident] = cand
    want = {i: (tuple(c[4]), c[1], c[2], c[0]) for i, c in last.items() if not c[3]}
    got = {r.id: (tuple(r.detail), utc(r.ts), r.partition, r.offset)
           for r in attributes.latest_attributes(spark, base).collect()}
    assert got == want
    merged = {r.id: (tuple(r.detail), utc(r.ts), r.partition, r.offset)
              for r in attributes.attribute_table_merge(spark, base).collect()}
    assert merged == want
    t = dt.datetime(2024, 3, 11)
    versions = brute_versions(typed)
    snap = {}
    for ident in versions:
        v = version_at(versions, ident, t)
        if v:
            snap[ident] = (tuple(v[3]), v[0], v[1])
    got = {r.id: (tuple(r.detail), utc(r.ts), r.offset) for r in attributes.attribute_snapshot_as_of(spark, base).collect()}
    assert got == snap


def test_history_law(spark, case):
    base, typed, _ = case
    versions = brute_versions(typed)
    hist = defaultdict(list)
    for r in attributes.attribute_history(spark, base).collect():
        hist[r.id].append((utc(r.valid_from), utc(r.valid_to) if r.valid_to else None, r.offset))
    for ident, vs in versions.items():
        for t in sorted({v[0] for v in vs}):
            v = version_at(versions, ident, t)
            rows = [h for h in hist.get(ident, []) if h[0] <= t and (h[1] is None or t < h[1])]
            assert (rows[0][2] if rows else None) == (v[1] if v else None)


def test_window_queries(spark, case):
    base, _, valid = case
    t, s = dt.datetime(2024, 3, 11, 12), dt.timedelta(seconds=3600)
    orders = [(v[2], utc(v[4])) for v in valid["order"].values()]
    diags = [(v[2], utc(v[4])) for v in valid["diagnostic"].values()]
    in_o = [i for i, ts in orders if t - s <= ts <= t]
    in_d = [i for i, ts in diags if t - s <= ts <= t]
    assert sorted(r.id for r in state_queries.order_window_keys(spark, base).collect()) == sorted(in_o)
    assert sorted(r.id for r in state_queries.diagnostic_window_keys(spark, base).collect()) == sorted(in_d)
    assert state_queries.order_window_count(spark, base).first()["count"] == len(in_o)
    assert state_queries.diagnostic_window_count(spark, base).first()["count"] == len(in_d)
    matches = sum(1 for i in in_o for j, ts in diags if j == i and t - 2 * s <= ts <= t + s)
    st = state_queries.join_probe_stats(spark, base).first()
    assert (st.orders, st.matches) == (len(in_o), matches)
    assert st.mean == (pytest.approx(matches / len(in_o)) if in_o else None)
    empty = state_queries.join_probe_stats(spark, base, as_of="2030-01-01 00:00:00").first()
    assert (empty.orders, empty.matches, empty.mean) == (0, 0, None)


def test_unmatched_and_hourly(spark, case):
    base, _, valid = case
    matched = defaultdict(int)
    for _, op, oo, _, _, _ in brute_matches(valid):
        matched[(op, oo)] += 1
    unmatched = {k for k in valid["order"] if k not in matched}
    assert {(r.partition, r.offset) for r in correlate.unmatched_orders(spark, base).collect()} == unmatched
    hours = defaultdict(lambda: [0, 0, 0])
    for k, v in valid["order"].items():
        h = utc(v[4]).replace(minute=0, second=0, microsecond=0)
        hours[h][0] += 1
        hours[h][1] += 1 if matched[k] else 0
        hours[h][2] += matched[k]
    got = {utc(r.hour): [r.orders, r.matched_orders, r.matches] for r in correlate.match_rate_hourly(spark, base).collect()}
    assert got == dict(hours)


def test_reports(spark, case):
    base, typed, valid = case
    hot = reports.hot_key_report(spark, base).collect()
    for f, topic in TOPICS.items():
        counts = defaultdict(int)
        for v in valid[f].values():
            counts[v[2]] += 1
        top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:20]
        got = sorted((r.rank, r.id, r.records) for r in hot if r.topic == topic)
        assert got == [(i + 1, k, n) for i, (k, n) in enumerate(top)]
    bad = {(r.topic, r.partition, r.offset): r.reason
           for r in reports.bad_record_quarantine(spark, base).collect() if r.topic in TOPICS.values()}
    assert bad == {(TOPICS[f], p, o): v[1] for f in TOPICS for (p, o), v in typed[f].items() if v[0] == "bad"}
    audit = {(r.topic, r.partition): r for r in reports.feed_audit(spark, base).collect()}
    for f, topic in TOPICS.items():
        for part in {p for p, _ in typed[f]}:
            recs = {k: v for k, v in typed[f].items() if k[0] == part}
            a = audit[(topic, part)]
            assert a.records == len(recs)
            assert a.bad == sum(1 for v in recs.values() if v[0] == "bad")
    approx = reports.daily_distinct_keys_approx(spark, base).collect()
    for r in approx:
        f = {t: f for f, t in TOPICS.items()}[r.topic]
        exact = len({v[2] for v in valid[f].values() if utc(v[4]).date() == r.date})
        assert abs(r.approx_ids - exact) <= 0.05 * exact


def test_delay_quantiles_and_coverage(spark, case):
    base, typed, valid = case
    orders = by_id(valid["order"])
    diags = by_id(valid["diagnostic"])
    delays = sorted(round((dts - ots).total_seconds() * 1000)
                    for ident, os_ in orders.items() for _, _, ots, _ in os_
                    for _, _, dts, _ in diags.get(ident, []) if abs(ots - dts) <= WINDOW)
    n = len(delays)
    for r in correlate.correlation_delay_quantiles(spark, base).collect():
        ranks = [i for i, d in enumerate(delays) if d == r.delay_ms]
        assert ranks and min(abs(i + 1 - r.q * n) for i in ranks) <= 0.01 * n + 1
    versions = brute_versions(typed)
    days = defaultdict(lambda: [0, 0])
    for ident, _, _, _, _, t in brute_matches(valid):
        days[t.date()][0] += 1
        days[t.date()][1] += 1 if version_at(versions, ident, t) else 0
    got = {r.date: [r.matches, r.with_attribute] for r in correlate.enrichment_coverage_daily(spark, base).collect()}
    assert got == dict(days)


def test_rekeyed_matches(spark, case):
    base, typed, valid = case
    versions = brute_versions(typed)
    found = brute_matches(valid)

    def rows(frame):
        return sorted((r.key.id, r.order_partition, r.order_offset, r.diagnostic_partition, r.diagnostic_offset,
                       utc(r.ts), r.value.detail) for r in frame.collect())

    assert rows(correlate.correlate_rekey(spark, base)) == sorted((*m, PAYLOAD) for m in found)
    assert rows(correlate.correlate_enrich_rekey(spark, base)) == sorted(
        (*m, (version_at(versions, m[0], m[5]) or (0, 0, 0, PAYLOAD))[3]) for m in found)
