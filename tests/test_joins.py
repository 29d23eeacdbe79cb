"""Band join and point-in-time join: edge cases and randomized brute-force checks."""

import datetime as dt
import random

from pyspark.sql import functions as F

from feedlink.operators.joins import asof_join, interval_join
from feedlink.plans.correlate import asof_left_join, correlate_enrich, order_attribute_enrich

T0 = dt.datetime(2024, 1, 1)


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


# The edge fixture: per id, orders, diagnostics and attribute versions given
# as (value, seconds after T0); a None value is a delete.
ORDERS = [("a", 1, 100), ("b", 2, 100), ("c", 3, 100), ("d", 4, 100), ("e", 5, 100), ("e", 6, 110), ("f", 7, 100)]
DIAGS = [("a", 11, 100), ("b", 12, 160), ("c", 13, 160.001), ("d", 14, 40), ("e", 15, 120), ("e", 16, 130)]
ATTRS = [("a", 21, 50), ("a", 22, 90), ("a", 23, 101), ("b", 24, 130), ("d", 25, 10), ("d", None, 20),
         ("e", 26, 130)]


def correlate_enrich_rows(spark, bucket_join=None, bucket_lookup="10 minutes"):
    o = spark.createDataFrame([(i, v, at(s)) for i, v, s in ORDERS], "id string, ov int, ots timestamp")
    d = spark.createDataFrame([(i, v, at(s)) for i, v, s in DIAGS], "id string, dv int, dts timestamp")
    a = spark.createDataFrame([(i, v, at(s), n, v is None) for n, (i, v, s) in enumerate(ATTRS)],
                              "id string, av int, ats timestamp, aseq long, adel boolean")
    m = interval_join(o, d, "id", "ots", "dts", "60 seconds", bucket=bucket_join).withColumn(
        "t", F.greatest("ots", "dts"))
    e = asof_join(m, a, "id", "t", "ats", "aseq", "v", bucket_lookup)
    attr = F.when(F.col("v").isNotNull() & ~F.col("v.adel"), F.col("v.av"))
    return sorted(tuple(r) for r in e.select("ov", "dv", attr.alias("a")).collect())


EXPECTED = sorted([(1, 11, 22), (2, 12, 24), (4, 14, None), (5, 15, None), (6, 15, None), (5, 16, 26),
                   (6, 16, 26)])


def test_edge_fixture(spark):
    assert correlate_enrich_rows(spark) == EXPECTED


def test_edge_fixture_with_fine_buckets(spark):
    # Buckets far finer than the band exercise the spread and the carried-in versions.
    assert correlate_enrich_rows(spark, bucket_join="7 seconds", bucket_lookup="3 seconds") == EXPECTED


def test_semi_and_anti(spark):
    o = spark.createDataFrame([(i, v, at(s)) for i, v, s in ORDERS], "id string, ov int, ots timestamp")
    d = spark.createDataFrame([(i, v, at(s)) for i, v, s in DIAGS], "id string, dv int, dts timestamp")
    anti = interval_join(o, d, "id", "ots", "dts", "60 seconds", how="left_anti")
    semi = interval_join(o, d, "id", "ots", "dts", "60 seconds", how="left_semi")
    assert sorted(r.ov for r in anti.collect()) == [3, 7]
    assert sorted(r.ov for r in semi.collect()) == [1, 2, 4, 5, 6]


def brute_band(orders, diags, w):
    return sorted((o[1], d[1]) for o in orders for d in diags
                  if o[0] is not None and o[0] == d[0] and abs(o[2] - d[2]) <= w)


def brute_asof(probes, versions):
    out = []
    for key, pv, t in probes:
        best = None
        for vk, vv, vt, seq, deleted in versions:
            if key is not None and vk == key and vt <= t and (best is None or (vt, seq) > (best[2], best[3])):
                best = (vk, vv, vt, seq, deleted)
        out.append((pv, None if best is None or best[4] else best[1]))
    return sorted(out, key=lambda x: (x[0], x[1] is None, x[1]))


def test_random_against_brute_force(spark):
    rng = random.Random(7)
    keys = ["hot"] * 30 + [f"k{i}" for i in range(12)] + [None]
    orders = [(rng.choice(keys), i, rng.randint(0, 3000)) for i in range(300)]
    diags = [(rng.choice(keys), 1000 + i, rng.randint(0, 3000)) for i in range(300)]
    versions = [(rng.choice(keys), 2000 + i, rng.randint(0, 3000), rng.randint(0, 5), rng.random() < 0.2)
                for i in range(200)]
    o = spark.createDataFrame([(k, v, at(t)) for k, v, t in orders], "id string, ov int, ots timestamp")
    d = spark.createDataFrame([(k, v, at(t)) for k, v, t in diags], "id string, dv int, dts timestamp")
    a = spark.createDataFrame([(k, v, at(t), s, x) for k, v, t, s, x in versions],
                              "id string, av int, ats timestamp, aseq long, adel boolean")
    band = interval_join(o, d, "id", "ots", "dts", "60 seconds", bucket="45 seconds")
    assert sorted((r.ov, r.dv) for r in band.collect()) == brute_band(orders, diags, 60)
    e = asof_join(o, a, "id", "ots", "ats", "aseq", "v", "100 seconds")
    attr = F.when(F.col("v").isNotNull() & ~F.col("v.adel"), F.col("v.av"))
    got = sorted(((r.ov, r.a) for r in e.select("ov", attr.alias("a")).collect()),
                 key=lambda x: (x[0], x[1] is None, x[1]))
    # Ties on (time, seq) leave the version open; compare only probes without such ties.
    tied = {(k, t) for k, _, t, s, _ in versions
            if sum(1 for k2, _, t2, s2, _ in versions if (k2, t2, s2) == (k, t, s)) > 1}
    clean = {p[1] for p in orders if not any(k == p[0] and t <= p[2] for k, t in tied)}
    assert [g for g in got if g[0] in clean] == [b for b in brute_asof(orders, versions) if b[0] in clean]
    assert len(got) == len(orders)


def test_matches_are_computed_once(spark, small):
    plan = correlate_enrich(spark, small)._jdf.queryExecution().executedPlan().toString()
    band_joins = [line for line in plan.splitlines() if "Join" in line and "_jk" in line]
    assert len(band_joins) == 1


def test_matches_are_not_shuffled(spark, small):
    plan = correlate_enrich(spark, small)._jdf.queryExecution().executedPlan().toString()
    above = plan[:plan.index("_jk#")]
    assert "Join" in above
    assert not any(step in above for step in ("Exchange", "Sort ", "Window"))


def test_lookups_do_not_carry_payloads(spark, small):
    for job in (asof_left_join, order_attribute_enrich):
        steps = job(spark, small)._jdf.queryExecution().executedPlan().toString().splitlines()
        decode, join = (next(i for i, step in enumerate(steps) if name in step) for name in ("ArrowEvalPython", "ShuffledHashJoin"))
        window = next(i for i, step in enumerate(steps) if "Window" in step)
        assert decode < join < window


def test_no_cartesian_or_python_in_join_plans(spark):
    o = spark.createDataFrame([(i, v, at(s)) for i, v, s in ORDERS], "id string, ov int, ots timestamp")
    d = spark.createDataFrame([(i, v, at(s)) for i, v, s in DIAGS], "id string, dv int, dts timestamp")
    a = spark.createDataFrame([(i, v, at(s), n, v is None) for n, (i, v, s) in enumerate(ATTRS)],
                              "id string, av int, ats timestamp, aseq long, adel boolean")
    m = interval_join(o, d, "id", "ots", "dts", "60 seconds").withColumn("t", F.greatest("ots", "dts"))
    plan = asof_join(m, a, "id", "t", "ats", "aseq", "v")._jdf.queryExecution().executedPlan().toString()
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF", "ArrowEvalPython"):
        assert bad not in plan
