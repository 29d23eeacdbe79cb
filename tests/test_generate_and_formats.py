"""Load generators and format jobs: byte layouts, determinism and round trips."""

import json
import os
import re
import tempfile

from pyspark.sql import functions as F

from feedlink.operators import decode

UUID = re.compile(r"[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}\Z")
PAYLOAD = list(range(1, 250))


def test_payloads_are_decoded_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(decode, "TASK_RECORDS", 50)
    log = spark.range(3000).selectExpr("cast(cast(id as string) as binary) as key", "cast('x' as binary) as value", "'t' as topic",
                                       "cast(id % 12 as int) as partition", "id as offset", "timestamp_millis(id) as timestamp")
    once = decode.once_per_record(log.union(log.where("offset < 1000")))
    sizes = [r["count"] for r in once.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 3000 and max(sizes) < 150
