"""Jobs whose result SQL can state, compared row for row with that SQL in DuckDB."""

import pytest

from feedlink.plans import events
from tests.conftest import data_dir

TOPICS = ["order_topic", "diagnostic_topic", "attribute_topic", "order_json_topic", "schema_subjects"]


def test_stated_counts_on_shared_tables(spark):
    base = data_dir("sf0.01")
    assert events.events_feed_split(spark, base).groupBy("feed").count().count() == 3
    assert events.events_live_attributes(spark, base).count() == 79
    asof = events.events_asof_enrich(spark, base)
    assert (asof.count(), asof.where("has_attribute").count()) == (1981, 978)
    day = events.events_correlate_enrich_day(spark, base)
    assert (day.count(), day.where("has_attribute").count()) == (1782, 901)
    counts = [events.events_interval_join(spark, base, w).count() for w in ("1 minute", "1 hour", "1 day")]
    assert counts == [3, 62, 1782]
    st = events.events_window_stats(spark, base).first()
    assert (st.order_count, st.diagnostic_count, st.probe_matches) == (34, 33, 18)
