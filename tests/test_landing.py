"""A bucketed landed-records table: same results, no shuffle before the de-duplication."""

import os

from roadgrid.operators.metrics import lane_counts, zone_means
from roadgrid.operators.windows import SLIDING_5S_BY_1S, TUMBLING_5S
from roadgrid.plans.observations import emission_events, position_events
from roadgrid.sources.landing import land_bucketed, landed_table
from tests.frames import assert_same_rows


def _dedupe_has_no_exchange_below(plan: str) -> bool:
    """The de-duplicating aggregate is in the plan and no exchange partitions by the record key."""
    has_dedup = "keys=[msg_partition" in plan
    return has_dedup and "Exchange hashpartitioning(msg_partition" not in plan


def test_bucketed_landing_removes_the_dedup_shuffle(spark, data_root):
    src = spark.read.parquet(os.path.join(data_root, "odd", "ems_messages.parquet"))
    land_bucketed(src, "landed_ems_test", 8)
    land_bucketed(src.limit(100), "landed_ems_test", 8)  # a second landing repeats some records
    table = landed_table(spark, "landed_ems_test")
    got = zone_means(emission_events(table), SLIDING_5S_BY_1S)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert _dedupe_has_no_exchange_below(plan), plan
    plain = zone_means(emission_events(src), SLIDING_5S_BY_1S)
    assert not _dedupe_has_no_exchange_below(plain._jdf.queryExecution().executedPlan().toString())
    assert_same_rows(got.toPandas(), plain.toPandas())


def test_bucketed_positions_keep_text_grouping_local(spark, data_root):
    src = spark.read.parquet(os.path.join(data_root, "odd", "fcd_messages.parquet"))
    land_bucketed(src, "landed_fcd_test", 8)
    got = lane_counts(position_events(landed_table(spark, "landed_fcd_test")), TUMBLING_5S)
    assert _dedupe_has_no_exchange_below(got._jdf.queryExecution().executedPlan().toString())
    assert_same_rows(got.toPandas(), lane_counts(position_events(src), TUMBLING_5S).toPandas())
