"""Tests for joins and scans on data with skewed keys."""

import pytest
from pyspark.sql import functions as F

from changequay.execution import session_settings
from changequay.operators.graphs import group_by_shared_items
from changequay.operators.joins import join_hot_keys
from changequay.operators.log_audit import find_offset_gaps
from changequay.workspace import BROADCAST_LIMIT
from tests.helpers import bag

NO_AQE_OR_BROADCAST_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_hot_key_join_matches_standard_join(spark, how):
    skewed_df = spark.range(9_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 2 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(0, 9_000, 2).selectExpr("id AS key", "-id AS value")
    assert bag(join_hot_keys(skewed_df, lookup_df, "key", how)) == bag(
        skewed_df.join(lookup_df, "key", how)
    )


def test_skewed_group_is_distributed_across_partitions_without_aqe(spark):
    memberships_df = spark.range(40_000).selectExpr(
        "id AS node", "if(id % 2 = 0, 0, id) AS item"
    )
    with session_settings(
        spark, {**NO_AQE_OR_BROADCAST_CONF, BROADCAST_LIMIT: "50000"}
    ):
        groups_df = group_by_shared_items(memberships_df).filter("group_size = 20000")
        partition_sizes = [
            row["count"]
            for row in groups_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) <= 12_000


def test_finds_offset_gaps_across_range_boundaries_in_single_scan(spark):
    offsets = [-9, -1, 0, 3, 4, 7, 8, 10, 11, 40]
    n_read = spark.sparkContext.accumulator(0)

    def count_rows_read(batches):
        for batch in batches:
            n_read.add(batch.num_rows)
            yield batch

    log_df = spark.range(1).select(
        F.explode(F.lit(offsets).cast("array<long>")).alias("kafka_offset")
    )
    log_df = log_df.selectExpr(
        "*",
        "'t' AS topic",
        "0 AS kafka_partition",
        "timestamp_millis(kafka_offset) AS kafka_ts",
    )
    gaps_df = find_offset_gaps(
        log_df.mapInArrow(count_rows_read, log_df.schema), range_size=4
    ).select("before_ms", "after_ms")
    assert bag(gaps_df) == bag([(-9, -1), (0, 3), (4, 7), (8, 10), (11, 40)])
    assert n_read.value == len(offsets)
