"""Tests that skewed join keys are distributed across tasks, even with broadcast joins disabled."""

import pytest
from pyspark.sql import functions as F

from porchlight.operators import fanout
from porchlight.operators.frames import lookup_join
from porchlight.session import changed_settings


@pytest.fixture(autouse=True)
def eight_tasks_and_no_broadcast(spark, monkeypatch, all_tables_large):
    monkeypatch.setattr(fanout, "task_count", lambda _: 8)
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def make_skewed_df(spark, num_rows: int):
    return spark.range(num_rows, numPartitions=8).selectExpr(
        "if(id % 3 > 0, -1, id) AS key", "id"
    )


def count_rows_per_partition(df) -> list[int]:
    return [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]


def test_salted_many_to_many_join_spreads_hot_key_across_partitions(spark):
    skewed_df = make_skewed_df(spark, 900)
    joined_df = fanout.salted_join(
        skewed_df, skewed_df.toDF("key", "other"), ["key"], lane_rows=50
    )
    partition_sizes = count_rows_per_partition(joined_df)
    assert sum(partition_sizes) == joined_df.distinct().count() == 600 * 600 + 300
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_aqe_splits_skewed_lookup_join_between_aggregations(spark, capsys):
    low_thresholds = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    skewed_df = make_skewed_df(spark, 30_000)
    with changed_settings(spark, low_thresholds):
        totals_df = (
            lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
            .groupBy("key")
            .sum("id", "count")
        )
        assert len(totals_df.collect()) == 10_001
        totals_df.explain()
    assert "skew=true" in capsys.readouterr().out
