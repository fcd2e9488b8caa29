"""Tests for the physical plan properties that the operators rely on to scale."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.comparison import assert_dataframes_equal
from tests.measuring import get_plan_row_counts
from txnlake.models.features import Habits
from txnlake.operators.offsets import compute_consumer_lag
from txnlake.operators.quality import get_valid_events
from txnlake.plans import analytics, audits, health, messaging, reports
from txnlake.plans.history import read_stored_payments
from txnlake.plans.replay import read_validated_messages
from txnlake.scaling.keys import (
    BROADCAST_ROWS,
    broadcast_if_small,
    join_hot,
    join_salted,
    without_keys_in,
)


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})

    def get_physical_plan(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_physical_plan


@pytest.mark.parametrize(
    "plan",
    [
        analytics.customer_velocity,
        analytics.daily_top_customers,
        analytics.double_charges,
        audits.message_fates,
        health.consumer_lag,
        messaging.validator_verdicts,
        reports.topic_top_customers,
    ],
)
def test_plan_has_no_python_udfs_or_cross_joins(spark, small_data, plan_of, plan):
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop", plan_of(plan(spark, small_data))
    )


def test_report_prunes_unused_columns(spark, small_data, plan_of):
    physical_plan = plan_of(reports.report_silver_top_customers(spark, small_data))
    assert "ReadSchema: struct<customer_id:bigint,amount:double>" in physical_plan
    assert "TakeOrderedAndProject" in physical_plan


def test_topic_top_customers_is_lazy_and_parses_once(spark, small_data, plan_of):
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    last_job_id = max(get_job_ids(), default=-1)
    top_customers_df = reports.topic_top_customers(spark, small_data)
    assert max(get_job_ids(), default=-1) == last_job_id
    top_customers_df.collect()
    expected_parse_count = plan_of(read_validated_messages(spark, small_data)).count(
        "from_json"
    )
    assert plan_of(top_customers_df).count("from_json") == expected_parse_count


def test_consumer_lag_avoids_fan_out_per_group_and_block(spark, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    messages_df = spark.range(4000).selectExpr(
        "int(id % 2) kafka_partition", "id kafka_offset", "now() kafka_ingest_ts"
    )
    commits_df = spark.range(50).selectExpr(
        "string(id) group_name",
        "0 kafka_partition",
        "id * 2 next_offset",
        "now() commit_ts",
    )
    lag_df = compute_consumer_lag(messages_df, commits_df, block_bits=2)
    assert len(lag_df.collect()) == 50 * 2
    assert max(row_count for _, row_count in get_plan_row_counts(lag_df)) == 4000


def test_skewed_customer_is_salted_without_aqe(spark, configure, tmp_path):
    payments_df = spark.range(60_000).selectExpr(
        "IF(id % 3 = 0, 0, nullif(id % 999, 1)) customer_id",
        "1d + id amount",
        "'EUR' currency",
        "'Shop' merchant",
        "timestamp_seconds(id) event_ts",
    )
    lookup_df = spark.range(500).toDF("customer_id").withColumn("known", F.lit(True))
    salted_df = join_salted(payments_df, lookup_df, ["customer_id"], ["amount"], "left")
    unsalted_df = payments_df.join(lookup_df, "customer_id", "left")
    assert_dataframes_equal(
        *[df.groupBy("customer_id", "known").count() for df in (salted_df, unsalted_df)]
    )

    profiles = Habits.learn(payments_df, ["customer"], str(tmp_path / "habits"))
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    partition_counts_df = (
        profiles.describe(payments_df).groupBy(F.spark_partition_id()).count()
    )
    assert partition_counts_df.agg(F.max("count")).first()[0] < 0.1 * 60_000


def test_filters_do_not_reparse_payloads(spark, small_data, plan_of):
    validated_df = read_validated_messages(spark, small_data)
    assert plan_of(get_valid_events(validated_df)).count("from_json") == plan_of(
        validated_df
    ).count("from_json")


def test_duplicates_are_dropped_before_shuffle(spark, small_data, plan_of):
    pre_shuffle_plan = plan_of(read_stored_payments(spark, small_data)).split(
        "Exchange"
    )[1]
    assert re.search("WindowGroupLimit .* Partial", pre_shuffle_plan)


def test_lookup_is_broadcast_only_within_row_threshold(spark, plan_of, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    for row_count, should_broadcast in (
        (BROADCAST_ROWS, True),
        (BROADCAST_ROWS + 1, False),
    ):
        joined_df = join_hot(
            spark.range(9), broadcast_if_small(spark.range(row_count)), ["id"]
        )
        assert ("BroadcastHashJoin" in plan_of(joined_df)) == should_broadcast


@pytest.mark.parametrize("join", [join_hot, without_keys_in])
def test_skew_join_optimization_applies_between_aggregations(
    spark, plan_of, configure, join
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    ids_df = spark.range(90_000, numPartitions=8)
    skewed_df = ids_df.selectExpr("IF(id % 3 = 0, 0, id % 999) AS key", "rand(0) AS x")
    totals_df = (
        skewed_df.where("key < 500").groupBy("key").agg(F.sum("x").alias("total"))
    )
    result_df = join(skewed_df, totals_df, ["key"]).groupBy("key").agg(F.max("x"))
    result_df.collect()
    assert "skew=true" in plan_of(result_df)
