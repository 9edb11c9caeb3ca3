"""Tests for the physical plan properties needed to scale to large inputs."""

import gc
import re

import pytest
from pyspark.sql.functions import col, spark_partition_id, when
from dawncast.operators import diagnostics
from dawncast.operators.relational import salted_lookup
from dawncast.plans import members, prices
from dawncast.session import materialize, cache_per_worker
from tests.support import assert_same_rows, downloads, run_sql, settings


def get_explain_output(df, capsys) -> str:
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}):
        df.explain()
    return capsys.readouterr().out


def test_bars_are_partially_deduplicated_before_first_shuffle(spark, small_dir, capsys):
    pre_shuffle_plan = get_explain_output(
        prices.rolling_indicators(spark, small_dir), capsys
    ).rsplit("Exchange", 1)[1]
    assert (
        re.search(r"HashAggregate.*partial_max_by", pre_shuffle_plan)
        and "open_price" not in pre_shuffle_plan
    )


def test_weight_search_scans_input_once(spark, small_dir, capsys):
    assert (
        get_explain_output(
            members.walk_forward_blend_lift(spark, small_dir), capsys
        ).count("member_scores.parquet")
        == 1
    )


@pytest.mark.parametrize(
    "histogram", [members.probability_histogram, members.residual_histogram]
)
def test_histogram_scores_history_once_and_shuffles_only_aggregates(
    spark, small_dir, capsys, monkeypatch, histogram
):
    plans = []

    def capture_plan_and_materialize(df):
        plans.append(get_explain_output(df, capsys))
        return materialize(df)

    monkeypatch.setattr(diagnostics, "materialize", capture_plan_and_materialize)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plans.append(get_explain_output(histogram(spark, small_dir), capsys))
    assert [plan.count("daily_bars.parquet") for plan in plans] == [1, 0, 0]
    shuffle_inputs = re.findall(
        r"Exchange hashpartitioning.*\n(.*)", "".join(plans[1:])
    )
    assert shuffle_inputs and all("partial_" in line for line in shuffle_inputs)


def test_histogram_is_unchanged_when_keys_exceed_broadcast_limit(
    spark, small_dir, monkeypatch
):
    monkeypatch.setattr(diagnostics, "MAX_BROADCAST_KEYS", 1)
    assert_same_rows(
        members.residual_histogram(spark, small_dir).toArrow(),
        run_sql(small_dir, "residual_histogram"),
    )


def test_salted_lookup_spreads_skewed_key_across_partitions(spark):
    skewed_df = spark.range(8000).withColumn(
        "key", when(col("id") % 10 > 0, 0).otherwise(col("id"))
    )
    lookup_df = spark.range(4000).select(
        col("id").alias("key"), (col("id") + 1).alias("answer")
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        joined_pdf = (
            salted_lookup(skewed_df, lookup_df, "key", "id")
            .withColumn("task", spark_partition_id())
            .toPandas()
        )
    assert len(joined_pdf) == 8000 and joined_pdf.task.value_counts().max() < 8000 / 2
    assert joined_pdf.answer.fillna(0).tolist() == [
        key + 1 if key < 4000 else 0 for key in joined_pdf.key
    ]


def test_worker_cache_builds_once_and_excludes_only_libraries_from_gc(spark):
    get_cached = cache_per_worker(spark, lambda: [[]])

    def inspect_worker(_):
        result = get_cached()
        tracked_objects = gc.get_objects()
        return (
            result is get_cached(),
            any(obj is result for obj in tracked_objects),
            gc.get_freeze_count() > len(tracked_objects),
        )

    assert set(
        spark.sparkContext.range(4, numSlices=2).map(inspect_worker).collect()
    ) == {(True, True, True)}
