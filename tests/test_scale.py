"""Tests that use small inputs to check how query plans handle large and skewed data."""

import re

import pytest

from tallyline.catalog import QUERIES
from tallyline.operators import ordered
from tallyline.operators.football.registers import with_match_record
from tallyline.operators.ordered import (
    by_id,
    by_ranges,
    by_time,
    with_ema,
    with_running_totals,
)
from tests.support import collect_sorted_rows, settings

LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def get_final_plan(df, capsys):
    df.toArrow()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


def get_max_partition_fraction(df, column):
    """Return the fraction of rows in the largest partition after ``column`` is computed."""
    partitions = df.selectExpr("spark_partition_id() AS part", column).groupBy("part")
    sizes = [size for _, size in collect_sorted_rows(partitions.agg({column: "count"}))]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize(
    "order",
    [
        by_id("n * 100"),
        by_time("timestamp_seconds(n)"),
        by_ranges("timestamp(key)", "n * 100"),
    ],
    ids=["ids", "times", "copies of one moment"],
)
def test_running_totals_distribute_single_key_across_partitions(spark, order):
    df = spark.range(100_000).selectExpr("id % 1 AS key", "id AS n")
    with settings(spark, LARGE_SCALE_CONF):
        assert (
            get_max_partition_fraction(
                with_running_totals(df, ["key"], order, sums={"total": "n"}), "total"
            )
            < 0.25
        )


def test_slot_occupancy_produces_about_one_chunk_summary_per_worker(
    spark, small_tables, monkeypatch
):
    summary_dfs = []
    original_carried = ordered._carried
    monkeypatch.setattr(
        ordered,
        "_carried",
        lambda *args: summary_dfs.append(original_carried(*args)) or summary_dfs[-1],
    )
    with settings(spark, LARGE_SCALE_CONF):
        worker_keys = collect_sorted_rows(
            QUERIES["slot_occupancy"](spark, small_tables), "run_id", "worker_id"
        )
    assert (
        sum(df.count() for df in summary_dfs)
        < len(set(worker_keys)) + 8
        < len(worker_keys) / 10
    )


def test_with_ema_distributes_single_key_across_partitions(spark):
    df = spark.range(1, 100_000).selectExpr("id % 1 AS key", "id AS n")
    with settings(spark, LARGE_SCALE_CONF):
        assert (
            get_max_partition_fraction(with_ema(df, ["key"], "n", "1D", "0D"), "level")
            < 0.25
        )


def test_with_match_record_uses_skew_join_for_hot_key(spark, capsys):
    events_df = spark.range(300_000).selectExpr(
        "id AS event_seq", "if(id % 4 = 0, id, 7) AS match_id"
    )
    records_df = spark.range(1000).selectExpr("id AS match_seq", "id % 500 AS wy_id")
    with settings(spark, LARGE_SCALE_CONF):
        assert "skew=true" in get_final_plan(
            with_match_record(events_df, records_df), capsys
        )


def test_scoring_uses_one_shuffle_with_predicate_pushdown_and_column_pruning(
    spark, small_tables, capsys
):
    plan = get_final_plan(QUERIES["pass_accuracy"](spark, small_tables), capsys)
    assert plan.count("Exchange") == 1
    assert "EqualTo(event_code,8)" in plan
    assert "ReadSchema: struct<player_id:bigint,event_code:int,tags:" in plan


@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("feed_protocol_audit", 1),
        ("player_rating_history", 1),
        ("latency_by_concurrency", 1),
        ("event_tag_profile", 1),
        ("worker_overload_periods", 2),
        ("worker_utilization", 2),
        ("slot_occupancy", 2),
        ("map_barrier_audit", 1),
        ("task_queue_wait", 1),
        ("job_completion", 1),
        ("job_critical_path", 1),
        ("run_throughput", 1),
        ("feed_event_merge", 2),
    ],
)
def test_each_table_is_read_once(spark, small_tables, capsys, monkeypatch, name, scans):
    write_plans = []
    original_get_writer = type(spark.range(0)).write.fget

    def capture_plan_and_get_writer(df):
        write_plans.append(get_final_plan(df, capsys))
        return original_get_writer(df)

    monkeypatch.setattr(
        type(spark.range(0)), "write", property(capture_plan_and_get_writer)
    )
    with settings(
        spark, LARGE_SCALE_CONF | {"spark.sql.maxMetadataStringLength": "1000"}
    ):
        plan = get_final_plan(QUERIES[name](spark, small_tables), capsys) + "".join(
            write_plans
        )
    assert len(re.findall(f"FileScan.*{re.escape(small_tables)}", plan)) == scans
    assert not re.search("Cartesian|NestedLoop|Python|SinglePartition", plan)


def test_filters_do_not_duplicate_json_parsing(spark, small_tables, capsys):
    events_df = QUERIES["feed_event_backfill"](spark, small_tables).filter(
        "player_id > match_id"
    )
    assert get_final_plan(events_df, capsys).count("from_json") == 1


def test_leaderboard_applies_window_group_limit_before_shuffle(
    spark, small_tables, capsys
):
    plan = get_final_plan(
        QUERIES["competition_leaderboard"](spark, small_tables), capsys
    )
    assert re.search("WindowGroupLimit.*Partial", plan)
