"""Tests for query plan properties that only matter at scale, such as skew and pushdown."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from appmarts.models.recommendations import (
    Hyperparameters,
    select_top_recommendations,
    score_candidates,
)
from appmarts.operators.pairs import tiled_join
from appmarts.operators.windows import over_preceding
from appmarts.plans.events.sessions import label_sessions
from appmarts.plans.events.traffic import read_board_events
from appmarts.plans.funnel.weekly import flag_orders, join_purchases_to_orders
from appmarts.plans.push.hits import hits_after_push
from appmarts.plans.push.mart import build_unified_mart
from appmarts.plans.rfm.history import asof_order_stats
from appmarts.plans.rfm.snapshots import (
    RFM_INPUTS,
    build_buyer_periods,
    repartition_by_week,
    build_period_snapshots,
)
from appmarts.plans.sales.mart import SALES_INPUTS, previous_purchase, build_sales_mart
from appmarts.settings import SNAPSHOTS_END, SNAPSHOTS_START
from appmarts.sources.inputs import read_input, read_inputs
from tests.support.compare import (
    assert_same_rows,
    get_physical_plan,
    run_reference_sql,
    to_sorted_tuples,
)
from tests.support.rows import at, event, line, order, push


@pytest.fixture
def tiny_limits(spark):
    """Return a session with size thresholds low enough for Spark to treat test data as large."""
    session = spark.newSession()
    for key, value in {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.maxMetadataStringLength": "10000",
    }.items():
        session.conf.set(key, value)
    return session


def replicate_events(events, num_copies):
    """Repeat each event ``num_copies`` times, indexed by ``copy``, across several partitions."""
    copy_index = F.explode(F.sequence(F.lit(0), F.lit(num_copies - 1)))
    return events.withColumn("copy", copy_index).repartition(8).checkpoint()


def test_hits_are_counted_without_materializing_pairs(spark, inputs):
    events = read_input(
        spark, inputs(app_events=[push(), event("view_ad")]), "app_events"
    )
    num_copies = 100_000
    shifted_timestamp = F.col("event_timestamp") + F.col("copy").cast("long") * 100_000
    mart = build_unified_mart(
        replicate_events(events, num_copies).withColumn(
            "event_timestamp", shifted_timestamp
        )
    )
    assert to_sorted_tuples(mart, "view_ad_hits") == [
        (num_copies * (num_copies - 1) // 2,)
    ]


def get_partition_sizes(df):
    return [
        size
        for (size,) in to_sorted_tuples(
            df.groupBy(F.spark_partition_id()).count(), "count"
        )
    ]


@pytest.mark.parametrize("step", [1, 0])
def test_hits_in_one_time_bucket_avoid_skew_even_with_duplicates(spark, inputs, step):
    pushes = [push(at(microseconds=step * n)) for n in range(1000)]
    views = [event("view_ad", at(microseconds=step * n + 1)) for n in range(1000)]
    other_events = [push(device="d2"), event("view_ad", at(minutes=1), "d2")]
    sizes = get_partition_sizes(
        hits_after_push(spark, inputs(app_events=pushes + views + other_events))
    )
    assert sum(sizes) == (500_500 if step else 1_000_000) + 1
    assert max(sizes) < sum(sizes) / 4


def test_sales_mart_avoids_skew_on_hot_receipt_number(spark, inputs):
    orders = [order(f"o{n}", f"u{n % 7}", order_num=1) for n in range(1000)] + [
        order("alone")
    ]
    mart = build_sales_mart(
        *read_inputs(spark, inputs(shop_orders=orders), *SALES_INPUTS)
    )
    sizes = get_partition_sizes(mart)
    assert sum(sizes) == 1_000_001
    assert max(sizes) < sum(sizes) / 4
    assert "line_items" not in get_physical_plan(mart)


@pytest.mark.parametrize(
    ("named", "delivered"), [(None, None), ("", None), ("undefined", True)]
)
def test_purchase_join_avoids_skew_on_missing_order_id(
    tiny_limits, inputs, named, delivered
):
    events = [
        event("purchase", at(seconds=n), params={"order_id": named}) for n in range(800)
    ]
    events.append(event("purchase", params={"order_id": "o1"}))
    input_dir = inputs(
        shop_events=events, shop_orders=[order("o1"), order("undefined")]
    )
    purchases, orders = read_inputs(
        tiny_limits, input_dir, "shop_events", "shop_orders"
    )
    joined_df = join_purchases_to_orders(purchases, flag_orders(orders))
    counts = joined_df.groupBy("order_id", "delivered").count()
    assert set(to_sorted_tuples(counts)) == {(named, delivered, 800), ("o1", True, 1)}
    assert max(get_partition_sizes(joined_df)) < 800 / 4


def test_recommendations_are_scored_and_ranked_with_one_shuffle(tiny_limits):
    create_df = tiny_limits.createDataFrame
    purchases = create_df(
        [("u", "a", 3), ("u", "b", 1)], ["user_id", "product_id", "baskets"]
    )
    ranking_rows = [
        (product_id, 1 / 2**rank, rank) for rank, product_id in enumerate("abcdef", 1)
    ]
    ranking = F.broadcast(create_df(ranking_rows, ["product_id", "popularity", "rank"]))
    related_products = create_df(
        [("a", "f", 0.5, 9, 5.0), ("b", "f", 0.25, 9, 5.0), ("a", "b", 1.0, 9, 5.0)],
        ["product_id", "related", "strength", "together", "lift"],
    )
    recommendations = select_top_recommendations(
        score_candidates(
            purchases, ranking, related_products, [Hyperparameters(3, 2, 2)], 2
        ),
        2,
    )
    assert get_physical_plan(recommendations).count("Exchange hashpartitioning") == 1
    assert to_sorted_tuples(recommendations) == [
        ("u", 1, "f", 1 / 64 + 2 * (3 / 8 + 1 / 16)),
        ("u", 2, "c", 1 / 8),
    ]


def test_push_mart_uses_one_scan_and_no_joins(spark, inputs):
    plan = get_physical_plan(build_unified_mart(read_board_events(spark, inputs())))
    assert plan.count("FileScan") == 1
    assert "Join" not in plan


def test_partitions_on_or_after_run_date_are_pruned(spark, inputs, tmp_path):
    events = [event("search", at(days=day)) for day in range(3)]
    table_path = tmp_path / "app_events.parquet"
    df = read_input(spark, inputs(app_events=events), "app_events")
    df.write.partitionBy("event_date").parquet(str(table_path))
    Path(table_path, "event_date=2021-12-03", "half-written.parquet").write_text(
        "made-up damage"
    )
    assert (
        len(read_board_events(spark, str(tmp_path), date(2021, 12, 3)).collect()) == 2
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(tiny_limits, inputs):
    scan = get_physical_plan(asof_order_stats(tiny_limits, inputs())).partition(
        "PushedFilters"
    )[2]
    assert "(state,delivered)" in scan
    assert "line_items" not in scan


def test_over_preceding_avoids_skew_on_single_key_and_timestamp(tiny_limits):
    df = tiny_limits.range(20_000).withColumns({"key": F.lit("hot"), "time": F.lit(0)})
    numbered_df = over_preceding(
        df, ["key"], ["time", "id"], {"before": (F.sum, F.lit(1))}
    )
    partition_stats = numbered_df.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("rows"),
        F.every(F.zeroifnull("before") == F.col("id")).alias("is_right"),
    )
    sizes, correct_flags = zip(
        *to_sorted_tuples(partition_stats, "rows", "is_right"), strict=True
    )
    assert all(correct_flags)
    assert max(sizes) < 20_000 / 3


def test_session_lookup_uses_skew_join_for_heavily_duplicated_event(
    tiny_limits, inputs
):
    single_event = read_input(
        tiny_limits, inputs(app_events=[event("search")]), "app_events"
    )
    labelled_df = label_sessions(replicate_events(single_event, 50_000))
    assert labelled_df.toArrow().num_rows == 50_000
    assert "skew=true" in get_physical_plan(labelled_df)


def test_tiled_join_does_not_rescan_left_side_for_null_keys(spark):
    failing_df = spark.range(1).select(
        F.when(F.col("id") == 0, F.raise_error("read")).cast("long")
    )
    right_df = spark.range(100).withColumn("key", F.when(F.col("id") == 0, F.col("id")))
    assert tiled_join(failing_df.toDF("key"), right_df, ["key"], "left").columns == [
        "key",
        "id",
    ]


@pytest.mark.parametrize(("most_lines", "tasks"), [(400, 1), (399, 16)])
def test_user_lines_span_partitions_only_above_skew_threshold(
    tiny_limits, inputs, monkeypatch, most_lines, tasks
):
    monkeypatch.setattr("appmarts.plans.sales.mart.LINES_PER_USER", most_lines)
    tiny_limits.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    orders = [order("o1", lines=[line(f"p{n}") for n in range(400)])]
    lines = previous_purchase(tiny_limits, inputs(shop_orders=orders)).checkpoint()
    sizes = get_partition_sizes(lines)
    assert (sum(sizes), len(sizes)) == (400, tasks)


@pytest.mark.parametrize("most_lines", [0, 10])
def test_sales_mart_matches_reference_regardless_of_skew_threshold(
    spark, awkward_dir, monkeypatch, most_lines
):
    monkeypatch.setattr("appmarts.plans.sales.mart.LINES_PER_USER", most_lines)
    mart = build_sales_mart(*read_inputs(spark, awkward_dir, *SALES_INPUTS))
    assert_same_rows(mart, run_reference_sql(awkward_dir, "sku_sales"))


def test_snapshot_partitions_have_bounded_row_and_day_counts(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr("appmarts.plans.rfm.snapshots.ROWS_PER_TASK", 1000)
    tables = read_inputs(spark, sample_dir(0.01), *RFM_INPUTS)
    periods = build_buyer_periods(*tables, SNAPSHOTS_START, SNAPSHOTS_END)
    repartitioned_df = build_period_snapshots(repartition_by_week(periods))
    assert_same_rows(repartitioned_df, build_period_snapshots(periods))
    partition_stats = repartitioned_df.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("rows"), F.count_distinct("execution_date").alias("days")
    )
    assert all(
        num_rows < 2000 and num_days <= 14
        for num_rows, num_days in to_sorted_tuples(partition_stats, "rows", "days")
    )
