"""Test operators against brute-force results on skewed data (one key has about half the rows)."""

import math
import statistics
from collections import Counter, defaultdict
from itertools import combinations, pairwise
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from appmarts.operators.graphs import connected_components, compute_transitive_closure
from appmarts.operators.itemsets import find_frequent_itemsets, min_support_count
from appmarts.operators.joins import broadcast_if_small, filter_by_keys
from appmarts.operators.pairs import tiled_join, tiled_pairs
from appmarts.operators.quantiles import compute_medians, compute_percentiles
from appmarts.operators.sessions import SLOT_WIDTH, number_sessions
from appmarts.operators.windows import (
    get_earliest_rows,
    over_following,
    with_group_aggregates,
    over_preceding,
)
from tests.support.compare import assert_same_rows, to_sorted_tuples


def make_df(spark, column_names, rows):
    return spark.createDataFrame(
        pa.table(list(zip(*rows, strict=True)), names=column_names.split())
    )


@pytest.fixture(scope="module")
def rows(spark):
    rng = Random(1)
    keys = ["hot"] * 4 + ["a", "b", "c", None]
    times = [None, *range(-5, 25)]
    records = [(rng.choice(keys), rng.choice(times), row_id) for row_id in range(300)]
    return make_df(spark, "key time id", records)


@pytest.mark.parametrize("by_time", [True, False])
@pytest.mark.parametrize(
    ("operator", "extent"),
    [
        (over_preceding, (Window.unboundedPreceding, -1)),
        (over_following, (1, Window.unboundedFollowing)),
    ],
)
def test_bucketed_windows_match_native_windows(rows, operator, extent, by_time):
    aggregates = {
        "count": (F.sum, F.lit(1)),
        "latest": (F.max, F.struct("time", "id")),
        "rare": (F.min, F.when(F.col("id") % 50 == 7, F.col("id"))),
    }
    bucket = F.floor(F.col("time") / 4) if by_time else None
    window = Window.partitionBy("key").orderBy("time", "id").rowsBetween(*extent)
    assert_same_rows(
        operator(rows, ["key"], ["time", "id"], aggregates, bucket),
        rows.withColumns(
            {
                name: agg_fn(value).over(window)
                for name, (agg_fn, value) in aggregates.items()
            }
        ),
    )


def test_salted_group_aggregates_match_native_windows(rows):
    assert_same_rows(
        with_group_aggregates(
            rows, ["key"], {"total": (F.sum, F.col("time"))}, spread_by="id"
        ),
        rows.withColumn("total", F.sum("time").over(Window.partitionBy("key"))),
    )


def test_earliest_rows_keep_ties_and_skip_null_times(spark):
    df = make_df(
        spark, "key time", [("a", None), ("a", 1), ("a", 1), ("a", 2), ("b", None)]
    )
    assert to_sorted_tuples(get_earliest_rows(df, ["key"], "time")) == [
        ("a", 1),
        ("a", 1),
    ]


def test_quantiles_are_exact(spark):
    rng = Random(2)
    groups = {
        "one": [5.0],
        "far_apart": [-1e9, 1e9],
        "one_band": [1000 + rng.random() for _ in range(100)],
        None: [float(rng.randint(-20, 20)) for _ in range(301)],
    }
    pairs = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ]
    df = make_df(spark, "key value", pairs)
    assert dict(to_sorted_tuples(compute_medians(df, ["key"], "value", "median"))) == {
        key: statistics.median(values) for key, values in groups.items()
    }
    assert dict(
        to_sorted_tuples(compute_percentiles(df, ["key"], "value", {"p90": 90}))
    ) == {
        key: sorted(values)[math.ceil(len(values) * 90 / 100) - 1]
        for key, values in groups.items()
    }


def test_connected_components_of_chains_stars_and_cycles(spark):
    nodes = list(range(200))
    Random(3).shuffle(nodes)
    chain = nodes[:60]
    sorted_chain = sorted(nodes[60:100])
    star = nodes[100:190]
    cycle = nodes[190:]
    edges = [*pairwise(chain), *pairwise(sorted_chain), *pairwise([*cycle, cycle[0]])]
    edges += [(max(star), node) for node in star]
    result_df = connected_components(make_df(spark, "node target", edges + edges[:5]))
    components = (chain, sorted_chain, star, cycle)
    assert to_sorted_tuples(result_df) == sorted(
        (n, min(comp)) for comp in components for n in comp if n > min(comp)
    )


def test_long_chain_forms_single_component(spark):
    edges_df = spark.range(5000).select(
        F.col("id").alias("node"), (F.col("id") + 1).alias("target")
    )
    assert to_sorted_tuples(
        connected_components(edges_df).groupBy("component").count()
    ) == [(0, 5000)]


def test_transitive_closure_handles_cycles_and_stops_at_unknown_nodes(spark):
    edges = [*pairwise(range(6)), (5, 4), (6, 99), (99, 0)]
    nodes_df = make_df(spark, "node", [(node,) for node in range(7)])
    reachable = defaultdict(list)
    for node, target in to_sorted_tuples(
        compute_transitive_closure(nodes_df, make_df(spark, "node target", edges))
    ):
        reachable[node].append(target)
    assert (reachable[0], reachable[5], reachable[6]) == (
        [0, 1, 2, 3, 4, 5],
        [4, 5],
        [6],
    )


def test_frequent_itemsets_match_brute_force(spark):
    rng = Random(4)
    transactions = [
        rng.choices("abcdefghijkl", range(12, 0, -1), k=5) for _ in range(80)
    ]
    baskets = Counter(
        tuple(sorted(set(items)))
        for items in [*transactions, *["abcdefghijklmnop"] * 2]
    )
    expected = Counter()
    for basket, frequency in baskets.items():
        for size in range(1, 5):
            expected.update(dict.fromkeys(combinations(basket, size), frequency))
    itemset_dfs = find_frequent_itemsets(
        make_df(spark, "items baskets", baskets.items()), 4, max_size=4
    )
    assert {
        tuple(items): count
        for df in itemset_dfs
        for items, count in to_sorted_tuples(df)
    } == {items: count for items, count in expected.items() if count >= 4}


def test_min_support_count_is_not_inflated_by_floating_point_error():
    assert math.ceil(0.07 * 100) == 8
    assert min_support_count(0.07, 100) == 7


def test_tiled_pairs_returns_each_pair_once(spark):
    df = make_df(spark, "team id", [("big", n) for n in range(30)] + [("alone", 99)])
    pairs_df = tiled_pairs(df, "team", "id", tile_size=4).select(
        "a.id", F.col("b.id").alias("b")
    )
    assert to_sorted_tuples(pairs_df) == list(combinations(range(30), 2))


@pytest.mark.parametrize(("max_bytes", "is_hinted"), [(100, False), (100_000, True)])
def test_broadcast_hint_is_applied_only_to_small_tables(rows, max_bytes, is_hinted):
    plan = (
        broadcast_if_small(rows, max_bytes)._jdf.queryExecution().analyzed().toString()
    )
    assert ("broadcast" in plan) == is_hinted


def test_filter_by_keys_is_null_safe(spark, rows):
    keys_df = make_df(spark, "key", [(None,), (None,), ("a",)])
    assert_same_rows(
        filter_by_keys(rows, keys_df), rows.filter("key IS NULL OR key = 'a'")
    )


def test_session_gap_shorter_than_slot_width_is_rejected(rows):
    with pytest.raises(ValueError, match="session gap"):
        number_sessions(rows, SLOT_WIDTH - 1)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_tiled_join_matches_native_join(spark, monkeypatch, how):
    monkeypatch.setattr("appmarts.operators.pairs.TILE_ROWS", 7)
    join_key = (
        F.when(F.col("id") < 50, 0).when(F.col("id") < 70, F.col("id") % 9).alias("key")
    )
    left = spark.range(80).select(join_key, F.nullifzero(F.col("id") % 4).alias("a"))
    right = spark.range(20, 54).select(join_key, F.greatest("id", F.lit(40)).alias("b"))
    assert to_sorted_tuples(tiled_join(left, right, ["key"], how)) == to_sorted_tuples(
        left.join(right, "key", how)
    )
