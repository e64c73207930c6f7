"""Compare approximate and pattern-mining results with exact baselines."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, pairwise, product
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from appmarts.plans.baskets.lookalikes import (
    generate_candidate_pairs,
    similar_buyers_approx,
)
from appmarts.plans.events.devices import (
    active_devices_approx,
    find_heavy_hitter_devices,
)
from appmarts.plans.events.sequences import (
    condense_sequence,
    frequent_session_sequences,
)
from appmarts.plans.events.sessions import session_gap_quantiles_approx
from appmarts.plans.push.audiences import campaign_overlap_approx, push_reach_approx
from tests.support.compare import assert_same_rows, run_reference_sql, to_sorted_tuples
from tests.support.rows import at, event, line, order, push

# Large enough that the sketches return estimates rather than exact counts.
AUDIENCES = {
    "big": range(60_000),
    "half": range(40_000, 80_000),
    "tiny": range(3),
    None: range(9),
}


def is_close(estimate, exact, scale=None):
    return abs(estimate - exact) <= max(2, 0.05 * (exact if scale is None else scale))


def contains(sequence, pattern):
    remaining = iter(sequence)
    return all(name in remaining for name in pattern)


def enumerate_patterns(sequence, max_length):
    alphabet = sorted(set(sequence))
    candidates = (
        p for size in range(1, max_length + 1) for p in product(alphabet, repeat=size)
    )
    return {pattern for pattern in candidates if contains(sequence, pattern)}


@pytest.fixture
def audience_dir(inputs):
    opens = [
        push(at(days=-(device % 2)), campaign, f"d{device}")
        for campaign, devices in AUDIENCES.items()
        for device in devices
    ]
    return inputs(app_events=[*opens, opens[0], push(device=None)])


def test_reach_and_overlap_are_within_five_percent(spark, audience_dir):
    reach = push_reach_approx(spark, audience_dir).collect()
    assert Counter(row.level for row in reach) == dict(
        campaign_month=8, campaign=4, month=2, all=1
    )
    for row in reach:
        opens = [
            device
            for campaign, devices in [*AUDIENCES.items(), ("big", [0])]
            if "campaign" not in row.level or campaign == row.utm_campaign
            for device in devices
            if row.month is None or row.month.month == 12 - device % 2
        ]
        assert row.opens == len(opens)
        assert is_close(row.devices, len(set(opens)))

    overlaps = to_sorted_tuples(campaign_overlap_approx(spark, audience_dir))
    assert [row[:2] for row in overlaps] == list(
        combinations(["big", "half", "tiny"], 2)
    )
    for campaign_a, campaign_b, union_size, intersection_size in overlaps:
        audience_a = set(AUDIENCES[campaign_a])
        audience_b = set(AUDIENCES[campaign_b])
        assert is_close(union_size, len(audience_a | audience_b))
        assert is_close(
            intersection_size,
            len(audience_a & audience_b),
            scale=len(audience_a | audience_b),
        )


def test_rolling_device_counts_are_within_five_percent(spark, sample_dir):
    daily_devices = defaultdict(list)
    for app in ("board", "shop"):
        events = run_reference_sql(sample_dir(0.01), f"flat_{app}_events")
        for day, device in to_sorted_tuples(events, "local_date", "user_pseudo_id"):
            if device is not None:
                daily_devices[app, day].append(device)
    estimates = to_sorted_tuples(active_devices_approx(spark, sample_dir(0.01)))
    assert {row[:2]: row[2] for row in estimates} == {
        key: len(rows) for key, rows in daily_devices.items()
    }
    for app, day, _, *window_estimates in estimates:
        for window_days, estimate in zip((1, 7, 30), window_estimates, strict=True):
            window_devices = [
                daily_devices.get((app, day - timedelta(days=lag)), [])
                for lag in range(window_days)
            ]
            assert is_close(estimate, len(set().union(*window_devices)))


def test_finds_heavy_hitters_when_cardinality_far_exceeds_sketch_size(spark):
    total = 600_000
    device = (
        F.when(F.col("id") % 3 == 0, "crawler")
        .when(F.col("id").between(0, 899), "just_heavy")
        .when(F.col("id").between(900, 1340), "just_light")
        .otherwise(F.col("id").cast("string"))
    )
    events = spark.range(total, numPartitions=5).select(device.alias("user_pseudo_id"))
    assert to_sorted_tuples(find_heavy_hitter_devices(events)) == [
        ("crawler", pytest.approx(200_000, abs=300), total),
        ("just_heavy", pytest.approx(600, abs=300), total),
    ]
    assert find_heavy_hitter_devices(events.filter("user_pseudo_id = ''")).isEmpty()


def test_gap_percentile_rank_error_is_within_half_a_point(spark, sample_dir):
    events = run_reference_sql(sample_dir(0.01), "flat_board_events")
    sorted_events = to_sorted_tuples(
        events, "user_pseudo_id", "event_timestamp", "event_name"
    )
    gaps = defaultdict(list)
    for (device, time, name), (next_device, next_time, _) in pairwise(
        dict.fromkeys(sorted_events)
    ):
        if device is not None and device == next_device:
            gaps[name].append(next_time - time)
    actual = to_sorted_tuples(session_gap_quantiles_approx(spark, sample_dir(0.01)))
    assert len(actual) == 6 * len(gaps)
    for name, percentile, count, gap in actual:
        sorted_gaps = sorted(gaps[name])
        assert count == len(sorted_gaps)
        assert gap in sorted_gaps
        assert 100 * bisect_right(sorted_gaps, gap) / count >= percentile - 0.5
        assert 100 * bisect_left(sorted_gaps, gap) / count <= percentile + 0.5


def test_similar_buyers_have_no_false_positives_and_high_recall(spark, sample_dir):
    actual = to_sorted_tuples(similar_buyers_approx(spark, sample_dir(0.01)))
    expected = set(
        to_sorted_tuples(run_reference_sql(sample_dir(0.01), "all_similar_buyers"))
    )
    assert len(actual) == len(expected.intersection(actual)) >= 0.97 * len(expected)


def test_buyers_with_identical_sets_match_each_other_and_similar_buyers(spark, inputs):
    product_sets = {
        "a": "12345",
        "b": "12345",
        "c": "123456",
        "few": "1234",
        "far": "16789",
    }
    orders = [
        order(buyer, buyer, lines=list(map(line, items)))
        for buyer, items in product_sets.items()
    ]
    assert to_sorted_tuples(
        similar_buyers_approx(spark, inputs(shop_orders=orders))
    ) == [
        ("a", "b", 5, 1.0),
        ("a", "c", 5, 5 / 6),
        ("b", "c", 5, 5 / 6),
    ]


def test_shared_best_sellers_produce_few_candidate_pairs(spark):
    best_sellers = list("abcdef")
    product_sets = {
        f"u{n}": [*best_sellers, *(f"{n}/{i}" for i in range(5))] for n in range(2000)
    }
    product_sets["twin"] = [*product_sets["u0"][:-2], "extra"]
    rows = [
        (owner, len(items), item)
        for owner, items in product_sets.items()
        for item in items
    ]
    items = spark.createDataFrame(rows, "owner string, size long, product_id string")
    candidate_pairs = to_sorted_tuples(
        generate_candidate_pairs(items, threshold=0.6), "owner_a", "owner_b"
    )
    assert ("twin", "u0") in candidate_pairs
    # MinHash alone would make nearly half of all pairs candidates.
    assert len(candidate_pairs) < 0.03 * math.comb(len(product_sets), 2)


def test_false_positive_candidates_are_pruned_before_shuffle(spark):
    product_sets = {
        f"u{n}": [*"abcdef", *(f"{n}/{i}" for i in range(4))] for n in range(90)
    }
    product_sets["at_threshold"] = ["a", "b", *product_sets["u0"][-4:]]
    rows = [
        (owner, len(items), item)
        for owner, items in product_sets.items()
        for item in items
    ]
    items = spark.createDataFrame(rows, "owner string, size long, product_id string")
    candidate_pairs = to_sorted_tuples(
        generate_candidate_pairs(items, threshold=0.6), "owner_a", "owner_b"
    )
    assert ("at_threshold", "u0") in candidate_pairs
    # No bucket is large enough to be split, and over half of all pairs share a bucket.
    assert len(candidate_pairs) < len(product_sets)


def test_splitting_oversized_buckets_preserves_similar_buyers(
    spark, sample_dir, monkeypatch
):
    unsplit = similar_buyers_approx(spark, sample_dir(0.01)).toArrow()
    monkeypatch.setattr("appmarts.plans.baskets.lookalikes.CROWDED_BUCKET", 1)
    assert_same_rows(similar_buyers_approx(spark, sample_dir(0.01)), unsplit)


def test_condense_sequence_preserves_patterns(spark):
    rng = Random(6)
    sequences = [
        rng.choices("abcd", [30, 10, 2, 1], k=size) for size in [*range(24, 90), 5000]
    ]
    df = spark.createDataFrame(pa.table({"names": sequences}))
    condensed_sequences = (
        df.select(condense_sequence(F.col("names"), 4)).toArrow()[0].to_pylist()
    )
    for original, condensed in zip(sequences, condensed_sequences, strict=True):
        assert enumerate_patterns(condensed, 4) == enumerate_patterns(original, 4)
        assert len(condensed) < 70


def test_frequent_sequences_match_brute_force(spark, inputs):
    rng = Random(7)
    sessions = [rng.choices("abc", k=rng.randint(1, 8)) for _ in range(19)]
    # Add a long session whose final event affects the result.
    sessions.append([*rng.choices("ab", k=3000), "z"])
    events = [
        event(name, at(milliseconds=700 * position), f"d{number}")
        for number, names in enumerate(sessions)
        for position, name in enumerate(names)
    ]
    expected = Counter(
        p for names in sessions for p in enumerate_patterns(names, 5) if len(p) >= 2
    )
    actual = frequent_session_sequences(spark, inputs(app_events=events + events[:30]))
    assert to_sorted_tuples(actual) == sorted(
        (">".join(p), len(p), n, n / 20) for p, n in expected.items()
    )
