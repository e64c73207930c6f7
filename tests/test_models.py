"""Test that models beat their baselines on a holdout period and do not leak post-cutoff data."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from appmarts.functions.dates import local_date
from appmarts.jobs import discover_jobs
from appmarts.models.buyers import predict_churn, predict_spend
from appmarts.models.demand import FORECAST_WEEK, forecast_demand
from appmarts.models.first_week import FIRST_START, predict_first_week
from appmarts.models.fitting import (
    BINOMIAL,
    NORMAL,
    POISSON,
    Term,
    area_under_roc,
    fit_glm,
)
from appmarts.models.promoter_fraud import compare_with_audits, promoter_fraud_scores
from appmarts.models.push_holdout import push_holdout_lift
from appmarts.models.push_markov import compute_removal_effects
from appmarts.models.push_response import FIRST_SCORED_DAY, predict_response
from appmarts.models.push_uplift import push_uplift_model
from appmarts.models.recommendations import product_recommendations, recommend
from appmarts.models.segments import rfm_clusters
from appmarts.operators import markov
from appmarts.plans.events.traffic import read_board_events
from appmarts.settings import LAST_SNAPSHOT, SHOP_ZONE
from appmarts.sources.inputs import read_input
from appmarts.sources.tables import open_table
from tests.support.compare import assert_same_rows, run_reference_sql, to_sorted_tuples
from tests.support.rows import at, event, form, line, micros, order, push, send, user

# Model name -> (label column, prediction column, reference SQL for all non-prediction columns).
PREDICTIONS = {
    "churn_scores": ("churned", "churn_probability", "churn_outcomes"),
    "customer_value_forecast": ("actual_spend", "predicted_spend", "spend_outcomes"),
    "product_demand_forecast": ("actual_units", "forecast_units", "demand_outcomes"),
    "first_week_purchase_scores": (
        "purchased",
        "purchase_probability",
        "first_week_outcomes",
    ),
    "push_response_scores": (
        "contacted",
        "contact_probability",
        "push_response_outcomes",
    ),
}


def read_model_report(spark, output_dir, model):
    report = defaultdict(dict)
    table = open_table(spark, output_dir, f"{model}_report")
    for metric, predictor, value in to_sorted_tuples(table.read()):
        report[metric][predictor] = value
    return report


@pytest.mark.parametrize("model", PREDICTIONS)
def test_predictions_beat_their_baselines(spark, sample_dir, output_dir, model):
    label_col, prediction_col, query_name = PREDICTIONS[model]
    scored_df = discover_jobs()[model](spark, sample_dir(0.1), output_dir)
    assert_same_rows(
        scored_df.drop(prediction_col), run_reference_sql(sample_dir(0.1), query_name)
    )

    actual, predicted = np.array(
        to_sorted_tuples(scored_df, label_col, prediction_col), dtype=float
    ).T
    assert np.isfinite(predicted).all()
    assert predicted.min() >= 0
    report = read_model_report(spark, output_dir, model)
    errors = report["mean_squared_error"]
    assert errors["model"] == pytest.approx(np.mean((actual - predicted) ** 2))
    assert errors["best_constant"] == pytest.approx(actual.var())
    assert errors.pop("model") < min(errors.values())
    if auc_scores := report["area_under_roc"]:
        assert auc_scores["model"] > auc_scores["days_idle"]


@pytest.mark.parametrize(
    ("predict", "cutoff", "last_known", "outcome"),
    [
        (predict_churn, LAST_SNAPSHOT, LAST_SNAPSHOT, "churned"),
        (predict_spend, LAST_SNAPSHOT, LAST_SNAPSHOT, "actual_spend"),
        (
            forecast_demand,
            FORECAST_WEEK,
            FORECAST_WEEK - timedelta(days=1),
            "actual_units",
        ),
    ],
)
def test_future_orders_do_not_leak_into_predictions(
    spark, sample_dir, predict, cutoff, last_known, outcome
):
    orders_df = read_input(spark, sample_dir(0.01), "shop_orders")
    history_df = orders_df.filter(local_date("created_at", SHOP_ZONE) <= last_known)
    assert_same_rows(
        predict(orders_df, cutoff).drop(outcome),
        predict(history_df, cutoff).drop(outcome),
    )


@pytest.mark.parametrize(
    ("family", "at_zero", "draw"),
    [
        (NORMAL, 0, lambda rng, score: rng.normal(score)),
        (POISSON, 1, lambda rng, score: rng.poisson(np.exp(score))),
        (BINOMIAL, 0.5, lambda rng, score: rng.binomial(1, 1 / (1 + np.exp(-score)))),
    ],
)
def test_glm_defaults_to_prior_and_converges_to_true_mean(spark, family, at_zero, draw):
    rng = np.random.default_rng(1)
    x = rng.normal(size=20_000)
    train_df = spark.createDataFrame(pa.table({"x": x, "y": draw(rng, 1 + 2 * x)}))
    terms = [Term(F.lit(1)), Term(F.col("x"))]
    prediction_cols = [
        fit_glm(df, terms, F.col("y"), family) for df in (train_df.limit(0), train_df)
    ]
    test_df = spark.sql("SELECT -1 AS x")
    prior, fitted, true_mean = test_df.select(
        *prediction_cols, family.mean(1 + 2 * F.col("x"))
    ).first()
    assert (prior, fitted) == (at_zero, pytest.approx(true_mean, abs=0.03))


def test_churn_scores_are_predictive_with_few_training_examples(spark, inputs):
    rng, orders, cutoff = Random(3), [], at(days=17)
    for i in range(1530):
        days_idle = rng.randrange(21) if i >= 30 else rng.randrange(21, 50)
        orders.append(order(f"first{i}", f"u{i}", cutoff - timedelta(days=days_idle)))
        if rng.random() > days_idle / 20:
            orders.append(order(f"next{i}", f"u{i}", cutoff + timedelta(days=5)))
    orders = read_input(spark, inputs(shop_orders=orders), "shop_orders")
    scored_df = predict_churn(orders, LAST_SNAPSHOT)
    actual, predicted = np.array(
        to_sorted_tuples(scored_df, "churned", "churn_probability"), dtype=float
    ).T
    assert np.mean((actual - predicted) ** 2) < 0.9 * actual.var()
    auc_scores = [
        area_under_roc(scored_df, "churned", name)
        for name in ("churn_probability", "days_idle")
    ]
    assert auc_scores[0] >= auc_scores[1] - 0.02


def test_future_orders_do_not_leak_into_recommendations(spark, sample_dir):
    orders_df = read_input(spark, sample_dir(0.01), "shop_orders")
    history_df = orders_df.filter(local_date("created_at", SHOP_ZONE) <= LAST_SNAPSHOT)
    assert_same_rows(
        recommend(orders_df, LAST_SNAPSHOT)[0], recommend(history_df, LAST_SNAPSHOT)[0]
    )


def test_device_is_scored_on_first_hour_events_only(spark, sample_dir):
    events_df = read_input(spark, sample_dir(0.01), "shop_events")
    first_opens = events_df.filter("event_name = 'first_open'").groupBy(
        "user_pseudo_id"
    )
    hour_ends_df = first_opens.agg(
        (F.min("event_timestamp") + 3_600_000_000).alias("hour_end")
    )
    training_cutoff = F.lit(micros(datetime(2021, 12, 2, 20)) - 1)
    history_df = events_df.join(hour_ends_df, "user_pseudo_id").filter(
        F.col("event_timestamp") <= F.greatest("hour_end", training_cutoff)
    )
    scored_dfs = [
        predict_first_week(df, FIRST_START, date(2022, 1, 2))
        for df in (events_df, history_df)
    ]
    assert_same_rows(*[scored_df.drop("purchased") for scored_df in scored_dfs])


def test_future_events_do_not_leak_into_push_scores(spark, sample_dir):
    events_df = read_board_events(spark, sample_dir(0.01))
    cutoff = micros(datetime(2021, 12, 24, 9))
    full_scores_df = predict_response(events_df, FIRST_SCORED_DAY).filter(
        F.col("push_timestamp") <= cutoff
    )
    as_of_scores_df = predict_response(
        events_df.filter(F.col("event_timestamp") <= cutoff), FIRST_SCORED_DAY
    )
    assert_same_rows(
        full_scores_df.drop("contacted"), as_of_scores_df.drop("contacted")
    )


def test_recommendations_beat_popularity_baseline(spark, sample_dir, output_dir):
    train_items = defaultdict(set)
    holdout_items = defaultdict(set)
    for row in to_sorted_tuples(
        run_reference_sql(sample_dir(0.1), "sold_lines"),
        "date",
        "user_id",
        "product_id",
    ):
        if None not in row:
            (train_items if row[0] <= LAST_SNAPSHOT else holdout_items)[row[1]].add(
                row[2]
            )
    buyer_counts = Counter(item for items in train_items.values() for item in items)
    ranking = sorted(buyer_counts, key=lambda item: (-buyer_counts[item], item))

    recommendations = defaultdict(list)
    for buyer, *recommendation in to_sorted_tuples(
        product_recommendations(spark, sample_dir(0.1), output_dir)
    ):
        recommendations[buyer].append(recommendation)
    hits = Counter()
    for buyer, purchased in train_items.items():
        ranks, items, scores = zip(*recommendations.pop(buyer), strict=True)
        assert ranks == tuple(range(1, 11))
        assert list(scores) == sorted(scores, reverse=True)
        assert len(set(items) - purchased) == 10
        hits["model"] += len(holdout_items[buyer].intersection(items))
        popular_items = [item for item in ranking if item not in purchased][:10]
        hits["most_popular"] += len(holdout_items[buyer].intersection(popular_items))
    assert not recommendations
    assert (
        read_model_report(spark, output_dir, "product_recommendations")["hits"] == hits
    )
    assert hits["model"] > 1.25 * hits["most_popular"]


def test_recommends_only_unpurchased_products_seen_by_cutoff(spark, inputs):
    orders = [
        order("o1", "all", lines=list(map(line, "abcdefghijklm"))),
        order("o2", "most", lines=list(map(line, "abcdefghijk"))),
        order("o3", "most", at(days=30), lines=[line("z")]),
    ]
    orders = read_input(spark, inputs(shop_orders=orders), "shop_orders")
    recommendations_df, _ = recommend(orders, LAST_SNAPSHOT)
    assert to_sorted_tuples(recommendations_df.drop("score")) == [
        ("most", 1, "l"),
        ("most", 2, "m"),
    ]


def test_clusters_are_compact_and_converged(spark, sample_dir):
    rows = to_sorted_tuples(rfm_clusters(spark, sample_dir(0.01)).drop("user_id"))
    log_features = np.log1p(np.clip([row[:3] for row in rows], 0, None))
    labels = [r[3] for r in rows]
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    assert set(labels) == set(range(7))
    centroids = np.array(
        [points[np.equal(labels, label)].mean(axis=0) for label in range(7)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.98
    assert ((points - centroids[labels]) ** 2).sum() <= 0.25 * (points**2).sum()


def test_small_input_yields_one_cluster_per_distinct_feature_vector(spark, inputs):
    totals = {"a": 5.0, "b": 5.0, "c": -3.0, "d": None}
    orders = [order(user_id, user_id, total=total) for user_id, total in totals.items()]
    clusters_df = rfm_clusters(spark, inputs(shop_orders=orders))
    assert to_sorted_tuples(clusters_df, "user_id", "cluster") == [
        ("a", 1),
        ("b", 1),
        ("c", 0),
        ("d", 0),
    ]


@pytest.mark.parametrize("block_states", [64, 3])
def test_removal_effects_match_simulated_removals(
    spark, sample_dir, monkeypatch, block_states
):
    monkeypatch.setattr(markov, "BLOCK_STATES", block_states)
    columns = (
        "user_pseudo_id",
        "event_timestamp",
        "is_push",
        "utm_campaign",
        "is_contact",
    )
    journeys = defaultdict(list)
    converted_devices = set()
    for device, _, is_push, campaign, is_contact in dict.fromkeys(
        to_sorted_tuples(
            run_reference_sql(sample_dir(0.001), "session_events"), *columns
        )
    ):
        if is_contact:
            converted_devices.add(device)
        elif is_push and campaign is not None and device not in converted_devices:
            journeys[device].append(campaign)
    transitions = defaultdict(list)
    for device, campaigns in journeys.items():
        for state, next_state in pairwise(
            [None, *campaigns, device in converted_devices]
        ):
            transitions[state].append(next_state)

    def estimate_conversion_probability(*removed_states):
        probabilities = defaultdict(float, {True: 1.0})
        for _ in range(500):
            for state in transitions.keys() - removed_states:
                probabilities[state] = np.mean(
                    [probabilities[next_state] for next_state in transitions[state]]
                )
        return pytest.approx(probabilities[None], abs=1e-9)

    events_df = read_board_events(spark, sample_dir(0.001))
    effects_df = compute_removal_effects(events_df)
    journey_counts = Counter(
        name for campaigns in journeys.values() for name in set(campaigns)
    )
    assert len(journey_counts) > 1
    assert to_sorted_tuples(effects_df.drop("retained_share")) == [
        (
            name,
            count,
            estimate_conversion_probability(),
            estimate_conversion_probability(name),
        )
        for name, count in sorted(journey_counts.items())
    ]


def test_expected_visits_match_matrix_inverse_on_large_chain_with_near_absorbing_cycle(
    spark,
):
    rng, size = np.random.default_rng(2), 3000
    transition_counts = Counter((n, n + 1) for n in range(size))
    transition_counts.update(
        map(tuple, rng.integers(size // 2, size, (3 * size, 2)).tolist())
    )
    transition_counts.update({(n, size + n % 2): 2 for n in range(size // 2, size)})
    transition_counts.update({(10, 11): 100_000, (11, 10): 100_000})
    matrix = np.zeros((size + 2, size + 2))
    origins, targets = np.array(list(transition_counts)).T
    matrix[origins, targets] = list(transition_counts.values())
    matrix[:size] /= matrix[:size].sum(axis=1, keepdims=True)
    visits = np.linalg.inv(np.eye(size + 2) - matrix)

    transitions = {"origin": origins.astype(str), "target": targets.astype(str)}
    transitions = spark.createDataFrame(
        pa.table(transitions | {"value": matrix[origins, targets]})
    )
    result_df = markov.compute_expected_visits(transitions, "0", str(size))
    result_df = result_df.withColumn("state", F.col("state").cast("int"))
    expected = np.stack(
        [np.arange(size + 2), visits[0], visits.diagonal(), visits[:, size]]
    ).T
    assert np.array(to_sorted_tuples(result_df)) == pytest.approx(
        expected[:size], rel=1e-8, abs=1e-10
    )


def test_holdout_lift_compares_treatment_and_control_groups(spark, inputs):
    sends = [send(n, f"d{n}", held_out=n >= 4) for n in range(6)]
    sends += [
        sends[0],
        send(7, None),
        send(8, "d0", held_out=None),
        send(9, "d5", "unmeasured"),
    ]
    times = [
        at(hours=1),
        at(hours=24),
        at(hours=24, microseconds=1),
        at(minutes=1),
        at(),
    ]
    contacts = [event("phone_show", time, f"d{n}") for n, time in enumerate(times)]
    lift_df = push_holdout_lift(spark, inputs(push_sends=sends, app_events=contacts))
    assert to_sorted_tuples(lift_df.drop("standard_error")) == [
        ("spring", 4, 3, 2, 0, 0.75, 3.0),
        ("unmeasured", 1, 0, 0, 0, None, None),
    ]


def test_promoter_day_is_labeled_fraud_if_any_conclusive_audit_flags_it(spark):
    day = date(2021, 12, 1)
    scores = [
        ("Pat", day, 0.5),
        ("Kim", day, 0.0),
        ("Sam", day, 9.0),
        ("Lee", day, 14.0),
    ]
    verdicts = [
        ("Pat", "clean"),
        ("Kim", "unclear"),
        ("Sam", "clean"),
        ("Sam ", "invented"),
    ]
    result_df = compare_with_audits(
        spark.createDataFrame(
            scores, "promoter string, work_date date, fraud_score double"
        ),
        spark.createDataFrame(
            [(*v, day) for v in verdicts], ["promoter", "verdict", "work_date"]
        ),
    )
    assert to_sorted_tuples(result_df) == [(0.0, 2, 1, 0, 0.0), (7.0, 2, 1, 1, 1.0)]


def test_uplift_adjusts_for_confounding_by_user_engagement(spark, inputs):
    rng, events = Random(8), []
    true_effects = {"works": 0.25, "idle": 0.0, None: 0.0}
    for i in range(300):
        is_engaged, device = i % 2 == 0, f"d{i}"
        platform = "IOS" if is_engaged else "ANDROID"
        for day in range(20):
            opens_push = rng.random() < (0.6 if is_engaged else 0.1)
            campaign = rng.choice(["works", "idle"]) if opens_push else None
            session_events = [
                (
                    push(at(days=day), campaign)
                    if opens_push
                    else event("app_open", at(days=day))
                )
            ]
            if rng.random() < (0.6 if is_engaged else 0.1) + true_effects[campaign]:
                session_events.append(event("phone_show", at(days=day, minutes=1)))
            events += [
                row | {"user_pseudo_id": device, "platform": platform}
                for row in session_events
            ]

    estimates = push_uplift_model(spark, inputs(app_events=events)).collect()
    assert {row.utm_campaign for row in estimates} == {"works", "idle"}
    for row in estimates:
        assert row.caused_per_session == pytest.approx(
            true_effects[row.utm_campaign], abs=0.06
        )
        assert (row.caused_low > 0) == (row.utm_campaign == "works")


def test_promoter_day_with_fabricated_forms_is_flagged_as_suspicious(spark, inputs):
    # All promoters and phone numbers are synthetic.
    rng, forms, users = Random(9), [], []
    for i in range(400):
        phone = str(rng.randrange(10**8, 10**9))
        time = at(minutes=25 * i)
        forms.append(form(phone, time, promoter=rng.choice(["Pat", "Sam", None])))
        if rng.random() < 0.6:
            users.append(user(f"u{i}", time, phone))
    forms += [
        form(str(500_000_000 + n), at(days=9, seconds=20 * n), "Sam") for n in range(12)
    ]
    forms += [forms[0], form(None), form("no phone"), form("100000001", time=None)]
    orders = [order(row["_id"], row["_id"]) for row in users[::2]]

    input_dir = inputs(promo_forms=forms, shop_users=users, shop_orders=orders)
    suspicious_df = promoter_fraud_scores(spark, input_dir).filter("is_suspicious")
    columns = ("promoter", "work_date", "forms", "rushed", "serial_number", "no_signup")
    assert to_sorted_tuples(suspicious_df, *columns) == [
        ("Sam", date(2021, 12, 10), 12, 11, 11, 12)
    ]
