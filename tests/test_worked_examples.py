"""Test report jobs on small synthetic datasets against hand-calculated expected results."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from appmarts.jobs import discover_jobs
from appmarts.settings import WELCOME_PACK_ID
from tests.support.compare import to_sorted_tuples
from tests.support.rows import (
    at,
    category,
    change,
    entry,
    event,
    form,
    install,
    line,
    order,
    product,
    push,
    user,
    write_inputs,
)


def nov(day):
    return date(2021, 11, day)


def dec(day):
    return date(2021, 12, day)


def ad_event(ad_id, event_name, time, device="d1"):
    return event(event_name, time, device, {"ad_id": ad_id})


def screen(screen_name, time, device):
    return event("screen_view", time, device, {"firebase_screen": screen_name})


def purchase(order_id, time, device):
    return event("purchase", time, device, {"order_id": order_id})


# d1 opens a push notification and calls a seller immediately, two hours later, and a week later.
# d2 views an ad, then opens the same push notification and never calls.
CLASSIFIEDS_INPUTS = {
    "app_events": [
        push(at()),
        ad_event("sofa", "view_ad", at(minutes=1)),
        ad_event("sofa", "phone_show", at(minutes=2)),
        ad_event("sofa", "phone_show", at(hours=2)),
        ad_event("sofa", "phone_show", at(days=7)),
        ad_event("sofa", "view_ad", at(), "d2"),
        push(at(minutes=4), device="d2"),
    ]
}

# Device "a" completes the funnel and sends a duplicate purchase event. Device "b" adds to the cart
# before viewing the catalogue, then sends a purchase with no matching order in the next funnel week.
SHOP_EVENT_INPUTS = {
    "shop_events": [
        event("first_open", at(), "a"),
        screen("/categories", at(seconds=10), "a"),
        event("add_to_card", at(seconds=40), "a"),
        screen("/cart", at(seconds=50), "a"),
        purchase("o1", at(seconds=100), "a"),
        purchase("o1", at(seconds=101), "a"),
        event("first_open", at(), "b"),
        event("add_to_cart", at(seconds=5), "b"),
        screen("/categories", at(seconds=20), "b"),
        purchase("lost", at(days=3), "b"),
    ],
    "shop_orders": [order("o1"), order("o2")],
}

# u1 buys milk and bread in three consecutive weeks, and u2 buys only milk, once.
MILK = line("p1", 4, 2, cost_price=3)
BREAD = line("p2", 1, 1, cost_price=0.5, sale=False)
SALES_INPUTS = {
    "shop_orders": [
        *(order(f"o{n}", "u1", at(weeks=n), 9.0, [MILK, BREAD]) for n in range(3)),
        order("o3", "u2", at(), 8.0, [MILK]),
        order("o4", "u2", at(days=1), 8.0, [MILK], state="cancelled"),
    ],
    "shop_users": [user("u1"), user("u2"), user("u3")],
    "installs_ios": [
        install("u1", at(days=-1)),
        install("u1", at(weeks=1), "comeback"),
    ],
    "products": [
        product("p1", "milk", '["dairy","drinks"]'),
        product("p2", "bread", '["food"]'),
    ],
    "categories": [
        category("food"),
        category("dairy", "food"),
        category("drinks", "food"),
    ],
    "locations": [{"_id": "l1", "location_code": "DXB"}],
}

# Form timestamps use the shop's local time (UTC+4). Pat submits u1's phone number exactly 24 hours
# before sign-up, ahead of Sam. Sam submits u2's one second before the attribution window starts.
PROMOTION_INPUTS = {
    "shop_users": [user("u1", phone="+971500000001"), user("u2", phone="500000002")],
    "promo_forms": [
        form("0500000001", at(hours=-20), "Pat"),
        form("500000001", at(), "Sam"),
        form("500000002", at(hours=-20, seconds=-1), "Sam"),
    ],
    "shop_orders": [order("o1"), order("o2", total=5.0)],
}

# u1 and u2 share a phone number; u2 and u3 share a device. u1 orders again after exactly 21 days.
WELCOME_PACK_LINES = [line(WELCOME_PACK_ID)]
ACCOUNT_INPUTS = {
    "shop_users": [
        *(user(user_id, phone="0500000001") for user_id in ("u1", "u2")),
        *(user(user_id, phone="000000000") for user_id in ("u3", "u4")),
    ],
    "shop_orders": [
        order("o1", "u1", lines=WELCOME_PACK_LINES),
        order("o2", "u2", lines=WELCOME_PACK_LINES),
        order("o3", "u3"),
        order("o4", "u1", at(days=21), 7.0),
    ],
    "shop_events": [purchase("o2", at(), "tablet"), purchase("o3", at(), "tablet")],
}

# o1 stays in the "created" state for 60 seconds across two change records, and o2 for 20 seconds.
ORDER_STATE_INPUTS = {
    "order_changes": [
        change(sequence_number, order(order_id, state=state), time=at(seconds=seconds))
        for sequence_number, order_id, state, seconds in [
            (5, "o1", "picking", 60),
            (1, "o1", "created", 0),
            (2, "o1", "created", 10),
            (3, "o2", "created", 30),
            (4, "o2", "picking", 50),
            (4, "o2", "picking", 50),
        ]
    ]
}

# Doubling the price halves the quantity.
PRICE_INPUTS = {
    "shop_orders": [
        order(f"o{n}", lines=[line("p1", 1, 4), line("p1", "2", 2), line("p2")])
        for n in range(5)
    ]
}

EVENT_PARAM_INPUTS = {
    "app_events": [
        event(
            "deeplink", event_params=[entry("link", number=1), entry("link", "second")]
        ),
        event("deeplink", params={"link": ""}),
        *[event("deeplink", event_params=None)] * 2,
    ]
}

MALFORMED_ORDER_INPUTS = {
    "shop_orders": [
        order(
            "o1",
            total=59.999999996,
            lines=[line(sale=10.0), line(None, "4,75", sale={}), 7],
        ),
        order(
            "o2",
            time=at(days=2),
            total=None,
            line_items='[{"product_id":"p"}],null]} junk',
        ),
    ],
    "shop_users": [user()],
}

# Job name -> (input tables, columns to select with an optional "where" filter, expected rows).
EXAMPLES = {
    "hits_after_push": (
        CLASSIFIEDS_INPUTS,
        "session_id action",
        [("2021-12-01-d1-1", "phone"), ("2021-12-01-d1-1", "view_ad")],
    ),
    "push_attribution_unified": (
        CLASSIFIEDS_INPUTS,
        "local_date push_service phone_hits message_hits contact_users view_ad_hits",
        [(dec(1), "AppMetrica", 1, None, 1, 1)],
    ),
    "ad_performance_mart": (
        CLASSIFIEDS_INPUTS,
        "*",
        [("sofa", dec(1), 2, 2, 2, 1, 1, 1), ("sofa", dec(8), 0, 0, 1, 0, 0, 1)],
    ),
    "active_devices_rolling": (
        CLASSIFIEDS_INPUTS,
        "*",
        [(dec(1), 2, 2, 2, 2, 1.0), (dec(8), 1, 1, 2, 0, 0.5)],
    ),
    "heavy_devices_approx": (CLASSIFIEDS_INPUTS, "*", [("d1", 5, 7), ("d2", 2, 7)]),
    "push_campaign_response": (
        CLASSIFIEDS_INPUTS,
        "*",
        [("spring", "AppMetrica", 2, 2, 1, 0.5, 120.0)],
    ),
    "push_markov_attribution": (
        CLASSIFIEDS_INPUTS,
        "*",
        [("spring", 2, 0.5, 0.0, 0.0)],
    ),
    "push_lookback_attribution": (
        CLASSIFIEDS_INPUTS,
        "*",
        [
            (dec(1), "earlier_session", "spring", 1, 1),
            (dec(1), "same_session", "spring", 1, 1),
            (dec(8), "none", None, 1, 1),
        ],
    ),
    "push_session_comparison": (
        CLASSIFIEDS_INPUTS,
        "* where local_date = '2021-12-01'",
        [
            (dec(1), False, 1, 1, 1.0, 0.0, 1.0, 0.0),
            (dec(1), True, 2, 2, 2.5, 180.0, 0.5, 0.0),
        ],
    ),
    "session_summary": (
        CLASSIFIEDS_INPUTS,
        "session_id events entry_event pushes ad_views contacts",
        [
            ("2021-12-01-d1-1", 3, "deeplink", 1, 1, 1),
            ("2021-12-01-d1-2", 1, "phone_show", 0, 0, 1),
            ("2021-12-01-d2-1", 2, "view_ad", 1, 1, 0),
            ("2021-12-08-d1-3", 1, "phone_show", 0, 0, 1),
        ],
    ),
    "event_params_extract": (
        EVENT_PARAM_INPUTS,
        "link",
        [("",), (None,), (None,), (None,)],
    ),
    "event_param_catalog": (
        EVENT_PARAM_INPUTS,
        "*",
        [("board", "deeplink", "link", 2, 1, 0.5, 2, 1, 2)],
    ),
    "funnel_ordered_steps": (
        SHOP_EVENT_INPUTS,
        "step devices conversion median_seconds where week = '2021-11-26'",
        [(1, 2, None, None), (2, 2, 1.0, 15.0), (3, 1, 0.5, 30.0), (4, 1, 1.0, 60.0)],
    ),
    "screen_transitions": (
        SHOP_EVENT_INPUTS,
        "from_screen to_screen share",
        [
            ("/cart", None, 1.0),
            ("/categories", "/cart", 0.5),
            ("/categories", None, 0.5),
        ],
    ),
    "retention_cohorts_weekly": (
        SHOP_EVENT_INPUTS,
        "*",
        [(nov(26), 0, 2, 2, 1, 1.0), (nov(26), 1, 2, 1, 1, 0.5)],
    ),
    "purchase_order_reconciliation": (
        SHOP_EVENT_INPUTS,
        "order_id status reports",
        [("lost", "unknown_order", 1), ("o1", "doubled", 2), ("o2", "untracked", 0)],
    ),
    "order_sequence": (
        SALES_INPUTS,
        "order_id number_order previous_order_id days_since_previous",
        [
            ("o0", 1, None, None),
            ("o1", 2, "o0", 7),
            ("o2", 3, "o1", 7),
            ("o3", 1, None, None),
        ],
    ),
    "order_last_install": (
        SALES_INPUTS,
        "order_id media_source",
        [("o0", "ads"), ("o1", "comeback"), ("o2", "comeback"), ("o3", None)],
    ),
    "basket_pair_affinity": (SALES_INPUTS, "*", [("p1", "p2", 3, 0.75, 1.0, 1.0)]),
    "product_category_lookup": (
        SALES_INPUTS,
        "sku sub_category category",
        [
            ("bread", None, "Food"),
            ("milk", "Dairy", "Food"),
            ("milk", "Drinks", "Food"),
        ],
    ),
    "category_sales_rollup": (
        SALES_INPUTS,
        "level sub_category revenue orders buyers where week = '2021-11-28' OR level = 'all'",
        [
            ("all", None, 35.0, 4, 2),
            ("category", None, 17.0, 2, 2),
            ("sub_category", "Dairy", 8.0, 2, 2),
            ("sub_category", "Drinks", 8.0, 2, 2),
            ("sub_category", None, 1.0, 1, 1),
            ("week", None, 17.0, 2, 2),
        ],
    ),
    "category_tree_sales": (
        SALES_INPUTS,
        "*",
        [("dairy", 1, 1, 4, 32.0), ("drinks", 1, 1, 4, 32.0), ("food", 0, 2, 7, 35.0)],
    ),
    "promo_margin_cube": (
        SALES_INPUTS,
        "sale_flg lines orders revenue margin where rolled_up IN (5, 7)",
        [(0, 4, 4, 32.0, 8.0), (1, 3, 3, 3.0, 1.5), (None, 7, 4, 35.0, 9.5)],
    ),
    "sku_abc_classes": (
        SALES_INPUTS,
        "place sku cumulative_share abc_class",
        [(1, "milk", 32 / 35, "A"), (2, "bread", 1.0, "B")],
    ),
    "sku_cohort_repeat": (
        SALES_INPUTS,
        "week_no buyers repeat_rate where sku = 'milk'",
        [(0, 2, 1.0), (1, 1, 0.5), (2, 1, 0.5)],
    ),
    "sku_repurchase_intervals": (
        SALES_INPUTS,
        "*",
        [("bread", 1, 1, 2, 7.0, 7.0), ("milk", 2, 1, 2, 7.0, 7.0)],
    ),
    "sku_week_over_week": (
        SALES_INPUTS,
        "date units previous_units revenue_ratio where sku = 'milk'",
        [(dec(1), 4.0, 0.0, None), (dec(8), 2.0, 4.0, 0.5), (dec(15), 2.0, 2.0, 1.0)],
    ),
    "top_skus_by_location": (
        SALES_INPUTS,
        "* where week = '2021-11-28'",
        [(nov(28), "DXB", 1, "milk", 16.0, 2), (nov(28), "DXB", 2, "bread", 1.0, 1)],
    ),
    "source_cohort_revenue": (
        SALES_INPUTS,
        "media_source week_no cohort_users cumulative_per_user",
        [
            ("Organic", 0, 2, 4.0),
            ("ads", 0, 1, 9.0),
            ("ads", 1, 1, 18.0),
            ("ads", 2, 1, 27.0),
        ],
    ),
    "rfm_mix_by_source": (
        SALES_INPUTS,
        "media_source type share where execution_date = '2021-12-18'",
        [
            ("Organic", "2 group", 0.5),
            ("Organic", "no orders", 0.5),
            ("ads", "4 group", 1.0),
        ],
    ),
    "rfm_quantile_scores": (
        SALES_INPUTS,
        "*",
        [("u1", 3, 3, 27.0, 3, 3, 3), ("u2", 17, 1, 8.0, 1, 1, 1)],
    ),
    "rfm_segment_spells": (
        SALES_INPUTS,
        "*",
        [
            ("u1", dec(1), dec(7), "2 group", None, 7, False),
            ("u1", dec(8), dec(18), "4 group", "2 group", 11, True),
            ("u2", dec(1), dec(18), "2 group", None, 18, True),
        ],
    ),
    "rfm_segment_transitions": (
        SALES_INPUTS,
        "* where from_type != to_type",
        [(dec(1), "new", "2 group", 2, 1.0), (dec(8), "2 group", "4 group", 1, 0.5)],
    ),
    "rfm_snapshot_sink": (
        SALES_INPUTS,
        "written_by cnt_orders total where execution_date > '2021-12-16' AND type = '4 group'",
        [(2, 3, 27), (3, 3, 27)],
    ),
    "rfm_history_nightly": (
        SALES_INPUTS,
        "days_diff_last_day r added_on where user_id = 'u2' AND days_diff_last_day IN (17, 18, 39)",
        [(17, "2", None), (18, "2", date(2022, 1, 9)), (39, "1", date(2022, 1, 10))],
    ),
    "promo_user_match": (
        PROMOTION_INPUTS,
        "user_id promoter",
        [("u1", "Pat"), ("u2", None)],
    ),
    "promoter_scorecard": (
        PROMOTION_INPUTS,
        "*",
        [("Pat", 1, 1, 1, 1, 1, 15.0), ("Sam", 2, 2, 1, 0, 0, 0.0)],
    ),
    "identity_clusters": (
        ACCOUNT_INPUTS,
        "*",
        [
            ("u1", "u1", 3, 2),
            ("u2", "u1", 3, 2),
            ("u3", "u1", 3, 2),
            ("u4", "u4", 1, 0),
        ],
    ),
    "welcome_pack_repeat": (
        ACCOUNT_INPUTS,
        "*",
        [(nov(26), False, 1, 0, 0.0, 0.0), (nov(26), True, 2, 1, 0.5, 7.0)],
    ),
    "order_state_durations": (
        ORDER_STATE_INPUTS,
        "*",
        [("l1", "created", "picking", 2, 40.0, 20.0, 60.0)],
    ),
    "price_elasticity": (PRICE_INPUTS, "*", [("p1", 10, 2, -1.0, math.log(4))]),
    "frequent_baskets": (PRICE_INPUTS, "*", [("p1,p2", 2, 5, 1.0)]),
    "order_lines_exploded": (
        MALFORMED_ORDER_INPUTS,
        "line_no product_id price_per_unit quantity sale",
        [
            (1, "p1", 2.5, 2.0, "10.0"),
            (2, None, None, 2.0, None),
            (3, None, None, None, None),
            (None, None, None, None, None),
        ],
    ),
    "asof_order_stats": (
        MALFORMED_ORDER_INPUTS,
        "*",
        [
            ("u1", dec(1), dec(2), 1, 59.999999996),
            ("u1", dec(3), None, 2, 59.999999996),
        ],
    ),
    "rfm_scores": (MALFORMED_ORDER_INPUTS, "r f m", [("2", "2", "1")]),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield result futures for the selected examples, run concurrently as small jobs mostly wait."""
    jobs = discover_jobs()
    input_dir = tmp_path_factory.mktemp("examples")

    def run_example(name):
        tables, query_spec, _ = EXAMPLES[name]
        columns, _, condition = query_spec.partition(" where ")
        result_df = jobs[name](spark, write_inputs(input_dir / name, **tables))
        return to_sorted_tuples(
            result_df.filter(condition or "true").select(*columns.split())
        )

    selected_tests = [
        item for item in request.session.items if "results" in item.fixturenames
    ]
    job_names = [item.callspec.params["name"] for item in selected_tests]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {name: pool.submit(run_example, name) for name in job_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(results, name):
    def approx_if_float(value):
        return pytest.approx(value, abs=1e-12) if type(value) is float else value

    *_, expected = EXAMPLES[name]
    assert results[name].result() == [
        tuple(map(approx_if_float, row)) for row in expected
    ]
