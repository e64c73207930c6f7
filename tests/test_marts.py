"""Test the marts' business rules on small inputs with hand-computed expected results."""

from dataclasses import replace
from datetime import date

from appmarts.functions.dates import MINUTE
from appmarts.plans.acquisition.attribution import user_attribution
from appmarts.plans.events.sessions import label_sessions, sessionize
from appmarts.plans.funnel.weekly import funnel_weekly
from appmarts.plans.push.credit import push_credit_models
from appmarts.plans.push.mart import push_attribution_mart, build_unified_mart
from appmarts.plans.rfm.snapshots import rfm_snapshots
from appmarts.plans.sales.mart import sku_sales
from appmarts.settings import BOARD, WELCOME_PACK_ID
from appmarts.sources.inputs import read_input
from tests.support.compare import to_sorted_tuples
from tests.support.rows import (
    at,
    category,
    event,
    form,
    install,
    line,
    order,
    product,
    push,
    user,
)


def test_session_id_changes_after_31_minute_gap_and_at_midnight(spark, inputs):
    times = [
        at(),
        at(minutes=31, microseconds=-1),
        at(minutes=62, microseconds=-1),
        at(hours=12, microseconds=-1),
        at(hours=12),
    ]
    excluded_event = event("search", at(minutes=45), platform="WEB")
    input_dir = inputs(
        app_events=[excluded_event, *(event("search", time) for time in times)]
    )
    sorted_rows = to_sorted_tuples(
        sessionize(spark, input_dir), "event_timestamp", "session_id"
    )
    assert [session_id for _, session_id in sorted_rows] == [
        "2021-12-01-d1-1",
        "2021-12-01-d1-1",
        "2021-12-01-d1-2",
        "2021-12-01-d1-3",
        "2021-12-02-d1-3",
    ]


def test_time_zone_and_session_gap_are_configurable_per_app(spark, inputs):
    input_dir = inputs(
        app_events=[event("search", at()), event("search", at(minutes=10))]
    )
    app = replace(BOARD, zone="America/Los_Angeles", session_gap=10 * MINUTE)
    sessionized_df = label_sessions(read_input(spark, input_dir, "app_events"), app)
    assert to_sorted_tuples(sessionized_df, "session_id") == [
        ("2021-11-30-d1-1",),
        ("2021-11-30-d1-2",),
    ]


def test_action_is_attributed_to_every_strictly_earlier_push_in_session(spark, inputs):
    events = [push(at(), "a"), push(at(), "a"), push(at(minutes=7), "b")]
    events += [event("view_ad", at(minutes=minutes)) for minutes in (0, 7, 8, 39)]
    mart_df = build_unified_mart(
        read_input(spark, inputs(app_events=events), "app_events")
    )
    metrics = to_sorted_tuples(
        mart_df, "utm_campaign", "view_ad_hits", "view_ad_users", "phone_hits"
    )
    assert metrics == [("a", 4, 1, None), ("b", 1, 1, None)]


def test_credit_is_shared_among_tied_pushes(spark, inputs):
    events = [
        push(at(), "a"),
        push(at(), "b"),
        push(at(minutes=7), "b"),
        push(at(minutes=9), "c"),
    ]
    events += [event("phone_show", at(minutes=minutes)) for minutes in (1, 20)]
    assert to_sorted_tuples(push_credit_models(spark, inputs(app_events=events))) == [
        ("a", "phone", 2, 1.0, 0.5, 0.75),
        ("b", "phone", 3, 1.0, 0.5, 1.0),
        ("c", "phone", 1, 0.0, 1.0, 0.25),
    ]


def test_chained_joins_leave_rows_unmatched_on_missing_action_or_null_dimensions(
    spark, inputs
):
    actions = [event("phone_show", at(minutes=1)), event("view_ad", at(minutes=2))]
    mart_df = push_attribution_mart(
        spark, inputs(app_events=[push(), push(campaign=None), *actions])
    )
    assert to_sorted_tuples(
        mart_df, "utm_campaign", "phone_hits", "view_ad_hits", "contact_hits"
    ) == [
        ("spring", 1, None, None),
        ("spring", None, 1, 1),
        (None, 1, None, None),
        (None, None, 1, None),
        (None, None, None, 1),
    ]


def test_form_takes_precedence_only_over_later_restricted_or_missing_install(
    spark, inputs
):
    user_ids = [
        "earlier_day",
        "hidden",
        "just_in_time",
        "same_day",
        "too_early",
        "unsigned",
    ]
    # The phone numbers are synthetic.
    phones = {user_id: f"+99910000000{i}" for i, user_id in enumerate(user_ids)}
    signup_time = at(hours=4)
    input_dir = inputs(
        shop_users=[user(user_id, phone=phone) for user_id, phone in phones.items()],
        promo_forms=[
            form(phones["earlier_day"], at(hours=-7), area=None),
            form(phones["hidden"], signup_time),
            form("0" + phones["just_in_time"][-9:], at(hours=28)),
            form(phones["same_day"], at(hours=-1)),
            form(phones["too_early"], at(hours=-20, microseconds=-1)),
            form(phones["too_early"], signup_time),
            form(phones["unsigned"], signup_time, promoter=None),
        ],
        installs_ios=[install("earlier_day"), install("same_day")],
        installs_android=[install("hidden", source="restricted"), install("same_day")],
    )
    assert to_sorted_tuples(
        user_attribution(spark, input_dir), "user_id", "media_source", "campaign"
    ) == [
        ("earlier_day", "Offline_Promo_Base", "launch"),
        ("hidden", "Offline_Promo_Base", "Park"),
        ("just_in_time", "Offline_Promo_Base", "Park"),
        ("same_day", "ads", "launch"),
        ("same_day", "ads", "launch"),
        ("too_early", "Organic", None),
        ("unsigned", "Organic", "Park"),
    ]


def test_funnel_counts_first_week_devices_and_handles_empty_steps(spark, inputs):
    input_dir = inputs(
        shop_events=[
            event("welcome_offer_show"),
            event("welcome_offer_show", device="d2"),
            event("purchase", params={"order_id": "o1"}),
            event("purchase", device="d2", params={"order_id": "undefined"}),
            event("add_to_card", at(days=2)),
        ],
        shop_orders=[order("o1", lines=[line(WELCOME_PACK_ID)], state="cancelled")],
    )
    (row,) = funnel_weekly(spark, input_dir).collect()
    assert (row.week, row.purchase_all, row.add_to_cart) == (date(2021, 11, 26), 1, 0)
    assert (row.wp_offer_to_purchase, row.part_failed_delivered) == (50, 0)
    assert (row.first_purchase_wp_delivered, row.add_cart_to_purchase) == (None, None)


def test_recency_score_decays_and_monetary_score_uses_unrounded_total(spark, inputs):
    input_dir = inputs(
        shop_users=[user("u1"), user("u2", at(days=22))],
        shop_orders=[order("o1", total=59.5), order("o2", "u2", total=None)],
    )
    snapshots_df = rfm_snapshots(
        spark, input_dir, start=date(2021, 11, 30), end=date(2021, 12, 24)
    )
    actual = to_sorted_tuples(
        snapshots_df, "user_id", "days_diff_last_day", "total", "r", "m", "type"
    )
    assert len(actual) == 24
    assert [row for row in actual if row[1] in (7, 8, 21, 22)] == [
        ("u1", 7, 60, "3", "1", "2 group"),
        ("u1", 8, 60, "2", "1", "2 group"),
        ("u1", 21, 60, "2", "1", "2 group"),
        ("u1", 22, 60, "1", "1", "1 group"),
        ("u2", 22, None, "1", None, "error"),
    ]


def test_duplicate_product_is_repeat_purchase_and_subcategories_fan_out_lines(
    spark, inputs
):
    input_dir = inputs(
        shop_orders=[
            order("o1", lines=[line(quantity=1), line(quantity=0.5)], order_num=1),
            order("o2", time=at(days=9), lines=[], order_num=2),
        ],
        products=[product("p1", "milk", '["dairy","food"]')],
        categories=[category("food"), category("dairy", "food")],
    )
    columns = (
        "number_order",
        "repeat_purchase_flg",
        "quantity",
        "sub_category",
        "category",
    )
    assert to_sorted_tuples(sku_sales(spark, input_dir), *columns) == [
        (1, "New", 1, "Dairy", "Food"),
        (1, "New", 1, None, "Food"),
        (1, "Repeat", None, "Dairy", "Food"),
        (1, "Repeat", None, None, "Food"),
        (2, "New", None, None, None),
    ]
