"""Generators for small input tables with a high proportion of edge cases.

Values are drawn from small pools and timestamps are aligned with the jobs' thresholds, so ties,
boundary values, nulls, duplicates and orphaned foreign keys are frequent. All data, including the
malformed JSON, is synthetic.
"""

import json
from datetime import date, datetime, timedelta
from random import Random

from appmarts.settings import WELCOME_PACK_ID
from tests.support.rows import (
    MICROSECOND,
    category,
    change,
    entry,
    event,
    form,
    install,
    micros,
    order,
    product,
    user,
)

USERS = [f"u{number}" for number in range(24)]
PHONES = [
    None,
    "",
    "123",
    "+000000000",
    *(f"+99910000000{digit}" for digit in range(9)),
]
PRODUCTS = [
    product("p1", "milk", '["dairy"]'),
    product("p2", "milk", '["dairy","cheese","dairy"]'),
    product("p3", "bread", "[]"),
    product("p4", None, '["dairy", "loop_a"]'),
    product("p5", "jam", '["hidden","nowhere","blank_child"]'),
    product("p6", "tea", '["cheese"]', deleted=True),
    product("p7", "rice", '["cheese"]', deleted=None),
    product("p8", "salt", None),
    product("p9", "oil", ""),
    product(WELCOME_PACK_ID, "pack", '["orphan","selfish","under_hidden"]'),
]
CATEGORIES = [
    category("food"),
    category("dairy", "food"),
    category("cheese", "dairy", title='{"en": "12\\" wheels"}'),
    category("hidden", "food", deleted=True),
    category("under_hidden", "hidden"),
    category("unflagged", "food", deleted=None),
    category("blank", title=None),
    category("blank_child", "blank"),
    category("orphan", "nowhere", title='{"en": "Cut'),
    category("selfish", "selfish", title='{"ar": "جبن"}'),
    category("loop_a", "loop_b"),
    category("loop_b", "loop_a"),
]
LOCATIONS = [
    {"_id": "l1", "location_code": "A"},
    {"_id": "l2", "location_code": "A"},
    {"_id": "l3", "location_code": None},
]

BOARD_EVENTS = [
    "deeplink",
    "deeplink",
    "view_ad",
    "phone_show",
    "message_send",
    "search",
]
SHOP_EVENTS = [
    "first_open",
    "screen_view",
    "screen_view",
    "add_to_cart",
    "purchase",
    "purchase",
]
RARE_SHOP_EVENTS = [
    "add_to_card",
    "welcome_offer_show",
    "welcome_offer_claim_click",
    "other",
]
BOARD_PARAMS = {
    "after_push": ["1", "1", "0", "true"],
    "link": ["boardapp://ad", "https://boardapp:"],
    "utm_source": ["s"],
    "utm_medium": ["m"],
    "utm_campaign": ["a", "a", "A", "", "start", "я"],
    "message_source": ["advert", "advert", "chat"],
}
AD_IDS = ["sofa", "sofa", "Sofa", "", None]
EVENT_GAPS = [
    *[timedelta(0), MICROSECOND, timedelta(seconds=20), timedelta(minutes=5)] * 3,
    *[timedelta(minutes=minutes) for minutes in (30, 31, 60, 24 * 60)],
    timedelta(minutes=31) - MICROSECOND,
    timedelta(minutes=60) + MICROSECOND,
]


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    orders = [_random_order(rng, f"o{number}") for number in range(160)]
    changes = _random_changes(rng)
    return {
        "app_events": _with_duplicates(rng, _random_board_events(rng)),
        "shop_events": _with_duplicates(rng, _random_shop_events(rng, changes)),
        "shop_orders": orders,
        "order_changes": _with_duplicates(rng, changes),
        "shop_users": [
            user(user_id, _random_signup_time(rng), rng.choice(PHONES))
            for user_id in USERS
        ],
        "promo_forms": _with_duplicates(rng, [_random_form(rng) for _ in range(40)]),
        "installs_ios": _with_duplicates(
            rng, [_random_install(rng) for _ in range(50)]
        ),
        "installs_android": _with_duplicates(
            rng, [_random_install(rng) for _ in range(50)]
        ),
        "products": PRODUCTS,
        "categories": CATEGORIES,
        "locations": LOCATIONS,
    }


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows)
    return rows


def _pick_usual_or_rare(rng: Random, usual_value, *rare_values):
    return usual_value if rng.random() < 0.9 else rng.choice(rare_values)


def _random_params(rng: Random, pools: dict[str, list]) -> list | None:
    entries = [entry(key, rng.choice(pool)) for key, pool in pools.items()]
    key = rng.choice(list(pools))
    edge_cases = [
        None,
        entry(None, "1"),
        entry(key, number=1),
        {"key": key, "value": None},
    ]
    entries = [
        _pick_usual_or_rare(rng, param, *edge_cases, entry(key, rng.choice(pools[key])))
        for param in entries
    ]
    rng.shuffle(entries)
    return _pick_usual_or_rare(rng, entries, None, [])


def _random_visit_times(
    rng: Random, start: datetime, event_count: int
) -> list[datetime]:
    times = [start]
    while len(times) < event_count:
        times.append(times[-1] + rng.choice(EVENT_GAPS))
    return times


def _random_board_events(rng: Random) -> list[dict]:
    # Visits start shortly before local midnight, near both ends of the shard date range.
    days = [
        date(2021, 1, 31),
        date(2021, 12, 10),
        *(date(2022, 1, day) for day in (4, 6, 7, 9)),
    ]
    rows = []
    for _ in range(45):
        device = rng.choice(["busy", "busy", "d1", "D1", "d2", "", None])
        start = datetime.combine(rng.choice(days), datetime.min.time()) + timedelta(
            hours=17.75
        )
        for time in _random_visit_times(rng, start, rng.randint(1, 25)):
            app_info = {
                "version": _pick_usual_or_rare(rng, "1", "1-debug", None),
                "id": "example.board",
            }
            columns = {
                "event_date": time.date()
                + timedelta(days=rng.choice([0, 0, 0, 1, 3, -1])),
                "event_params": _random_params(rng, BOARD_PARAMS),
                "platform": _pick_usual_or_rare(
                    rng, "IOS", "ANDROID", "ANDROID", "android", None
                ),
                "app_info": _pick_usual_or_rare(
                    rng, app_info, None, {"version": "1", "id": "other"}
                ),
            }
            if columns["event_params"]:
                columns["event_params"].append(
                    entry("ad_id", AD_IDS[len(rows) % len(AD_IDS)])
                )
            name = _pick_usual_or_rare(
                rng, rng.choice(BOARD_EVENTS), "new_advert_success"
            )
            rows.append(event(name, time, device, **columns))
    burst_times = [
        datetime(2022, 1, 5, 23, 55) + timedelta(seconds=20 * step)
        for step in range(40)
    ]
    return rows + [event("phone_show", time, "busy") for time in burst_times]


def _random_shop_events(rng: Random, changes: list[dict]) -> list[dict]:
    pools = {
        "firebase_screen": ["/categories", "/categories", "/categories/", "/cart"],
        "order_id": ["undefined", *(f"o{number}" for number in range(0, 200, 9))],
    }
    rows = []
    for _ in range(60):
        device = rng.choice(["busy", "busy", None, *"abcdefghijkl"])
        # Start shortly before the funnel week boundary (end of Thursday, local time).
        start = datetime(2021, 11, 18, 19, 30) + timedelta(weeks=rng.randrange(4))
        for time in _random_visit_times(rng, start, rng.randint(1, 14)):
            first_touch = _pick_usual_or_rare(
                rng, micros(start), None, micros(start + timedelta(days=9))
            )
            columns = {
                "event_params": _random_params(rng, pools),
                "user_first_touch_timestamp": first_touch,
            }
            name = rng.choice(SHOP_EVENTS * 2 + RARE_SHOP_EVENTS)
            rows.append(event(name, time, device, **columns))
    match_window = timedelta(minutes=30)
    for order_change in changes:
        if order_change["created_at"] and order_change["state"] == "created":
            for offset in rng.choices(
                [timedelta(0), match_window, match_window + MICROSECOND], k=2
            ):
                time = order_change["created_at"] + rng.choice([-1, 1]) * offset
                rows.append(
                    event("purchase", time, None, {"order_id": order_change["_id"]})
                )
    return rows


def _random_line(rng: Random):
    product_ids = [row["_id"] for row in PRODUCTS + PRODUCTS[:4] * 3]
    edge_case_prices = [-2.5, "4,75", "NaN", True]
    fields = {
        "product_id": _pick_usual_or_rare(
            rng, rng.choice(product_ids), "gone", None, 7, ["p1"]
        ),
        "price_per_unit": _pick_usual_or_rare(
            rng, rng.choice([1, 2.5, "4.0"]), *edge_case_prices
        ),
        "quantity": _pick_usual_or_rare(
            rng, rng.choice([1, 2, "2.0"]), 0.5, -1, "two", "2d", None
        ),
        "cost_price": _pick_usual_or_rare(
            rng, rng.choice([0.75, "1.25"]), None, "n/a", {"net": 1}
        ),
        "sale": rng.choice([None, None, "week1", False, "{text}", {"kind": "bundle"}]),
        "source": rng.choice(["search", "banner", ""]),
    }
    line_item = {key: value for key, value in fields.items() if rng.random() < 0.95}
    return (
        line_item if rng.random() < 0.97 else rng.choice([None, 3, "p1", [line_item]])
    )


def _random_order(rng: Random, order_id: str) -> dict:
    # Place orders around local and UTC midnight, on days spaced to hit the recency thresholds.
    day = datetime(2021, 10, 24, 20) + timedelta(
        days=rng.choice([*range(0, 78, 7), 8, 55, 78])
    )
    time = day + rng.choice(
        [timedelta(0), -MICROSECOND, timedelta(hours=4, minutes=10)]
    )
    lines_json = json.dumps([_random_line(rng) for _ in range(rng.randint(1, 7))])
    return order(
        order_id,
        user=rng.choice([None, "stranger", *USERS[:18], *USERS[:1] * 8]),
        time=_pick_usual_or_rare(rng, time, time, None),
        total=rng.choice([None, None, 0.5, 29.5, 30.0, 62.5, 65.0, -12.5]),
        order_num=_pick_usual_or_rare(rng, rng.randrange(400), None),
        state=rng.choice([*["delivered"] * 9, "Delivered", "cancelled", None]),
        line_items=_pick_usual_or_rare(
            rng,
            lines_json,
            None,
            "[]",
            " [ ] ",
            "{}",
            "",
            lines_json[:-9],
            lines_json + "]",
        ),
        location_id=rng.choice(["l1", "l1", "l2", "l3", "gone", None]),
        promo=rng.choice([None, None, "", "TEN"]),
    )


def _random_changes(rng: Random) -> list[dict]:
    rows = []
    for sequence in range(120):
        changed_order = _random_order(
            rng, f"o{rng.choice([3] * 12 + list(range(140, 175)))}"
        )
        changed_order["state"] = rng.choice(
            ["created", "picking", "delivered", "delivered", None]
        )
        time = datetime(2022, 1, 1) + timedelta(
            hours=sequence // 2 + rng.choice([0, 0, -30])
        )
        rows.append(change(sequence**3, changed_order, rng.random() < 0.15, time))
    return rows


def _random_signup_time(rng: Random) -> datetime | None:
    time = datetime(2021, 12, 18, 20) - timedelta(
        days=rng.choice([-1, 0, 1, 30, 60, 60])
    )
    return _pick_usual_or_rare(rng, time, None)


def _random_form(rng: Random) -> dict:
    phone = rng.choice(PHONES)
    signup_time = _random_signup_time(rng)
    offset_hours = rng.choice([-24.01, -24, 0, 0, 24, 24.01])
    return form(
        phone and rng.choice(["", "0"]) + phone[-9:],
        signup_time and signup_time + timedelta(hours=4 + offset_hours),
        promoter=rng.choice(["Pat", "pat", None]),
        area=rng.choice(['Old "Gate", East', None]),
        squad=rng.choice(["Blue", "", None]),
    )


def _random_install(rng: Random) -> dict:
    row = install(
        _pick_usual_or_rare(
            rng, rng.choice(USERS[:20]), None, "", 0, {"pending": True}, ["u1"], "{u1"
        ),
        _random_signup_time(rng),
        source=rng.choice(["ads", "Ads", "restricted", None]),
        channel=rng.choice(["feed", None]),
        campaign=rng.choice(["launch", "again", None]),
        event_time=datetime(2021, 12, rng.choice([1, 10, 18, 18, 19])),
    )
    row["event_value"] = _pick_usual_or_rare(
        rng, row["event_value"], None, "", row["event_value"][:-1]
    )
    return row
