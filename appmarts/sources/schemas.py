"""Declared schemas of the input tables."""

# The replication tool's soft-delete flag.
DELETED_COLUMN = "__hevo__marked_deleted"

# Schema of one line in a daily export. The event date comes from the directory name.
EVENT_LINE_SCHEMA = """
    user_pseudo_id string,
    event_timestamp bigint,
    user_first_touch_timestamp bigint,
    platform string,
    event_name string,
    event_params array<struct<key: string, value: struct<string_value: string, int_value: bigint>>>,
    app_info struct<version: string, id: string>
"""
EVENTS_SCHEMA = f"event_date date, {EVENT_LINE_SCHEMA}"

ORDERS_SCHEMA = """
    _id string,
    user_id string,
    order_num bigint,
    created_at timestamp_ntz,
    state string,
    total double,
    line_items string,
    location_id string,
    promo string
"""
ORDER_CHANGES_SCHEMA = f"change_seq bigint, changed_at timestamp_ntz, {ORDERS_SCHEMA}, {DELETED_COLUMN} boolean"

# Field types of each element of the ``line_items`` JSON array.
LINE_ITEM_TYPES = {
    "product_id": "string",
    "price_per_unit": "double",
    "quantity": "double",
    "cost_price": "double",
    "sale": "string",
    "source": "string",
}

USERS_SCHEMA = """
    _id string,
    created_at timestamp_ntz,
    email string,
    first_name string,
    last_name string,
    phone string
"""

PROMO_FORMS_SCHEMA = """
    contact string,
    promoter string,
    your_area string,
    your_squad string,
    submitted_at timestamp_ntz
"""

INSTALL_REPORT_SCHEMA = """
    event_time timestamp_ntz,
    event_name string,
    event_value string,
    install_time timestamp_ntz,
    media_source string,
    channel string,
    campaign string
"""

PUSH_SENDS_SCHEMA = """
    send_id bigint,
    user_pseudo_id string,
    utm_campaign string,
    sent_at timestamp_ntz,
    held_out boolean
"""

INPUT_SCHEMAS = {
    "app_events": EVENTS_SCHEMA,
    "push_sends": PUSH_SENDS_SCHEMA,
    "shop_events": EVENTS_SCHEMA,
    "shop_orders": ORDERS_SCHEMA,
    "order_changes": ORDER_CHANGES_SCHEMA,
    "shop_users": USERS_SCHEMA,
    "promo_forms": PROMO_FORMS_SCHEMA,
    "promoter_audits": "audit_id bigint, promoter string, work_date date, verdict string",
    "installs_ios": INSTALL_REPORT_SCHEMA,
    "installs_android": INSTALL_REPORT_SCHEMA,
    "products": f"_id string, sku string, subcategories string, {DELETED_COLUMN} boolean",
    "categories": f"_id string, parent_id string, title string, {DELETED_COLUMN} boolean",
    "locations": "_id string, location_code string",
}


class SchemaMismatch(ValueError):
    """Raised when a table or file does not match the expected schema."""
