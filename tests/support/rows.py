"""Input row builders with sensible defaults. All names, phone numbers and IDs are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from appmarts.sources.schemas import DELETED_COLUMN, INPUT_SCHEMAS

# A Wednesday: 12:00 in the board app's time zone and 10:00 in the shop app's.
NOON = datetime(2021, 12, 1, 6)

MICROSECOND = timedelta(microseconds=1)


def at(**offset) -> datetime:
    """Return the UTC time at the given offset from ``NOON``."""
    return NOON + timedelta(**offset)


def micros(time: datetime) -> int:
    return (time.replace(tzinfo=UTC) - datetime.fromtimestamp(0, UTC)) // MICROSECOND


def entry(key, text=None, number=None) -> dict:
    return {"key": key, "value": {"string_value": text, "int_value": number}}


def event(name, time=NOON, device="d1", params=None, **columns) -> dict:
    return {
        "event_date": time.date(),
        "user_pseudo_id": device,
        "event_timestamp": micros(time),
        "user_first_touch_timestamp": micros(NOON),
        "platform": "IOS",
        "event_name": name,
        "event_params": [entry(key, text) for key, text in (params or {}).items()],
        "app_info": {"version": "1.0", "id": "example.board"},
    } | columns


def push(time=NOON, campaign="spring", device="d1", **columns) -> dict:
    params = {
        "after_push": "1",
        "utm_source": "s",
        "utm_medium": "m",
        "utm_campaign": campaign,
    }
    return event("deeplink", time, device, params, **columns)


def send(send_id, device="d1", campaign="spring", time=NOON, held_out=False) -> dict:
    send_fields = {"user_pseudo_id": device, "utm_campaign": campaign, "sent_at": time}
    return {"send_id": send_id, "held_out": held_out} | send_fields


def line(product="p1", price=2.5, quantity=2, **fields) -> dict:
    return {
        "product_id": product,
        "price_per_unit": price,
        "quantity": quantity,
    } | fields


def order(order_id, user="u1", time=NOON, total=10.0, lines=None, **columns) -> dict:
    return {
        "_id": order_id,
        "user_id": user,
        "order_num": None,
        "created_at": time,
        "state": "delivered",
        "total": total,
        "line_items": json.dumps([line()] if lines is None else lines),
        "location_id": "l1",
        "promo": None,
    } | columns


def change(sequence, changed_order, deleted=False, time=NOON) -> dict:
    return {
        "change_seq": sequence,
        "changed_at": time,
        DELETED_COLUMN: deleted,
    } | changed_order


def user(user_id="u1", time=NOON, phone=None) -> dict:
    return {
        "_id": user_id,
        "created_at": time,
        "email": f"{user_id}@test.example",
        "phone": phone,
    }


def form(contact, time=NOON, promoter="Pat", area="Park", squad="Blue") -> dict:
    answers = {"promoter": promoter, "your_area": area, "your_squad": squad}
    return {"contact": contact, "submitted_at": time} | answers


def install(customer_id, time=NOON, source="ads", **columns) -> dict:
    return {
        "event_time": NOON,
        "event_name": "login",
        "event_value": json.dumps({"af_customer_id": customer_id}),
        "install_time": time,
        "media_source": source,
        "channel": "feed",
        "campaign": "launch",
    } | columns


def product(product_id, sku, subcategories, deleted=False) -> dict:
    return {
        "_id": product_id,
        "sku": sku,
        "subcategories": subcategories,
        DELETED_COLUMN: deleted,
    }


def category(category_id, parent_id=None, deleted=False, **columns) -> dict:
    title = json.dumps({"en": category_id.title()})
    return {
        "_id": category_id,
        "parent_id": parent_id,
        "title": title,
        DELETED_COLUMN: deleted,
    } | columns


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    """Write rows as one Parquet file with the schema of the input table ``name``."""
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS[name]))
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_inputs(input_dir: Path, **tables: list[dict]) -> str:
    for name in INPUT_SCHEMAS:
        write_table(input_dir / f"{name}.parquet", name, tables.pop(name, []))
    assert not tables, f"unknown tables: {list(tables)}"
    return str(input_dir)
