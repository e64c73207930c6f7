"""Parse each order's JSON array of line items into typed rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from appmarts.functions.json_text import parse_finite_double, parse_json_records
from appmarts.jobs import job
from appmarts.plans.orders.delivered import delivered
from appmarts.sources.inputs import read_inputs
from appmarts.sources.schemas import LINE_ITEM_TYPES

REVENUE_FIELDS = ("product_id", "price_per_unit", "quantity")
NUMERIC_FIELDS = [
    field for field, dtype in LINE_ITEM_TYPES.items() if dtype == "double"
]


def explode_order_lines(
    orders: DataFrame,
    fields: Sequence[str] = tuple(LINE_ITEM_TYPES),
    keep_empty: bool = False,
) -> DataFrame:
    """Return one row per line item with the order columns, a 1-based ``line_no`` and ``fields``.

    Unparseable fields are null. With ``keep_empty``, an order with no parseable lines is kept as
    a single row with null line columns.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    typed_columns = {
        field: cast_line_field(F.col("line")[field], field) for field in fields
    }
    return (
        orders.select("*", explode(parse_raw_lines(fields)).alias("line_no", "line"))
        .withColumns({"line_no": F.col("line_no") + 1, **typed_columns})
        .drop("line_items", "line")
    )


def parse_raw_lines(fields: Sequence[str] = tuple(LINE_ITEM_TYPES)) -> Column:
    """Parse ``line_items`` into structs with ``fields`` as strings, or null if unparseable."""
    return parse_json_records("line_items", fields, NUMERIC_FIELDS)


def cast_line_field(raw_value: Column, field: str) -> Column:
    """Cast a line item field from a string to its declared type."""
    return parse_finite_double(raw_value) if field in NUMERIC_FIELDS else raw_value


def basket() -> Column:
    """Return an order's sorted, distinct product IDs, or null if its lines are unparseable."""
    product_ids = parse_raw_lines(["product_id"])["product_id"]
    return F.sort_array(F.array_distinct(F.array_compact(product_ids)))


def revenue() -> Column:
    """Return a line's unit price times its quantity, or 0 if either is null."""
    return F.coalesce(F.col("price_per_unit") * F.col("quantity"), F.lit(0.0))


def with_location_code(orders: DataFrame, locations: DataFrame) -> DataFrame:
    """Add each order's store code, or null if no location matches."""
    return orders.join(
        locations.withColumnRenamed("_id", "location_id"), "location_id", "left"
    )


def with_sku(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Add each line's SKU, or null if no product matches. Includes soft-deleted products."""
    skus = products.select(F.col("_id").alias("product_id"), "sku")
    return lines.join(skus, "product_id", "left")


@job
def order_lines_exploded(spark: SparkSession, input_dir: str) -> DataFrame:
    """Explode the JSON line items of delivered orders into typed rows with their store code."""
    orders, locations = read_inputs(spark, input_dir, "shop_orders", "locations")
    lines = explode_order_lines(
        with_location_code(delivered(orders), locations), keep_empty=True
    )
    order_columns = ["order_num", "user_id", "created_at", "location_code", "promo"]
    return lines.select("order_id", "line_no", *order_columns, *LINE_ITEM_TYPES)


@job
def location_lookup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the store code for each delivered order."""
    orders, locations = read_inputs(spark, input_dir, "shop_orders", "locations")
    orders_with_location = with_location_code(delivered(orders), locations)
    return orders_with_location.select("order_id", "location_id", "location_code")
