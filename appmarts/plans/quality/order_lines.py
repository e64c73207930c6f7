"""Validation of order lines before they reach the sales mart."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from appmarts.functions.columns import is_whole_number
from appmarts.functions.json_text import parse_json_array
from appmarts.jobs import job
from appmarts.plans.orders.delivered import delivered
from appmarts.plans.sales.lines import parse_raw_lines, cast_line_field
from appmarts.scratch import materialize, resolve_output_dir
from appmarts.sources.inputs import read_inputs
from appmarts.sources.schemas import LINE_ITEM_TYPES
from appmarts.sources.tables import publish


def validate_lines(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return the typed lines of delivered orders, with ``reason`` and ``raw_text`` if invalid.

    An order with no parseable lines is rejected as a single row with a null ``line_no``.
    """
    elements = parse_json_array("line_items")
    parsed_lines = F.arrays_zip(
        parse_raw_lines().alias("fields"), elements.alias("element")
    )
    element = F.col("line.element")
    known_products = products.select(
        F.col("_id").alias("product_id"), F.lit(True).alias("is_known")
    )
    lines = (
        delivered(orders)
        .select("*", F.posexplode_outer(parsed_lines).alias("line_no", "line"))
        .withColumn("line_no", F.col("line_no") + 1)
        .withColumns(
            {
                name: cast_line_field(F.col("line.fields")[name], name)
                for name in LINE_ITEM_TYPES
            }
        )
        .join(known_products, "product_id", "left")
    )

    has_no_lines = F.col("line_no").isNull()
    is_empty = F.col("line_items").isNull() | elements.isNotNull()
    has_raw_cost = F.try_variant_get(element, "$.cost_price", "string").isNotNull()
    reason = (
        F.when(has_no_lines, F.when(is_empty, "no_lines").otherwise("malformed"))
        .when(F.col("product_id").isNull(), "no_product")
        .when(F.col("is_known").isNull(), "unknown_product")
        .when(F.col("price_per_unit").isNull(), "bad_price")
        .when(~is_whole_number("quantity").eqNullSafe(True), "bad_quantity")
        .when(F.col("cost_price").isNull() & has_raw_cost, "bad_cost")
    )
    raw_text = F.when(has_no_lines, F.col("line_items")).otherwise(F.to_json(element))
    return (
        lines.withColumn("reason", reason)
        .withColumn("raw_text", F.when(F.col("reason").isNotNull(), raw_text))
        .select("order_id", "line_no", *LINE_ITEM_TYPES, "reason", "raw_text")
    )


@job
def order_lines_quarantine(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid order lines to a typed table; quarantine the rest and return their reasons."""
    output_dir = resolve_output_dir(spark, output_dir)
    checked_lines = materialize(
        validate_lines(*read_inputs(spark, input_dir, "shop_orders", "products"))
    )
    accepted_lines = checked_lines.filter(F.col("reason").isNull()).drop(
        "reason", "raw_text"
    )
    typed_lines = accepted_lines.withColumn(
        "quantity", F.col("quantity").try_cast("long")
    )
    publish(typed_lines, output_dir, "order_lines_accepted")
    rejected_lines = checked_lines.dropna(subset="reason").drop(*LINE_ITEM_TYPES)
    return publish(rejected_lines, output_dir, "order_lines_quarantine").drop(
        "raw_text"
    )
