"""The order-line sales mart."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from appmarts.functions.columns import is_whole_number
from appmarts.functions.dates import SUNDAY, utc_to_local_time, week_start
from appmarts.jobs import job
from appmarts.operators.joins import broadcast_if_small, join_null_safe
from appmarts.operators.pairs import tiled_join
from appmarts.plans.orders.delivered import delivered
from appmarts.plans.orders.sequence import number_orders
from appmarts.plans.sales.catalog import build_product_dimension
from appmarts.plans.sales.lines import explode_order_lines, with_location_code, with_sku
from appmarts.scratch import materialize_to_table
from appmarts.settings import SHOP_ZONE
from appmarts.sources.inputs import read_input, read_inputs
from appmarts.sources.tables import publish

SALES_INPUTS = ("shop_orders", "locations", "products", "categories")

# Skew threshold: a user with more lines, such as an order desk, is not sorted in a single task.
LINES_PER_USER = 10_000

_PURCHASE_DAY_KEYS = ("user_id", "product_id", "date")


def aggregate_purchase_days(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate ``lines`` to one row per user, product and date.

    Each row has the day's ``first_line``, the previous purchase date (``previous_day``) and the
    user's ``first_sku_week``. The daily grain bounds window size by days rather than line count.
    """
    sku_window = Window.partitionBy("user_id", "sku")
    product_window = Window.partitionBy("user_id", "sku", "product_id").orderBy("date")
    first_line = F.min(F.struct("created_at", "order_id", "line_no")).alias(
        "first_line"
    )
    purchase_days = lines.groupBy(*_PURCHASE_DAY_KEYS).agg(first_line)
    return (
        with_sku(purchase_days, products)
        .withColumn(
            "first_sku_week", F.min(week_start("date", SUNDAY)).over(sku_window)
        )
        .withColumn("previous_day", F.lag("date").over(product_window))
    )


def join_purchase_history(lines: DataFrame, purchase_days: DataFrame) -> DataFrame:
    """Add ``first_sku_week`` and the date of the user's previous line for the same product."""
    is_first_of_day = F.col("first_line") == F.struct(
        "created_at", "order_id", "line_no"
    )
    preceding_date = F.when(is_first_of_day, F.col("previous_day")).otherwise(
        F.col("date")
    )
    return (
        join_null_safe(lines, purchase_days.drop("sku"), _PURCHASE_DAY_KEYS, "left")
        .withColumn("preceding_date_purchase", preceding_date)
        .drop("first_line", "previous_day")
    )


def compute_purchase_history(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``first_sku_week`` and ``preceding_date_purchase``. ``lines`` should be cheap to rescan.

    Most lines are shuffled once by user and sorted within partitions. Only skewed users incur the
    three extra shuffles of ``aggregate_purchase_days``, which spread their lines across tasks.
    """
    line_counts = lines.groupBy("user_id").count()
    skewed_users = broadcast_if_small(
        line_counts.filter(F.col("count") > LINES_PER_USER).select("user_id")
    )
    skewed_lines, regular_lines = (
        join_null_safe(lines, skewed_users, ["user_id"], how)
        for how in ("semi", "anti")
    )
    skewed_history = join_purchase_history(
        skewed_lines, aggregate_purchase_days(skewed_lines, products)
    )
    return _compute_history_by_sorting(regular_lines, products).unionByName(
        skewed_history
    )


def _compute_history_by_sorting(lines: DataFrame, products: DataFrame) -> DataFrame:
    sku_window = Window.partitionBy("user_id", "sku")
    product_window = Window.partitionBy("user_id", "product_id").orderBy(
        F.unix_date("date")
    )
    prior_days_window = product_window.rangeBetween(Window.unboundedPreceding, -1)
    day_window = Window.partitionBy(*_PURCHASE_DAY_KEYS).orderBy(
        "created_at", "order_id", "line_no"
    )
    is_first_of_day = F.rank().over(day_window) == 1
    preceding_date = F.when(
        is_first_of_day, F.max("date").over(prior_days_window)
    ).otherwise(F.col("date"))
    return (
        with_sku(lines.repartition("user_id"), products)
        .withColumn(
            "first_sku_week", F.min(week_start("date", SUNDAY)).over(sku_window)
        )
        .withColumn("preceding_date_purchase", preceding_date)
        .drop("sku")
    )


def with_line_metrics(lines: DataFrame) -> DataFrame:
    """Add line totals, unit margin and flags, and cast quantity to long (null if not an integer).

    The ``pseudo`` price and margin columns exclude order-level discounts.
    """
    price = F.col("price_per_unit")
    cost = F.col("cost_price")
    quantity = F.col("quantity")
    return lines.withColumns(
        {
            "pseudo_price_per_unit": price,
            "total_pseudo_price_per_unit": price * quantity,
            "total_cost_price_per_unit": cost * quantity,
            "pseudo_margin": price - cost,
            "sale_flg": F.col("sale").isNotNull().cast("int"),
            "promo_flg": F.col("promo").isNotNull().cast("int"),
            "quantity": F.when(is_whole_number(quantity), quantity.try_cast("long")),
        }
    )


def build_sales_mart(
    orders: DataFrame,
    locations: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    zone: str = SHOP_ZONE,
) -> DataFrame:
    """Enrich delivered order lines with category, store, margin and the user's purchase history.

    Each line fans out to one row per product subcategory and per delivered order with the same
    ``order_num``. Use ``build_category_rollup`` for totals that count each line once.
    """
    delivered_orders = with_location_code(delivered(orders, zone), locations)
    parsed_lines = materialize_to_table(
        explode_order_lines(
            delivered_orders.drop("location_id", "state", "total"), keep_empty=True
        )
    )
    lines = compute_purchase_history(parsed_lines, products)
    order_sequence = number_orders(orders, zone).select("order_num", "number_order")
    numbered_lines = tiled_join(lines, order_sequence, ["order_num"], "left")
    product_dim = broadcast_if_small(build_product_dimension(products, categories))
    is_first_purchase = F.col("preceding_date_purchase").isNull()
    return with_line_metrics(
        numbered_lines.join(product_dim, "product_id", "left")
    ).select(
        "order_id",
        utc_to_local_time("created_at", zone).alias("created_at"),
        "date",
        week_start("date", SUNDAY).alias("week"),
        # Shifted forward so dashboards can show this line as the previous week's value.
        F.date_add("date", 7).alias("prev_week"),
        "number_order",
        "first_sku_week",
        "sku",
        "order_num",
        "user_id",
        "sub_category",
        "category",
        "location_code",
        "pseudo_price_per_unit",
        "quantity",
        "total_pseudo_price_per_unit",
        "cost_price",
        "total_cost_price_per_unit",
        "preceding_date_purchase",
        F.when(is_first_purchase, "New")
        .otherwise("Repeat")
        .alias("repeat_purchase_flg"),
        "pseudo_margin",
        "sale_flg",
        "promo",
        "promo_flg",
        "source",
    )


@job
def sku_sales(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the order-line sales mart: category, store, margin, order number and repeat flags."""
    mart = build_sales_mart(*read_inputs(spark, input_dir, *SALES_INPUTS))
    return publish(mart, output_dir, "sku_sales", "week")


@job
def previous_purchase(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each delivered order line with the date its user last bought the same product."""
    orders, products = read_inputs(spark, input_dir, "shop_orders", "products")
    delivered_orders = delivered(orders).select(
        "order_id", "user_id", "created_at", "date", "line_items"
    )
    lines = materialize_to_table(
        explode_order_lines(delivered_orders, ["product_id"], keep_empty=True)
    )
    return compute_purchase_history(lines, products).select(
        "order_id", "line_no", *_PURCHASE_DAY_KEYS, "preceding_date_purchase"
    )


@job
def first_sku_week(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the first purchase week for each user and SKU."""
    orders, products = read_inputs(spark, input_dir, "shop_orders", "products")
    lines = with_sku(
        explode_order_lines(delivered(orders), ["product_id"], keep_empty=True),
        products,
    )
    first_week = week_start(F.min("date"), SUNDAY)
    return lines.groupBy("user_id", "sku").agg(first_week.alias("first_sku_week"))


@job
def sku_line_metrics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the mart's monetary metrics and flags, exactly one row per delivered order line."""
    delivered_orders = delivered(read_input(spark, input_dir, "shop_orders"))
    lines = explode_order_lines(
        delivered_orders.select("order_id", "promo", "line_items")
    )
    return with_line_metrics(lines).drop("price_per_unit", "sale", "promo", "source")
