"""Weekly demand forecasts per store and product, and price elasticity per product."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from appmarts.jobs import job
from appmarts.models.fitting import (
    NORMAL,
    Term,
    fit_glm,
    publish_report,
    compute_mean_squared_errors,
)
from appmarts.plans.orders.delivered import delivered
from appmarts.plans.sales.lines import REVENUE_FIELDS, explode_order_lines
from appmarts.scratch import materialize
from appmarts.sources.inputs import read_input

FORECAST_WEEK = date(2021, 12, 26)

# Exponential smoothing decay: the weight of each week's demand relative to the following week's.
WEEKLY_DECAY = 0.8

# Fitted values smaller than this in magnitude are treated as rounding noise.
EPSILON = 1e-9


def weekly_units(orders: DataFrame, week: date) -> DataFrame:
    """Sum units per store, product and ``week_no``, which is 0 for the seven days from ``week``."""
    delivered_orders = delivered(orders).filter(
        F.col("date") < week + timedelta(days=7)
    )
    week_no = F.floor(F.datediff("date", F.lit(week)) / 7).alias("week_no")
    return (
        explode_order_lines(
            delivered_orders.dropna(subset="location_id"), ["product_id", "quantity"]
        )
        .filter(F.col("product_id").isNotNull() & (F.col("quantity") > 0))
        .groupBy("location_id", "product_id", week_no)
        .agg(F.sum("quantity").alias("units"))
    )


def build_demand_features(weekly_sales: DataFrame, week_no: int) -> DataFrame:
    """Build a week's demand features and actual units per store and product with earlier sales.

    Most products sell too rarely in a single store for their ``own`` smoothed level to be reliable.
    The ``pooled`` level is the store's total demand times the product's share across all stores.
    """
    age_weeks = week_no - F.col("week_no")

    def sum_units_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("units")).otherwise(0.0))

    weight = (1 - WEEKLY_DECAY) * F.pow(F.lit(WEEKLY_DECAY), age_weeks - 1)
    level = F.sum(F.when(age_weeks > 0, weight * F.col("units")))
    store_total = F.sum("own").over(Window.partitionBy("location_id"))
    product_total = F.sum("own").over(Window.partitionBy("product_id"))
    return (
        weekly_sales.groupBy("location_id", "product_id")
        .agg(
            sum_units_if(age_weeks == 1).alias("last_week_units"),
            sum_units_if(age_weeks == 0).alias("actual_units"),
            level.alias("own"),
        )
        .dropna(subset="own")
        .withColumn("pooled", store_total * product_total)
        .withColumn(
            "pooled",
            F.zeroifnull(F.try_divide("pooled", weekly_sales.agg(level).scalar())),
        )
    )


def forecast_demand(orders: DataFrame, week: date) -> DataFrame:
    """Forecast units per store and product for the seven days starting on ``week``.

    The weights of the ``own`` and ``pooled`` levels, which also capture demand growth, are fitted
    on the previous week with an equal-weight prior.
    """
    weekly_sales = materialize(weekly_units(orders, week))
    terms = [
        Term(F.lit(1)),
        Term(F.col("own"), prior=0.5),
        Term(F.col("pooled"), prior=0.5),
    ]
    prediction = fit_glm(
        build_demand_features(weekly_sales, -1), terms, F.col("actual_units"), NORMAL
    )
    forecast = F.greatest(prediction, F.lit(0.0))
    return (
        build_demand_features(weekly_sales, 0)
        .withColumn("forecast_units", forecast)
        .drop("own", "pooled")
    )


def fit_elasticities(orders: DataFrame, min_lines: int = 10) -> DataFrame:
    """Regress log quantity on log price (OLS) for each product sold at multiple prices."""
    log_quantity = F.log("quantity")
    log_price = F.log("price_per_unit")
    coefficients = (
        explode_order_lines(delivered(orders), REVENUE_FIELDS)
        .filter(F.col("product_id").isNotNull())
        .filter((F.col("price_per_unit") > 0) & (F.col("quantity") > 0))
        .groupBy("product_id")
        .agg(
            F.count("*").alias("lines"),
            F.count_distinct("price_per_unit").alias("prices"),
            F.regr_slope(log_quantity, log_price).alias("elasticity"),
            F.regr_intercept(log_quantity, log_price).alias("intercept"),
        )
        .filter((F.col("lines") >= min_lines) & (F.col("prices") >= 2))
    )
    return coefficients.withColumns(
        {
            name: F.when(F.abs(name) < EPSILON, 0.0).otherwise(F.col(name))
            for name in ("elasticity", "intercept")
        }
    )


@job
def product_demand_forecast(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    week: date = FORECAST_WEEK,
) -> DataFrame:
    """Forecast one week of unit sales per store and product, and report against baselines."""
    forecast = materialize(
        forecast_demand(read_input(spark, input_dir, "shop_orders"), week)
    )
    predictions = {
        "model": F.col("forecast_units"),
        "last_week": F.col("last_week_units"),
        "zero": F.lit(0.0),
    }
    report = {
        "mean_squared_error": compute_mean_squared_errors(
            forecast, "actual_units", predictions
        )
    }
    publish_report(spark, report, output_dir, "product_demand_forecast")
    return forecast


@job
def price_elasticity(
    spark: SparkSession, input_dir: str, min_lines: int = 10
) -> DataFrame:
    """Estimate each product's price elasticity of quantity per order line, to assess discounts."""
    return fit_elasticities(read_input(spark, input_dir, "shop_orders"), min_lines)
