"""RFM scores based on quintiles of the buyer distribution instead of fixed thresholds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from appmarts.jobs import job
from appmarts.operators.quantiles import compute_percentiles
from appmarts.plans.rfm.history import compute_stats_as_of
from appmarts.plans.rfm.scores import score
from appmarts.scratch import materialize
from appmarts.settings import LAST_SNAPSHOT
from appmarts.sources.inputs import read_input

QUINTILE_CUTOFFS = {f"p{percent}": percent for percent in (20, 40, 60, 80)}


def compute_quintile_scores(orders: DataFrame, day: date) -> DataFrame:
    """Score each buyer from 1 to 5, adding a point for every 20% of buyers who rank lower.

    At least 20% rank strictly lower exactly when a value is above the 20th percentile, and so on.
    Twelve exact cutoffs therefore replace three global rankings.
    """
    buyers = materialize(
        compute_stats_as_of(orders, day).select(
            "user_id",
            F.datediff(F.lit(day), "last_order_day").alias("days_idle"),
            "cnt_orders",
            F.round("total", 2).alias("total"),
        )
    )
    metrics = {"r": -F.col("days_idle"), "f": F.col("cnt_orders"), "m": F.col("total")}
    metric_values = buyers.withColumns(metrics).unpivot(
        [], list(metrics), "score", "merit"
    )
    percentile_rows = compute_percentiles(
        metric_values, ["score"], "merit", QUINTILE_CUTOFFS
    ).collect()
    cutoffs = {name: percentiles for name, *percentiles in percentile_rows}
    return buyers.withColumns(
        {
            name: score(
                [metric > F.lit(cutoff) for cutoff in cutoffs.get(name, [None])]
            )
            for name, metric in metrics.items()
        }
    )


@job
def rfm_quantile_scores(
    spark: SparkSession, input_dir: str, day: date = LAST_SNAPSHOT
) -> DataFrame:
    """Return quintile-based RFM scores as of ``day``; tied values get the same score."""
    return compute_quintile_scores(read_input(spark, input_dir, "shop_orders"), day)
