"""Threshold-based RFM scoring and segmentation rules."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNSCORED = "error"

# Floating-point tolerance: a sum of doubles that should equal a threshold can fall just below it.
SUM_TOLERANCE = 1e-10


@dataclass(frozen=True)
class RfmRules:
    """The thresholds a buyer must meet to score 2 and 3 on each RFM metric."""

    most_idle_days: tuple[int, int] = (21, 7)
    least_orders: tuple[int, int] = (2, 5)
    least_total: tuple[float, float] = (60, 125)


SHOP_RULES = RfmRules()


def score(thresholds_met: list[Column]) -> Column:
    """Return 1 plus the number of thresholds met, or null if any condition is null."""
    return sum((is_met.cast("int") for is_met in thresholds_met), F.lit(1))


def with_scores(
    stats: DataFrame, as_of: Column, rules: RfmRules = SHOP_RULES
) -> DataFrame:
    """Compute RFM scores on date ``as_of`` from ``last_order_day``, ``cnt_orders`` and ``total``.

    Adds ``days_diff_last_day``, the scores ``r``, ``f`` and ``m`` as strings, their ``sum`` and the
    segment ``type``. Groups 1 to 6 are the lapsed and active buyers at each frequency score, and
    group 7 has the top score on all three. A null ``total`` gives a null ``m`` and the ``UNSCORED``
    segment.
    """
    recency_days = F.datediff(as_of, "last_order_day").cast("long")
    r = score([recency_days <= threshold for threshold in rules.most_idle_days])
    f = score([F.col("cnt_orders") >= threshold for threshold in rules.least_orders])
    m = score(
        [F.col("total") >= threshold - SUM_TOLERANCE for threshold in rules.least_total]
    )
    score_sum = F.col("r") + F.col("f") + F.col("m")
    group = F.when(score_sum == 9, 7).when(
        score_sum < 9, 2 * F.col("f") - (F.col("r") == 1).cast("int")
    )
    segment = F.coalesce(
        F.concat(group.cast("string"), F.lit(" group")), F.lit(UNSCORED)
    )
    return (
        stats.withColumns({"days_diff_last_day": recency_days, "r": r, "f": f, "m": m})
        .withColumns({"sum": score_sum.cast("long"), "type": segment})
        .withColumns({name: F.col(name).cast("string") for name in "rfm"})
    )
