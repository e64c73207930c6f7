"""Order state transitions and durations, derived from the change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from appmarts.functions.dates import SECOND, time_to_micros
from appmarts.jobs import job
from appmarts.operators.joins import join_null_safe
from appmarts.operators.quantiles import compute_percentiles
from appmarts.operators.windows import over_preceding
from appmarts.scratch import materialize
from appmarts.sources.inputs import read_input
from appmarts.sources.schemas import DELETED_COLUMN

TRANSITION_KEYS = ("location_id", "from_state", "to_state")


def extract_state_transitions(changes: DataFrame) -> DataFrame:
    """Return one row per state transition, with the microseconds in the prior state as ``stay``."""
    change_log = (
        changes.filter(~F.col(DELETED_COLUMN) & F.col("state").isNotNull())
        .withColumn("micros", time_to_micros("changed_at"))
        .select("_id", "change_seq", "state", "micros", "location_id")
        .distinct()
    )
    state_changes = _with_previous(change_log).filter(
        ~F.col("state").eqNullSafe(F.col("previous.state"))
    )
    return (
        _with_previous(state_changes.drop("previous"))
        .filter(F.col("previous").isNotNull())
        .select(
            "location_id",
            F.col("previous.state").alias("from_state"),
            F.col("state").alias("to_state"),
            (F.col("micros") - F.col("previous.micros")).alias("stay"),
        )
    )


def compute_state_durations(changes: DataFrame) -> DataFrame:
    """Compute the count and the mean, p50 and p90 duration per store and state transition."""
    transitions = materialize(extract_state_transitions(changes)).withColumn(
        "seconds", F.col("stay") / SECOND
    )
    means = transitions.groupBy(*TRANSITION_KEYS).agg(
        F.count("*").alias("moves"), (F.avg("stay") / SECOND).alias("mean_seconds")
    )
    percentiles = compute_percentiles(
        transitions, TRANSITION_KEYS, "seconds", {"p50_seconds": 50, "p90_seconds": 90}
    )
    return join_null_safe(means, percentiles, TRANSITION_KEYS)


def _with_previous(change_log: DataFrame) -> DataFrame:
    previous_agg = (F.max, F.struct("change_seq", "state", "micros"))
    return over_preceding(
        change_log, ["_id"], ["change_seq"], {"previous": previous_agg}
    )


@job
def order_state_durations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the time orders spend in each state, by store and next state."""
    return compute_state_durations(read_input(spark, input_dir, "order_changes"))
