"""Data-driven push attribution with an absorbing Markov chain over campaigns.

A device's journey runs from the start state through the campaigns it opened, and converts if it
ends in a first seller contact. A campaign's removal effect is the drop in conversion probability
without it. All removal effects are derived from the expected visits to each campaign, both from the
start state and from the campaign itself.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from appmarts.functions.events import DEVICE_COL, EVENT_TIME_COL, has_device
from appmarts.jobs import job
from appmarts.operators.joins import join_null_safe
from appmarts.operators.markov import compute_expected_visits
from appmarts.operators.windows import over_following
from appmarts.plans.events.traffic import read_board_events
from appmarts.plans.push.signals import is_contact, is_push, tag_events
from appmarts.scratch import materialize
from appmarts.settings import BOARD, RUN_DATE, AppProfile

# States are strings. The prefix prevents campaign names from colliding with the three fixed states.
START, WON, LOST = "start", "won", "lost"
CAMPAIGN_PREFIX = "campaign:"

# Probabilities below this are treated as floating-point error.
EPSILON = 1e-11


def build_journey_steps(events: DataFrame, app: AppProfile = BOARD) -> DataFrame:
    """Return each device's distinct campaign opens before its first contact, with ``outcome``."""
    first_contacts = (
        events.filter(has_device() & is_contact())
        .groupBy(DEVICE_COL)
        .agg(F.min(EVENT_TIME_COL).alias("first_contact"))
    )
    opens = (
        tag_events(events.filter(is_push(app)), app)
        .select(
            DEVICE_COL,
            EVENT_TIME_COL,
            F.concat(F.lit(CAMPAIGN_PREFIX), "utm_campaign").alias("state"),
        )
        .dropna()
        .distinct()
    )
    never_contacted = F.col("first_contact").isNull()
    return (
        join_null_safe(opens, first_contacts, [DEVICE_COL], "left")
        .filter(never_contacted | (F.col(EVENT_TIME_COL) < F.col("first_contact")))
        .select(
            *opens.columns,
            F.when(never_contacted, LOST).otherwise(WON).alias("outcome")
        )
    )


def compute_transition_probabilities(steps: DataFrame) -> DataFrame:
    """Compute the empirical probability (``value``) of each ``origin`` to ``target`` transition."""
    step = F.struct(EVENT_TIME_COL, "state")
    with_next_step = over_following(
        steps, [DEVICE_COL], [EVENT_TIME_COL, "state"], {"next": (F.min, step)}
    )
    campaign_transitions = with_next_step.select(
        "state", F.coalesce("next.state", "outcome")
    )
    start_transitions = (
        steps.groupBy(DEVICE_COL)
        .agg(F.lit(START), F.min(step)["state"])
        .drop(DEVICE_COL)
    )
    probability = F.col("count") / F.sum("count").over(Window.partitionBy("origin"))
    transition_counts = (
        campaign_transitions.union(start_transitions)
        .toDF("origin", "target")
        .groupBy("origin", "target")
        .count()
    )
    return transition_counts.select("origin", "target", probability.alias("value"))


def compute_removal_effects(events: DataFrame, app: AppProfile = BOARD) -> DataFrame:
    """Compute the probability of a first contact with and without each campaign."""
    steps = materialize(build_journey_steps(events, app))
    campaigns = steps.groupBy("state").agg(
        F.count_distinct(DEVICE_COL).alias("journeys")
    )
    expected_visits = materialize(
        compute_expected_visits(compute_transition_probabilities(steps), START, WON)
    )

    def zero_if_negligible(probability: Column) -> Column:
        return F.when(probability > EPSILON, probability).otherwise(0.0)

    # Removing a campaign loses exactly the conversions of the journeys that reach it.
    reach_probability = F.col("from_start") / F.col("from_itself")
    base_probability = (
        expected_visits.filter(F.col("state") == START).select("win").scalar()
    )
    return (
        campaigns.join(expected_visits, "state")
        .withColumn("base", base_probability)
        .select(
            F.substr("state", F.lit(len(CAMPAIGN_PREFIX) + 1)).alias("utm_campaign"),
            "journeys",
            zero_if_negligible(F.col("base")).alias("base_probability"),
            zero_if_negligible(F.col("base") - reach_probability * F.col("win")).alias(
                "probability_without"
            ),
        )
        .withColumn(
            "retained_share", F.try_divide("probability_without", "base_probability")
        )
    )


@job
def push_markov_attribution(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Estimate each campaign's removal effect on the probability of a first seller contact."""
    return compute_removal_effects(read_board_events(spark, input_dir, run_date))
