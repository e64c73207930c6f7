"""Attribution of each user to a street promoter, a tracked install, or organic acquisition."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from appmarts.jobs import job
from appmarts.plans.acquisition.forms import get_earliest_forms, match_forms
from appmarts.plans.acquisition.installs import (
    count_installs,
    get_earliest_installs,
    read_reports,
)
from appmarts.sources.inputs import read_inputs
from appmarts.sources.tables import publish

# Source labels used by the dashboards, and the tracker's label for a source it cannot disclose.
PROMOTER_SOURCE = "Offline_Promo_Base"
ORGANIC_SOURCE = "Organic"
HIDDEN_SOURCE = "restricted"


def read_attribution_inputs(spark: SparkSession, input_dir: str) -> list[DataFrame]:
    """Read the users, promoter forms and combined install reports."""
    users, forms = read_inputs(spark, input_dir, "shop_users", "promo_forms")
    return [users, forms, read_reports(spark, input_dir)]


def join_first_touches(
    users: DataFrame, forms: DataFrame, reports: DataFrame
) -> DataFrame:
    """Left-join users to their matching earliest form and install; ties produce multiple rows."""
    installs = get_earliest_installs(count_installs(reports)).drop(
        "report", "report_rows"
    )
    return match_forms(users, get_earliest_forms(forms)).join(
        installs.withColumnRenamed("customer_id", "user_id"), "user_id", "left"
    )


def form_wins() -> Column:
    """Return whether the form takes precedence over the install.

    It does if the install is missing, has a restricted source, or falls on a later day.
    """
    return (
        F.col("install_time").isNull()
        | F.col("media_source").eqNullSafe(HIDDEN_SOURCE)
        | (F.col("submitted_at").cast("date") < F.col("install_time").cast("date"))
    )


def attribute_users(
    users: DataFrame, forms: DataFrame, reports: DataFrame
) -> DataFrame:
    """Return each user's acquisition time, source, campaign and channel.

    When a form takes precedence, only its non-null answers override the install's values.
    """

    def prefer_form(
        answer_col: str, form_value: Column, install_value: Column
    ) -> Column:
        return F.when(
            F.col(answer_col).isNotNull() & form_wins(), form_value
        ).otherwise(install_value)

    install_source = F.coalesce(
        "media_source", F.when(F.col("promoter").isNull(), ORGANIC_SOURCE)
    )
    return join_first_touches(users, forms, reports).select(
        "user_id",
        "created_at_user",
        "phone",
        prefer_form("promoter", F.col("submitted_at"), F.col("install_time")).alias(
            "install_time"
        ),
        prefer_form("promoter", F.lit(PROMOTER_SOURCE), install_source).alias(
            "media_source"
        ),
        prefer_form("your_area", F.col("your_area"), F.col("campaign")).alias(
            "campaign"
        ),
        prefer_form("your_squad", F.col("your_squad"), F.col("channel")).alias(
            "channel"
        ),
    )


def resolve_media_sources(
    users: DataFrame, forms: DataFrame, reports: DataFrame
) -> DataFrame:
    """Return one ``media_source`` per user (the minimum if tied), for reports that count users."""
    return (
        attribute_users(users, forms, reports)
        .groupBy("user_id", "created_at_user")
        .agg(F.min("media_source").alias("media_source"))
    )


@job
def user_attribution(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each user's acquisition source, reconciling promoter forms with tracked installs."""
    attributed = attribute_users(*read_attribution_inputs(spark, input_dir))
    return publish(attributed, output_dir, "user_attribution")


@job
def install_join(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each user's form and earliest install, for auditing the attributed source."""
    return join_first_touches(*read_attribution_inputs(spark, input_dir)).drop(
        "contact"
    )


@job
def attribution_precedence(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return users with both a form and an install, and whether the form takes precedence."""
    first_touches = join_first_touches(*read_attribution_inputs(spark, input_dir))
    touch_cols = ["promoter", "submitted_at", "media_source", "install_time"]
    multi_touch_users = first_touches.dropna(subset=["submitted_at", "install_time"])
    return multi_touch_users.select(
        "user_id", *touch_cols, form_wins().alias("form_wins")
    )
