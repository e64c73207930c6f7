"""Deduplication of street promoter forms and matching of forms to sign-ups."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from appmarts.functions.dates import utc_to_local_time
from appmarts.jobs import job
from appmarts.operators.windows import get_earliest_rows
from appmarts.settings import SHOP_ZONE
from appmarts.sources.inputs import read_input, read_inputs

# Country and trunk prefixes vary, so phone numbers are compared by their trailing characters.
NUMBER_LENGTH = 9

# Attribution window: a form matches sign-ups up to this many hours before or after submission.
MATCH_HOURS = 24

ANSWER_COLS = ("contact_full", "promoter", "your_area", "your_squad")


def normalize_phone_number(phone_col: str) -> Column:
    """Return the phone number suffix used as the join key between forms and accounts."""
    return F.right(F.col(phone_col), F.lit(NUMBER_LENGTH))


def is_valid_phone_number(phone: Column) -> Column:
    """Return whether a normalized phone number is all digits and not an all-zero placeholder."""
    return phone.rlike(rf"\A[0-9]{{{NUMBER_LENGTH}}}\z") & (
        phone != "0" * NUMBER_LENGTH
    )


def merge_resubmissions(forms: DataFrame) -> DataFrame:
    """Deduplicate forms by their answers, keeping the earliest submission time.

    ``contact`` holds the normalized phone number and ``forms`` the number of submissions.
    """
    return (
        forms.dropna(subset=["contact", "submitted_at"])
        .withColumnRenamed("contact", "contact_full")
        .groupBy(normalize_phone_number("contact_full").alias("contact"), *ANSWER_COLS)
        .agg(F.min("submitted_at").alias("submitted_at"), F.count("*").alias("forms"))
    )


def get_earliest_forms(forms: DataFrame) -> DataFrame:
    """Return the earliest form for each phone number, including ties."""
    return get_earliest_rows(
        merge_resubmissions(forms).drop("forms"), ["contact"], "submitted_at"
    )


def match_forms(
    users: DataFrame,
    forms: DataFrame,
    hours: int = MATCH_HOURS,
    time_zone: str = SHOP_ZONE,
) -> DataFrame:
    """Left-join users to forms with the same phone number submitted within ``hours`` of sign-up.

    Form timestamps are in local wall-clock time. The join key includes the sign-up day to reduce
    skew from the many accounts that share a placeholder number.
    """
    window_start = F.timestamp_add("HOUR", F.lit(-hours), "submitted_at")
    window_end = F.timestamp_add("HOUR", F.lit(hours), "submitted_at")
    signup_time = utc_to_local_time("created_at_user", time_zone)

    def to_epoch_day(timestamp: Column) -> Column:
        return F.unix_date(timestamp.cast("date"))

    forms_by_day = forms.withColumn(
        "day",
        F.explode(F.sequence(to_epoch_day(window_start), to_epoch_day(window_end))),
    )
    join_conditions = [
        normalize_phone_number("phone") == F.col("contact"),
        to_epoch_day(signup_time) == F.col("day"),
        signup_time.between(window_start, window_end),
    ]
    signups = users.select("_id", "created_at", "phone").toDF(
        "user_id", "created_at_user", "phone"
    )
    return signups.join(forms_by_day, join_conditions, "left").drop("day")


@job
def promo_contacts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return promoter forms with resubmissions merged into the earliest submission."""
    return merge_resubmissions(read_input(spark, input_dir, "promo_forms"))


@job
def first_promo_touch(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the first-touch promoter form for each phone number, including ties."""
    return get_earliest_forms(read_input(spark, input_dir, "promo_forms"))


@job
def promo_user_match(
    spark: SparkSession, input_dir: str, hours: int = MATCH_HOURS
) -> DataFrame:
    """Match users to their phone number's first form, if submitted within ``hours`` of sign-up."""
    users, forms = read_inputs(spark, input_dir, "shop_users", "promo_forms")
    return match_forms(users, get_earliest_forms(forms), hours).drop("contact")
