"""Event classification for push opens and the actions that can be attributed to them."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from appmarts.functions.events import (
    DEVICE_COL,
    EVENT_TIME_COL,
    has_device,
    is_event,
    get_event_param,
)
from appmarts.jobs import job
from appmarts.operators.sessions import session_id, build_session_index, with_sessions
from appmarts.plans.events.traffic import read_board_events
from appmarts.settings import BOARD, RUN_DATE, AppProfile

# Maps the after_push parameter to the push service name, spelt as the dashboards expect.
PUSH_SERVICES = {"1": "AppMetrica", "0": "OneSignal_"}

UTM_TAGS = ("utm_source", "utm_medium", "utm_campaign")
PUSH_TAGS = ("push_service", *UTM_TAGS)

ACTIONS = ("view_ad", "phone", "message", "new_ad")
CONTACT_ACTIONS = ("phone", "message")


def is_push(app: AppProfile = BOARD) -> Column:
    """Whether the event is a push open: a deep link with the push flag or the app's URL scheme."""
    from_push = (get_event_param("after_push") == "1") | get_event_param(
        "link"
    ).startswith(app.link_scheme)
    return is_event("deeplink") & F.coalesce(from_push, F.lit(False))


def push_tags() -> dict[str, Column]:
    """Return the column expressions that extract the ``PUSH_TAGS`` from a push open."""
    service_map = F.create_map(
        *[F.lit(item) for pair in PUSH_SERVICES.items() for item in pair]
    )
    service = F.try_element_at(service_map, get_event_param("after_push"))
    return {"push_service": service} | {tag: get_event_param(tag) for tag in UTM_TAGS}


def is_contact() -> Column:
    """Whether the event is a seller contact: a phone reveal or a message about an advert."""
    return is_event("phone_show") | _is_advert_message()


def action() -> Column:
    """Classify the event as one of the ``ACTIONS``, or null if none matches."""
    return (
        F.when(is_event("view_ad"), "view_ad")
        .when(is_event("phone_show"), "phone")
        .when(_is_advert_message(), "message")
        .when(is_event("new_advert_success"), "new_ad")
    )


def tag_events(events: DataFrame, app: AppProfile = BOARD) -> DataFrame:
    """Keep events with a device id and add ``is_push``, ``action`` and, on pushes, ``PUSH_TAGS``."""
    tags = [
        F.when(F.col("is_push"), tag).alias(name) for name, tag in push_tags().items()
    ]
    return (
        events.filter(has_device())
        .withColumn("is_push", is_push(app))
        .select(
            DEVICE_COL,
            EVENT_TIME_COL,
            "platform",
            action().alias("action"),
            "is_push",
            *tags
        )
    )


def extract_pushes_and_contacts(
    events: DataFrame, app: AppProfile = BOARD
) -> DataFrame:
    """Return deduplicated push opens and seller contacts, with source row counts in ``copies``."""
    return (
        tag_events(events.filter(is_push(app) | is_contact()), app)
        .groupBy(DEVICE_COL, EVENT_TIME_COL, "is_push", "push_service", "utm_campaign")
        .agg(F.count("*").alias("copies"))
    )


def _is_advert_message() -> Column:
    return is_event("message_send") & get_event_param("message_source").eqNullSafe(
        "advert"
    )


def _select_session_events(
    events: DataFrame, condition: Column, *columns: str
) -> DataFrame:
    session_index = build_session_index(events, BOARD.session_gap, BOARD.zone)
    sessionized = with_sessions(tag_events(events.filter(condition)), session_index)
    return sessionized.select(
        session_id(), DEVICE_COL, EVENT_TIME_COL, "platform", "local_date", *columns
    )


@job
def push_touches(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return every push open with its session, push service and campaign tags."""
    return _select_session_events(
        read_board_events(spark, input_dir, run_date), is_push(), *PUSH_TAGS
    )


@job
def action_events(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return every ad view, phone reveal, message to a seller and new ad, with its session."""
    events = read_board_events(spark, input_dir, run_date)
    actions = _select_session_events(events, action().isNotNull(), "action")
    return actions.withColumn("is_contact", F.col("action").isin(*CONTACT_ACTIONS))
