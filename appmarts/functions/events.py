"""Column helpers for the analytics export, where each event has a list of key/value parameters."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEVICE_COL = "user_pseudo_id"
EVENT_TIME_COL = "event_timestamp"


def get_event_param(key: str) -> Column:
    """Return the string value of the first parameter named ``key``, or null.

    A positional lookup, unlike a higher-order function, keeps the expression in codegen and lets
    the scan prune the integer values.
    """
    position = F.array_position("event_params.key", key).cast("int")
    return F.get("event_params.value.string_value", position - 1)


def is_event(*names: str) -> Column:
    """Return whether the event name is one of ``names``."""
    return F.col("event_name").isin(*names)


def has_device() -> Column:
    """Return whether the event has a non-null device ID."""
    return F.col(DEVICE_COL).isNotNull()
