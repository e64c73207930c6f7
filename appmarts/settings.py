"""Business settings shared by several jobs. Jobs take them as default arguments."""

from dataclasses import dataclass
from datetime import date, timedelta

from appmarts.functions.dates import MINUTE

# The run date is always passed as an argument so that runs are reproducible.
RUN_DATE = date(2022, 1, 10)

# Date range of the RFM snapshots. The end date is exclusive.
SNAPSHOTS_START = date(2021, 10, 31)
SNAPSHOTS_END = date(2021, 12, 19)
LAST_SNAPSHOT = SNAPSHOTS_END - timedelta(days=1)

SHOP_ZONE = "Asia/Dubai"
WELCOME_PACK_ID = "5eed00000000000000c0ffee"

# A session allows 30 minutes of inactivity, counted in whole minutes, so it times out at 31.
SESSION_GAP = 31 * MINUTE


@dataclass(frozen=True)
class AppProfile:
    """Per-app settings for identifying production traffic, sessions and push links."""

    zone: str
    app_ids: tuple[str, ...]
    link_scheme: str
    first_shard: date
    platforms: tuple[str, ...] = ("ANDROID", "IOS")
    debug_marker: str = "debug"
    session_gap: int = SESSION_GAP


BOARD = AppProfile(
    zone="Asia/Almaty",
    app_ids=("example.board", "example.board.seller"),
    link_scheme="boardapp:",
    first_shard=date(2021, 2, 1),
)
