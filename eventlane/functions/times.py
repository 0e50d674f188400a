"""Event-time text: rendering it the way producers do, and reading it back."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd, a space or T, HH:mm:ss, an optional 1-6 digit fraction, and an
# optional zone: Z or +hh:mm / -hh:mm.
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$"
ZONE_SUFFIX = r"(Z|[+-]\d{2}:\d{2})$"


def event_time_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss.SSSSSS``, dropping an all-zero fraction the way
    Python's ``str(datetime)`` does. Null stays null."""
    text = F.date_format(ts, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return F.regexp_replace(text, r"\.000000$", "")


def parse_event_time(text: Column) -> Column:
    """Read free-form event-time text as a UTC timestamp.

    Accepts ``yyyy-MM-dd HH:mm:ss`` with an optional 1 to 6 digit fraction, a
    space or ``T`` between date and time, and surrounding blanks. A trailing
    ``Z`` or ``+hh:mm``/``-hh:mm`` converts to UTC; text without a zone is
    taken as UTC whatever the session time zone. Anything else, including
    impossible dates, gives null.
    """
    t = F.regexp_replace(text, r"^\s+|\s+$", "")
    zoned = F.when(t.rlike(ZONE_SUFFIX), t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(t.rlike(EVENT_TIME_PATTERN), zoned.try_cast("timestamp"))
