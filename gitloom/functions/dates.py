"""Commit dates as RFC 3339 strings in the commit's own offset.

The string is computed from integers only (days since the epoch plus seconds of
the day), so it does not depend on the session time zone.
"""

from __future__ import annotations

import math
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rfc3339(epoch_seconds: Column | str, offset_minutes: Column | str) -> Column:
    """``YYYY-MM-DDTHH:MM:SS+HH:MM`` for an instant shown at a fixed offset.

    A zero offset is written ``+00:00``; ``0`` at ``-30`` minutes gives
    ``1969-12-31T23:30:00-00:30``.
    """
    e = _col(epoch_seconds).cast("bigint")
    o = _col(offset_minutes).cast("bigint")
    local = e + o * F.lit(60)
    secs = F.pmod(local, F.lit(86400))
    day = ((local - secs) / F.lit(86400)).cast("int")
    date_part = F.date_from_unix_date(day).cast("string")
    time_part = F.format_string(
        "%02d:%02d:%02d",
        (secs / 3600).cast("int"),
        (F.pmod(secs, F.lit(3600)) / 60).cast("int"),
        F.pmod(secs, F.lit(60)).cast("int"),
    )
    absolute = F.abs(o)
    zone = F.concat(
        F.when(o < 0, F.lit("-")).otherwise(F.lit("+")),
        F.format_string("%02d:%02d", (absolute / 60).cast("int"), F.pmod(absolute, F.lit(60)).cast("int")),
    )
    return F.concat(date_part, F.lit("T"), time_part, zone)


def epoch(instant: datetime) -> int:
    """First whole second since the epoch that is not before ``instant``; a naive datetime is read as UTC."""
    if instant.tzinfo is None:
        instant = instant.replace(tzinfo=timezone.utc)
    return math.ceil(instant.timestamp())
