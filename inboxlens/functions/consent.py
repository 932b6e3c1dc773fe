"""Parsing of the marketing-consent time text of profiles.

The export writes ``consent_timestamp`` as ISO-8601 text: mostly with an offset
(``+07:00``), sometimes ``Z``, with or without fractions, sometimes without a
zone, and occasionally a bare year or junk. A value is accepted only with a
full date; the time and the zone are optional. Text without a zone is read as
wall-clock time in the report zone. Everything else gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full date, then optionally a time (HH:mm, HH:mm:ss or HH:mm:ss.fraction) with an optional zone.
ISO_INSTANT = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2})(:[0-9]{2}(?:\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?$"


def parse_consent_time(text: Column, zone: str) -> Column:
    """The instant named by ``text``; zoneless text is wall-clock time in ``zone``.

    The text is first reshaped to ``yyyy-MM-ddTHH:mm:ss[.f]`` and then given an
    explicit zone (its own offset, or the region id of ``zone``), so the result
    never depends on the session time zone.
    """
    shaped = text.rlike(ISO_INSTANT)
    day = F.regexp_extract(text, ISO_INSTANT, 1)
    hour_minute = F.regexp_extract(text, ISO_INSTANT, 2)
    seconds = F.regexp_extract(text, ISO_INSTANT, 3)
    offset = F.regexp_extract(text, ISO_INSTANT, 4)
    clock = F.concat(
        F.when(hour_minute == "", F.lit("00:00")).otherwise(hour_minute),
        F.when(seconds == "", F.lit(":00")).otherwise(seconds),
    )
    zoned = F.concat(day, F.lit("T"), clock, F.when(offset == "", F.lit(" " + zone)).otherwise(offset))
    return F.when(shaped, zoned.try_cast("timestamp"))


def marketing(profiles_col: str = "subscriptions") -> Column:
    """The ``subscriptions.email.marketing`` record of a profile row (null when any level is null)."""
    return F.col(profiles_col).getField("email").getField("marketing")
