"""Date string validation.

Tip dates are free text. A date is valid only when it is exactly
``YYYY-MM-DD`` and names a real calendar day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
ISO_DAY_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
SLASHED_DAY = r"^[0-9]{4}/[0-9]{2}/[0-9]{2}$"


def _try_date(c: Column, fmt: str) -> Column:
    return F.call_function("try_to_date", c, F.lit(fmt))


def valid_date(c: Column) -> Column:
    """The date named by an exact ``YYYY-MM-DD`` string, else null."""
    return F.when(c.rlike(ISO_DAY), _try_date(c, "yyyy-MM-dd"))


def date_form(c: Column) -> Column:
    """Classify a date string: null, empty, iso, iso_with_time, slashes or other."""
    with_time = F.when(c.rlike(ISO_DAY_TIME), _try_date(F.substring(c, 1, 10), "yyyy-MM-dd"))
    with_time_ok = with_time.isNotNull() & F.call_function(
        "try_to_timestamp", c, F.lit("yyyy-MM-dd HH:mm:ss")
    ).isNotNull()
    slashed = F.when(c.rlike(SLASHED_DAY), _try_date(c, "yyyy/MM/dd"))
    return (
        F.when(c.isNull(), "null")
        .when(F.length(c) == 0, "empty")
        .when(valid_date(c).isNotNull(), "iso")
        .when(with_time_ok, "iso_with_time")
        .when(slashed.isNotNull(), "slashes")
        .otherwise("other")
    )


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int"))
