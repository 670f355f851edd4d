"""Calendar text and epoch conversions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CALENDAR_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_calendar_utc(text: Column | str) -> Column:
    """Timestamp of text shaped exactly 'yyyy-MM-dd HH:mm:ss', read as UTC.

    Any other shape (elapsed milliseconds, padded text, single-digit fields)
    or an impossible date or time gives null. The appended 'Z' names UTC,
    so the result does not depend on ``spark.sql.session.timeZone``; with
    the shape checked first, the built-in cast reads exactly this form.
    """
    text = _col(text)
    return F.when(text.rlike(CALENDAR_SHAPE), F.concat(text, F.lit("Z")).try_cast("timestamp"))


def utc_text(ts: Column | str) -> Column:
    """'yyyy-MM-dd HH:mm:ss' text of a timestamp in UTC, cut to the whole second.

    Built from epoch arithmetic and a date (which carries no time zone), so
    the text is the same whatever the session time zone is.
    """
    secs = F.unix_seconds(_col(ts))
    second_of_day = F.pmod(secs, F.lit(86400))
    day = ((secs - second_of_day) / 86400).cast("int")
    return F.format_string(
        "%s %02d:%02d:%02d",
        F.date_from_unix_date(day).cast("string"),
        (second_of_day / 3600).cast("int"),
        F.pmod((second_of_day / 60).cast("int"), F.lit(60)),
        F.pmod(second_of_day, F.lit(60)),
    )


def epoch_millis(ts: Column | str) -> Column:
    """Whole milliseconds since 1970-01-01 00:00:00 UTC."""
    return F.unix_millis(_col(ts))
