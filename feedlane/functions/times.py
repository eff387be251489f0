"""Parsing of the zone-less time texts of the feeds.

The texts carry no zone.  Jobs run with a UTC session (see
``feedlane.session``), so a parsed value is that wall-clock time in UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

_STRICT_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_ISO_T_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_FRACTION_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]+\z"
_LENIENT_SHAPE = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.([0-9]+))?\z"


def strict_time(c: Column) -> Column:
    """Exactly 'yyyy-MM-dd HH:mm:ss' naming a real instant, else NULL.

    ISO 'T', fractional seconds, impossible dates (2021-02-30) and any other
    text give NULL; no error is raised whatever the ANSI setting.
    """
    return F.when(c.rlike(_STRICT_SHAPE), F.try_to_timestamp(c, F.lit(STRICT_TIME_FORMAT)))


def lenient_time(c: Column) -> Column:
    """'yyyy-MM-dd', a space or 'T', 'HH:mm:ss', an optional fraction.

    The form accepted from stream payloads.  Fractions finer than a
    microsecond are truncated.
    """
    day = F.regexp_extract(c, _LENIENT_SHAPE, 1)
    clock = F.regexp_extract(c, _LENIENT_SHAPE, 2)
    fraction = F.regexp_extract(c, _LENIENT_SHAPE, 4)
    whole = F.try_to_timestamp(F.concat(day, F.lit(" "), clock), F.lit(STRICT_TIME_FORMAT))
    micros = F.when(
        fraction == "", F.lit(0)
    ).otherwise(F.rpad(F.substring(fraction, 1, 6), 6, "0").cast("bigint"))
    return F.when(
        c.rlike(_LENIENT_SHAPE) & whole.isNotNull(),
        F.timestamp_micros(F.unix_micros(whole) + micros),
    )


def time_text_form(c: Column) -> Column:
    """Classify a time text: null, ok, iso_t, fraction, invalid_date or other."""
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(c.rlike(_STRICT_SHAPE) & strict_time(c).isNotNull(), F.lit("ok"))
        .when(c.rlike(_STRICT_SHAPE), F.lit("invalid_date"))
        .when(
            c.rlike(_ISO_T_SHAPE)
            & F.try_to_timestamp(F.regexp_replace(c, "T", " "), F.lit(STRICT_TIME_FORMAT)).isNotNull(),
            F.lit("iso_t"),
        )
        .when(
            c.rlike(_FRACTION_SHAPE)
            & F.try_to_timestamp(
                F.regexp_replace(F.regexp_replace(c, r"\.[0-9]+$", ""), "T", " "),
                F.lit(STRICT_TIME_FORMAT),
            ).isNotNull(),
            F.lit("fraction"),
        )
        .otherwise(F.lit("other"))
    )
