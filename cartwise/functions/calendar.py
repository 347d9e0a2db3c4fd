"""Calendar derivations of a wall-clock timestamp: meal time, peak, season, festival.

All are plain ``when`` chains over ``hour``/``month``/``dayofmonth`` so Catalyst
constant-folds and code-generates them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartwise import config
from cartwise.functions.columns import col_of, lookup

# Festival windows (month, first day, last day), inclusive.
FESTIVALS = [
    ("diwali", 10, 20, 25),
    ("holi", 3, 20, 25),
    ("eid", 4, 10, 15),
    ("christmas", 12, 24, 31),
    ("new_year", 1, 1, 3),
]


def meal_time(hour: str | Column) -> Column:
    """6-10 breakfast, 11-14 lunch, 15-17 snack, 18-22 dinner, else late_night."""
    h = col_of(hour)
    return (
        F.when(h.isNull(), F.lit(None).cast("string"))
        .when(h.between(6, 10), "breakfast")
        .when(h.between(11, 14), "lunch")
        .when(h.between(15, 17), "snack")
        .when(h.between(18, 22), "dinner")
        .otherwise("late_night")
    )


def is_peak_hour(hour: str | Column) -> Column:
    h = col_of(hour)
    return h.between(12, 14) | h.between(19, 21)


def weekday(ts: str | Column) -> Column:
    """Monday 0 ... Sunday 6."""
    return F.weekday(col_of(ts))


def season(ts: str | Column) -> Column:
    m = F.month(col_of(ts))
    return (
        F.when(m.isNull(), F.lit(None).cast("string"))
        .when(m.between(4, 6), "summer")
        .when(m.between(7, 9), "monsoon")
        .when(m.between(10, 11), "festival")
        .otherwise("winter")
    )


def festival(ts: str | Column) -> Column:
    t = col_of(ts)
    m, d = F.month(t), F.dayofmonth(t)
    expr = F.when(t.isNull(), F.lit(None).cast("string"))
    for name, month, first, last in FESTIVALS:
        expr = expr.when((m == month) & d.between(first, last), name)
    return expr.otherwise("none")


def wall_micros(ts: str | Column) -> Column:
    """Microseconds of a wall-clock timestamp since 1970, whatever the session's time zone."""
    t = col_of(ts)
    seconds = F.unix_date(F.to_date(t)).cast("long") * 86400 + F.hour(t) * 3600 + F.minute(t) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), t) * 1_000_000).cast("long")


def calendar_columns(ts: str | Column) -> dict[str, Column]:
    """Derived calendar columns of a timestamp; all null when it is null."""
    t = col_of(ts)
    hour = F.hour(t)
    wd = weekday(t)
    return {
        "order_date": F.to_date(t),
        "hour": hour,
        "weekday": wd,
        "is_weekend": wd >= 5,
        "meal_time": meal_time(hour),
        "is_peak_hour": is_peak_hour(hour),
        "season": season(t),
        "festival": festival(t),
    }


def cyclic(value: Column, period: int) -> tuple[Column, Column]:
    angle = F.lit(2 * math.pi) * value / F.lit(float(period))
    return F.sin(angle), F.cos(angle)


def context_codes(hour: Column, wd: Column, meal: Column, seas: Column, fest: Column,
                  weekend: Column, peak: Column) -> dict[str, Column]:
    """The numeric context features from calendar parts; null parts give the defaults."""
    hour_sin, hour_cos = cyclic(hour, 24)
    dow_sin, dow_cos = cyclic(wd, 7)
    return {
        "meal_time_enc": lookup(meal, config.MEAL_TIME_CODES, config.MEAL_TIME_DEFAULT).cast("int"),
        "season_enc": lookup(seas, config.SEASON_CODES, config.SEASON_DEFAULT).cast("int"),
        "hour_sin": F.coalesce(hour_sin, F.lit(0.0)),
        "hour_cos": F.coalesce(hour_cos, F.lit(0.0)),
        "dow_sin": F.coalesce(dow_sin, F.lit(0.0)),
        "dow_cos": F.coalesce(dow_cos, F.lit(0.0)),
        "is_festival": F.when(fest.isNotNull() & (fest != "none"), 1).otherwise(0),
        "is_weekend": F.coalesce(weekend.cast("int"), F.lit(0)),
        "is_peak_hour": F.coalesce(peak.cast("int"), F.lit(0)),
    }


def parse_local_time(s: str | Column) -> Column:
    """ISO local date-time text to TIMESTAMP_NTZ; a trailing zone offset is ignored.

    Text without a full date and time gives null, never an error.
    """
    stripped = F.regexp_replace(
        F.trim(col_of(s)), r"^(.*[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)(Z|[+-]\d{2}(:?\d{2})?)$", "$1"
    )
    return F.when(stripped.rlike(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}"), stripped.try_cast("timestamp_ntz"))
