"""Date, time and clock functions as native Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import _col, try_cast, trim_ws

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def utc_wall_clock(ts: Column | str) -> Column:
    """UTC wall-clock time (TIMESTAMP_NTZ) of an instant, independent of the session time zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), F.expr(_EPOCH_NTZ))


def local_wall_clock(ts: Column | str, tz: str) -> Column:
    """Wall-clock time (TIMESTAMP_NTZ) of an instant in zone ``tz``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall_clock(ts))


def _ntz_micros(ntz: Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a TIMESTAMP_NTZ value."""
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), ntz)


_ISO = r"^\d{4}-\d{2}-\d{2}$"
_DMY = r"^\d{1,2}/\d{1,2}/\d{4}$"
_MDY = _DMY
_COMPACT = r"^\d{8}$"


def _parse(c: Column, regex: str, fmt: str) -> Column:
    return F.when(c.rlike(regex), F.try_to_timestamp(c, F.lit(fmt)).cast("timestamp_ntz").cast("date"))


def parse_date(c: Column | str, formats: tuple[str, ...] = ("iso", "dmy")) -> Column:
    """A date from trimmed text, trying the named forms in order; other text or impossible
    dates give NULL. Forms: ``iso`` yyyy-MM-dd, ``dmy`` d/M/yyyy, ``mdy`` M/d/yyyy,
    ``compact`` yyyyMMdd."""
    t = trim_ws(c)
    table = {
        "iso": (_ISO, "yyyy-MM-dd"),
        "dmy": (_DMY, "d/M/yyyy"),
        "mdy": (_MDY, "M/d/yyyy"),
        "compact": (_COMPACT, "yyyyMMdd"),
    }
    return F.coalesce(*[_parse(t, *table[f]) for f in formats])


# H:M, H:M:S, or H:M:S followed by more ':'-separated parts that are not read.
_CLOCK = r"^([+-]?[0-9]+):([+-]?[0-9]+)(?::([+-]?[0-9]+)(?::.*)?)?$"


def clock_parts(c: Column | str) -> Column:
    """Struct(h, m, s) of bigint from ``H:M[:S]`` text after trimming, NULL if it does not split
    into at least two integer parts (only the first three parts are read)."""
    t = trim_ws(c)
    h = try_cast(F.regexp_extract(t, _CLOCK, 1), "bigint")
    m = try_cast(F.regexp_extract(t, _CLOCK, 2), "bigint")
    s_txt = F.regexp_extract(t, _CLOCK, 3)
    s = F.when(s_txt == "", F.lit(0).cast("bigint")).otherwise(try_cast(s_txt, "bigint"))
    ok = t.rlike(_CLOCK) & h.isNotNull() & m.isNotNull() & s.isNotNull()
    return F.when(F.coalesce(ok, F.lit(False)), F.struct(h.alias("h"), m.alias("m"), s.alias("s")))


def normalize_clock(c: Column | str) -> Column:
    """Struct(text, day_offset): ``HH:MM:SS`` on a single-day clock and the number of days the
    hour passed. Text that does not read as a clock is kept trimmed with a NULL offset."""
    t = trim_ws(c)
    parts = clock_parts(c)
    text = F.format_string("%02d:%02d:%02d", F.pmod(parts["h"], F.lit(24)), parts["m"], parts["s"])
    offset = F.floor(parts["h"] / F.lit(24)).cast("int")
    return F.when(parts.isNull(), F.struct(t.alias("text"), F.lit(None).cast("int").alias("day_offset"))).otherwise(
        F.struct(text.alias("text"), offset.alias("day_offset"))
    )


def clock_seconds(c: Column | str) -> Column:
    """Seconds since midnight of the service day (``25:10:00`` is past 86,400), or NULL."""
    parts = clock_parts(c)
    return parts["h"] * 3600 + parts["m"] * 60 + parts["s"]


ISO_DT = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(Z|[+-]\d{2}:\d{2})?$"


def datetime_parts(c: Column | str, default_tz: str) -> Column:
    """Struct(date, clock_time, hour, instant) of ISO date-time text with an optional offset.

    The date, clock and hour are the written local part; ``instant`` applies the offset, or
    zone ``default_tz`` when the text has none. Other text gives NULL fields.
    """
    t = _col(c)
    ok = F.coalesce(t.rlike(ISO_DT), F.lit(False))
    d = F.regexp_extract(t, ISO_DT, 1)
    clock = F.regexp_extract(t, ISO_DT, 2)
    off = F.regexp_extract(t, ISO_DT, 3)
    local = F.concat(d, F.lit(" "), clock).try_cast("timestamp_ntz")
    zone = F.when(off == "", F.lit(default_tz)).when(off == "Z", F.lit("UTC")).otherwise(off)
    inst = from_wall_clock(local, zone)
    ok = ok & local.isNotNull()
    return F.struct(
        F.when(ok, local.cast("date")).alias("date"),
        F.when(ok, clock).alias("clock_time"),
        F.when(ok, F.hour(local)).alias("hour"),
        F.when(ok, inst).alias("instant"),
    )


def from_wall_clock(ntz: Column, zone: Column) -> Column:
    """The instant at which ``zone`` (a region id or ``+hh:mm`` offset) shows wall-clock ``ntz``."""
    utc_ntz = F.convert_timezone(zone, F.lit("UTC"), ntz)
    return F.timestamp_micros(_ntz_micros(utc_ntz))


def make_local_timestamp(d: Column | str, hour: Column | str) -> Column:
    """TIMESTAMP_NTZ of a date at ``hour``:00:00 when the hour is 0 to 23, else NULL."""
    d, hour = _col(d), _col(hour)
    ok = hour.between(0, 23)
    return F.when(ok & d.isNotNull(), F.timestamp_add("HOUR", hour, d.cast("timestamp_ntz")))


def _two_digits(x: Column) -> Column:
    """Decimal text of an integer, zero-padded to two digits (as ``%02d``)."""
    return F.when(x.between(0, 9), F.concat(F.lit("0"), x.cast("string"))).otherwise(x.cast("string"))


def with_clock(df, col: str, text: str, offset: str | None = None, seconds: str | None = None):
    """``df`` with the clock text of ``col`` normalised (see :func:`normalize_clock`) into
    column ``text``, and optionally its day offset and its seconds since the start of the
    service day (not wrapped).

    The text is trimmed and matched once per row in a projection of its own, and the parts
    are read from that single match. The results come out of a one-row generator, so a later
    filter on them stays above it instead of being pushed down with the whole parse inlined.
    """
    tmp_t, tmp_p = f"_{text}_trim", f"_{text}_parts"
    out = df.withColumn(tmp_t, trim_ws(F.col(col)))
    t = F.col(tmp_t)
    out = out.withColumn(tmp_p, F.when(t.rlike(_CLOCK), F.split(F.regexp_replace(t, _CLOCK, "$1:$2:$3"), ":")))
    p = F.col(tmp_p)
    h, m = try_cast(F.get(p, 0), "bigint"), try_cast(F.get(p, 1), "bigint")
    s = F.when(F.get(p, 2) == "", F.lit(0).cast("bigint")).otherwise(try_cast(F.get(p, 2), "bigint"))
    ok = F.coalesce(h.isNotNull() & m.isNotNull() & s.isNotNull(), F.lit(False))
    out = out.withColumn(tmp_p, F.when(ok, F.struct(h.alias("h"), m.alias("m"), s.alias("s"))))
    p = F.col(tmp_p)
    fields = [F.when(p.isNull(), t).otherwise(
        F.concat_ws(":", _two_digits(F.pmod(p["h"], F.lit(24))), _two_digits(p["m"]), _two_digits(p["s"]))).alias(text)]
    if offset:
        fields.append(F.when(p.isNotNull(), F.floor(p["h"] / F.lit(24)).cast("int")).alias(offset))
    if seconds:
        fields.append((p["h"] * 3600 + p["m"] * 60 + p["s"]).alias(seconds))
    keep = [c for c in df.columns if c not in {text, offset, seconds}]
    return out.select(*keep, F.inline(F.array(F.struct(*fields))))
