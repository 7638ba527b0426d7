"""Point parsing, coordinate repair and great-circle distance as native Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import _col, try_cast, trim_ws

EARTH_RADIUS_M = 6_371_000.0

_NUM = r"[+-]?(?:\d+\.?\d*|\.\d+)"
_JSON_NUM = r"-?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?"
WKT_POINT = rf"(?i)^POINT\s*\(\s*({_NUM})\s+({_NUM})\s*\)$"
LAT_LONG = rf"^\s*\(?\s*({_NUM})\s*,\s*({_NUM})\s*\)?\s*$"


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres (haversine, the inner term clamped to [0, 1])."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    a = F.least(F.greatest(a, F.lit(0.0)), F.lit(1.0))
    return F.lit(2 * radius) * F.asin(F.sqrt(a))


def parse_wkt_point(c: Column | str) -> Column:
    """Struct(lon, lat) of ``POINT (lon lat)`` text (any case, trimmed), else NULL fields."""
    t = trim_ws(c)
    ok = F.coalesce(t.rlike(WKT_POINT), F.lit(False))
    lon = try_cast(F.regexp_extract(t, WKT_POINT, 1), "double")
    lat = try_cast(F.regexp_extract(t, WKT_POINT, 2), "double")
    return F.struct(F.when(ok, lon).alias("lon"), F.when(ok, lat).alias("lat"))


def parse_lat_long(c: Column | str) -> Column:
    """Struct(lat, lon) of ``"lat, lon"`` text: the first decimal number, then the one after the
    comma (spaces allowed, optional parentheses); NULL fields when either is missing."""
    t = _col(c)
    ok = F.coalesce(t.rlike(LAT_LONG), F.lit(False))
    lat = try_cast(F.regexp_extract(t, LAT_LONG, 1), "double")
    lon = try_cast(F.regexp_extract(t, LAT_LONG, 2), "double")
    return F.struct(F.when(ok, lat).alias("lat"), F.when(ok, lon).alias("lon"))


def parse_loose_point(c: Column | str) -> Column:
    """Struct(lat, lon) of a point in loose JSON, else NULL fields.

    An object, in single or double quotes, has the longitude first in its ``coordinates``. A bare list
    has the latitude first, unless only the other order fits the ranges of both.
    """
    t = trim_ws(c)
    pair = rf"(?s)^\s*\[\s*({_JSON_NUM})\s*,\s*({_JSON_NUM})\s*(?:,.*)?\]\s*$"
    inner = F.when(t.rlike(r"(?s)^\{.*\}$"), F.from_json(t, "coordinates string")["coordinates"])

    def numbers(text: Column) -> tuple[Column, Column]:
        return tuple(try_cast(F.regexp_extract(text, pair, k), "double") for k in (1, 2))

    (lon, lat), (a, b) = numbers(inner), numbers(t)
    named = lon.isNotNull() & lat.isNotNull()
    as_read = (F.abs(a) <= 90) & (F.abs(b) <= 180)
    swapped = (F.abs(b) <= 90) & (F.abs(a) <= 180)
    return F.struct(
        F.when(named, lat).when(as_read, a).when(swapped, b).alias("lat"),
        F.when(named, lon).when(as_read, b).when(swapped, a).alias("lon"),
    )


def repair_coordinate(c: Column | str, int_digits: int, limit: float) -> Column:
    """A coordinate from text with decimal commas or grouped digits.

    With at most one separator (``.`` or ``,``) it is the decimal point; with more, all are
    removed and the point goes after ``int_digits`` integer digits (a leading minus is kept).
    NULL when the result is not a number or its absolute value exceeds ``limit``.
    """
    t = trim_ws(c)
    neg = t.startswith("-")
    body = F.regexp_replace(t, r"^[-+]", "")
    n_sep = F.regexp_count(body, F.lit(r"[.,]"))
    one = F.translate(body, ",", ".")
    digits = F.regexp_replace(body, r"[.,]", "")
    many = F.concat(F.substring(digits, 1, int_digits), F.lit("."), F.substring(digits, int_digits + 1, 1_000_000))
    text = F.when(n_sep <= 1, one).otherwise(many)
    ok = text.rlike(r"^(\d+\.?\d*|\.\d+)$")
    num = F.when(ok, try_cast(text, "double"))
    num = F.when(neg, -num).otherwise(num)
    return F.when(F.abs(num) <= F.lit(limit), num)


def to_number(c: Column | str, kind: str = "double", scale: float | None = None, modulo: float | None = None) -> Column:
    """Text or number cast to ``bigint``, ``double`` or a ``decimal(p,s)`` type; a value that
    does not parse is NULL. ``scale`` multiplies and ``modulo`` wraps the result."""
    out = try_cast(c, kind)
    if scale is not None:
        out = out * F.lit(scale)
    if modulo is not None:
        out = F.pmod(out, F.lit(modulo))
    return out
