"""IRI building and reading, and lexical forms of typed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import _col


def iri_encode(c: Column | str) -> Column:
    """UTF-8 percent-encoding keeping only A-Z a-z 0-9 - . _ ~ (a space becomes %20).

    ``url_encode`` follows HTML form rules, so its ``+`` for a space, its unencoded ``*`` and
    its encoded ``~`` are repaired afterwards.
    """
    enc = F.url_encode(_col(c))
    enc = F.replace(enc, F.lit("+"), F.lit("%20"))
    enc = F.replace(enc, F.lit("*"), F.lit("%2A"))
    return F.replace(enc, F.lit("%7E"), F.lit("~"))


def local_name(c: Column | str) -> Column:
    """Text after the last ``#`` (or else the last ``/``), percent-decoded as UTF-8.

    A ``+`` is kept; a malformed escape or bytes that are not UTF-8 leave the segment as it is.
    """
    c = _col(c)
    seg = F.when(c.contains("#"), F.substring_index(c, "#", -1)).otherwise(F.substring_index(c, "/", -1))
    decoded = F.try_url_decode(F.replace(seg, F.lit("+"), F.lit("%2B")))
    bad = decoded.isNull() | (decoded.contains("�") & ~seg.contains("�"))
    return F.when(seg.isNull(), F.lit(None)).when(bad, seg).otherwise(decoded)


KB_HOST_PATTERN = r"^https?://(www\.)?kb\.example\.net(/[^?#]*)?/(E[0-9]{6})$"


def kb_id_from_iri(iri: Column | str, pattern: str = KB_HOST_PATTERN) -> Column:
    """The catalogue id in the last path segment of any spelling of a catalogue IRI, else NULL."""
    iri = _col(iri)
    got = F.regexp_extract(iri, pattern, 3)
    return F.when(iri.rlike(pattern), got)


def double_text(c: Column | str) -> Column:
    """Shortest round-trip decimal text of a double, without an exponent.

    Text such as 1.25E7 or 1.0E-4 is written out by moving the decimal point among its digits,
    so no digit is lost; whole numbers keep one fractional digit, as in ``10000000.0``.
    """
    text = _col(c).cast("string")
    form = r"^(-?)(\d)\.(\d+)E(-?\d+)$"
    sign, exponent = F.regexp_extract(text, form, 1), F.regexp_extract(text, form, 4).try_cast("int")
    fraction = F.regexp_extract(text, form, 3)
    digits = F.concat(F.regexp_extract(text, form, 2), F.when(fraction == "0", "").otherwise(fraction))
    whole = exponent + 1
    moved = (
        F.when(exponent < 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -whole), digits))
        .when(F.length(digits) <= whole, F.concat(F.rpad(digits, whole, "0"), F.lit(".0")))
        .otherwise(F.concat(F.left(digits, whole), F.lit("."), F.substring(digits, whole + 1, F.length(digits))))
    )
    return F.when(text.rlike(form), F.concat(sign, moved)).otherwise(text)


def xsd_datetime_micros(c: Column | str) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.ffffffZ`` text of a timestamp in UTC."""
    from .dates import utc_wall_clock

    return F.date_format(utc_wall_clock(c), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
