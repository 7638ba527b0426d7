"""Typed comparisons of graph terms, with errors.

A comparison is true, false or an error: an unbound operand, a term that is no number and a number
whose text is not valid for its datatype cannot be compared. An error is NULL here, and Spark's
logic does the rest: ``~`` of an error is an error, ``|`` is true if either side is true, ``&`` is
false if either side is false, and ``where`` drops rows that end in an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..terms import XSD, XSD_DECIMAL, XSD_DOUBLE, XSD_INTEGER
from .text import try_cast

XSD_FLOAT = XSD + "float"

_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_FLOATING = r"^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?INF|NaN)$"


def number(text: Column, kind: Column, datatype: Column) -> Column:
    """The number that a term stands for, as ``struct<exact decimal, near double>``, or NULL.

    ``exact`` is set for integers and decimals within 38 digits, 18 of them after the point.
    """
    valid = (
        F.when(datatype == XSD_INTEGER, text.rlike(_INTEGER))
        .when(datatype == XSD_DECIMAL, text.rlike(_DECIMAL))
        .when(datatype.isin(XSD_FLOAT, XSD_DOUBLE), text.rlike(_FLOATING))
    )
    spelled = F.regexp_replace(text, "INF$", "Infinity")
    near = F.when(datatype == XSD_FLOAT, try_cast(spelled, "float").cast("double")).otherwise(try_cast(spelled, "double"))
    digits = F.length(F.regexp_extract(text, r"\.([0-9]*?)0*$", 1))
    exact = F.when(datatype.isin(XSD_INTEGER, XSD_DECIMAL) & (digits <= 18), try_cast(text, "decimal(38,18)"))
    return F.when((kind == "literal") & valid, F.struct(exact.alias("exact"), near.alias("near")))


def term_number(name: str) -> Column:
    """The number bound to a variable of a binding table that was made with whole terms."""
    return number(F.col(name), F.col(f"{name}_kind"), F.col(f"{name}_dt"))


def plain_number(value: int | float) -> Column:
    """A constant to compare with."""
    exact = F.lit(repr(value)).try_cast("decimal(38,18)")
    return F.struct(exact.alias("exact"), F.lit(float(value)).alias("near"))


def compare(left: Column, operator: str, right: Column) -> Column:
    """Compare two numbers by value (``=``, ``!=``, ``<``, ``<=``, ``>`` or ``>=``), whatever their
    datatypes; NULL if either is missing. NaN differs from every number, itself included."""
    tests = {
        "=": lambda a, b: a == b, "!=": lambda a, b: a != b, "<": lambda a, b: a < b,
        "<=": lambda a, b: a <= b, ">": lambda a, b: a > b, ">=": lambda a, b: a >= b,
    }
    test = tests[operator]
    both_exact = left["exact"].isNotNull() & right["exact"].isNotNull()
    undefined = F.isnan(left["near"]) | F.isnan(right["near"])
    result = (
        F.when(both_exact, test(left["exact"], right["exact"]))
        .when(undefined, F.lit(operator == "!="))
        .otherwise(test(left["near"], right["near"]))
    )
    return F.when(left.isNotNull() & right.isNotNull(), result)
