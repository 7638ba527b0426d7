"""Entity tables: one flat row per instance, one value per optional property.

All properties come from one scan of the triple table, grouped by subject with conditional
aggregates (``min(when(p == x, o))``), instead of one left join per property.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import try_cast

from ..functions.iri import kb_id_from_iri
from ..terms import GEO_LAT, GEO_LONG, ONT, OWL_SAMEAS, RDFS_LABEL
from .graph import typed_instances

INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_POINT_TEXT = r"^[+-]?([0-9]+\.[0-9]*|\.[0-9]+)$"


def _when_p(p: str, value: Column, extra: Column | None = None) -> Column:
    cond = F.col("p") == p
    if extra is not None:
        cond = cond & extra
    return F.when(cond, value)


def label_by_language(langs: tuple[str, ...] = ("es", "en")) -> list[Column]:
    """Aggregates for the smallest rdfs:label per preferred language and overall."""
    lit = F.col("o_kind") == "literal"
    aggs = [F.min(_when_p(RDFS_LABEL, F.col("o"), lit & (F.col("o_lang") == lg))).alias(f"_label_{lg}") for lg in langs]
    aggs.append(F.min(_when_p(RDFS_LABEL, F.col("o"), lit)).alias("_label_any"))
    return aggs


def preferred_label_column(langs: tuple[str, ...] = ("es", "en")) -> Column:
    return F.coalesce(*[F.col(f"_label_{lg}") for lg in langs], F.col("_label_any"))


def facility_table(g: DataFrame, facility_class: str = ONT + "Facility") -> DataFrame:
    """One typed row per facility (instances of ``facility_class`` and its subclasses).

    label: smallest rdfs:label tagged es, else en, else any; kind: local part of the smallest
    facility class it is typed with; capacity: smallest integer ``ont:capacity``; lat, lon:
    smallest geo values written as decimals with a point; neighbourhood: smallest IRI object
    of ``ont:partOf``; homepage: smallest ``ont:homepage``; kb_id: smallest catalogue id
    recovered from its owl:sameAs IRIs.
    """
    typed = typed_instances(g, facility_class)
    fac = typed.groupBy("s").agg(F.min("cls").alias("_cls"))
    props = [RDFS_LABEL, ONT + "capacity", GEO_LAT, GEO_LONG, ONT + "partOf", ONT + "homepage", OWL_SAMEAS]
    rel = g.filter(F.col("p").isin(props)).join(fac.select("s"), "s", "left_semi")
    o = F.col("o")
    vals = rel.groupBy("s").agg(
        *label_by_language(),
        F.min(_when_p(ONT + "capacity", try_cast(o, "bigint"), o.rlike(INTEGER_TEXT))).alias("capacity"),
        F.min(_when_p(GEO_LAT, try_cast(o, "double"), o.rlike(DECIMAL_POINT_TEXT))).alias("lat"),
        F.min(_when_p(GEO_LONG, try_cast(o, "double"), o.rlike(DECIMAL_POINT_TEXT))).alias("lon"),
        F.min(_when_p(ONT + "partOf", o, F.col("o_kind") == "iri")).alias("neighbourhood"),
        F.min(_when_p(ONT + "homepage", o)).alias("homepage"),
        F.min(_when_p(OWL_SAMEAS, kb_id_from_iri(o), F.col("o_kind") == "iri")).alias("kb_id"),
    )
    out = fac.join(vals, "s", "left")
    return out.select(
        F.col("s").alias("facility"),
        preferred_label_column().alias("label"),
        F.substring_index(F.col("_cls"), "#", -1).alias("kind"),
        "capacity", "lat", "lon", "neighbourhood", "homepage", "kb_id",
    )
