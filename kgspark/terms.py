"""The triple table and the vocabulary IRIs the jobs use.

A graph is a DataFrame with six non-null string columns::

    s, p, o, o_kind, o_dt, o_lang

``o_kind`` is ``iri``, ``bnode`` or ``literal``. ``o_dt`` is the datatype IRI of a literal
(``xsd:string`` for a plain one) and ``''`` otherwise; ``o_lang`` is the lower-cased language
tag of a literal and ``''`` otherwise. Using ``''`` rather than NULL lets ordinary equality
joins and ``distinct`` compare whole terms. Blank-node labels start with ``_:``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TRIPLE_COLUMNS = ["s", "p", "o", "o_kind", "o_dt", "o_lang"]
TRIPLE_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in TRIPLE_COLUMNS])

# Namespaces of the W3C vocabularies and of the city graph.
RDF = "http://www.w3.org/1999/02/22-rdf-syntax-ns#"
RDFS = "http://www.w3.org/2000/01/rdf-schema#"
OWL = "http://www.w3.org/2002/07/owl#"
XSD = "http://www.w3.org/2001/XMLSchema#"
FOAF = "http://xmlns.com/foaf/0.1/"
GEO = "http://www.w3.org/2003/01/geo/wgs84_pos#"
SOSA = "http://www.w3.org/ns/sosa/"
ONT = "http://data.example.org/ontology#"
RES = "http://data.example.org/resource/"
KB_ENTITY = "http://kb.example.net/entity/"

RDF_TYPE = RDF + "type"
RDFS_LABEL = RDFS + "label"
RDFS_COMMENT = RDFS + "comment"
RDFS_SUBCLASS = RDFS + "subClassOf"
RDFS_SUBPROPERTY = RDFS + "subPropertyOf"
RDFS_DOMAIN = RDFS + "domain"
RDFS_RANGE = RDFS + "range"
OWL_CLASS = OWL + "Class"
OWL_SAMEAS = OWL + "sameAs"
OWL_INVERSE = OWL + "inverseOf"
OWL_DISJOINT = OWL + "disjointWith"
OWL_FUNCTIONAL = OWL + "FunctionalProperty"
OWL_OBJECT_PROPERTY = OWL + "ObjectProperty"
XSD_STRING = XSD + "string"
XSD_INTEGER = XSD + "integer"
XSD_DECIMAL = XSD + "decimal"
XSD_DOUBLE = XSD + "double"
XSD_DATETIME = XSD + "dateTime"
GEO_LAT = GEO + "lat"
GEO_LONG = GEO + "long"

# Prefixes used when writing Turtle, RDF/XML and JSON-LD.
DEFAULT_PREFIXES = {
    "rdf": RDF,
    "rdfs": RDFS,
    "owl": OWL,
    "xsd": XSD,
    "foaf": FOAF,
    "geo": GEO,
    "ont": ONT,
    "res": RES,
}


def iri_triple(s: Column, p: Column | str, o: Column) -> Column:
    """A struct for one triple whose object is an IRI (or a blank node if it starts with ``_:``)."""
    p = F.lit(p) if isinstance(p, str) else p
    kind = F.when(o.startswith("_:"), F.lit("bnode")).otherwise(F.lit("iri"))
    return F.struct(
        s.alias("s"), p.alias("p"), o.alias("o"), kind.alias("o_kind"),
        F.lit("").alias("o_dt"), F.lit("").alias("o_lang"),
    )


def literal_triple(s: Column, p: Column | str, o: Column, dt: str = XSD_STRING, lang: str = "") -> Column:
    """A struct for one triple whose object is a literal."""
    p = F.lit(p) if isinstance(p, str) else p
    return F.struct(
        s.alias("s"), p.alias("p"), o.alias("o"), F.lit("literal").alias("o_kind"),
        F.lit("" if lang else dt).alias("o_dt"), F.lit(lang.lower()).alias("o_lang"),
    )


def explode_triples(df: DataFrame, triples: list[Column]) -> DataFrame:
    """One output row per non-null triple struct, in triple table form.

    A triple whose object is NULL is dropped, so a missing value gives no triple.
    """
    arr = F.filter(F.array(*triples), lambda t: t["o"].isNotNull() & t["s"].isNotNull())
    return df.select(F.inline(arr)).select(*TRIPLE_COLUMNS)


def empty_graph(spark) -> DataFrame:
    return spark.createDataFrame([], TRIPLE_SCHEMA)


def json_field(c: Column, path: str) -> Column:
    """A nested field or array element of JSON text (``$.a.b[0]``), else NULL."""
    return F.get_json_object(c, path)


def term_str(o: Column) -> Column:
    """The lexical form of a term (``STR``)."""
    return o


def term_lang(o_lang: Column) -> Column:
    """The language tag of a literal, ``''`` if it has none (``LANG``)."""
    return F.coalesce(o_lang, F.lit(""))


def is_iri(o_kind: Column) -> Column:
    """Whether a term is an IRI (``isIRI``); NULL for an unbound term."""
    return o_kind == F.lit("iri")


def bound(c: Column) -> Column:
    """Whether a variable is bound (``BOUND``)."""
    return c.isNotNull()
