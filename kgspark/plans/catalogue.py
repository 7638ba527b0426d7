"""Jobs over the external entity catalogue (``kb_entities``): labels, claims, lookups and
linking of local records to catalogue entities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import read_table
from ..functions.text import classify_keywords, fold, trim_ws, try_cast, with_scheme
from ..operators.recipe import mass_edit

CLAIMS_SCHEMA = "map<string, array<struct<value: string, year: string>>>"

# Category rules for catalogue names, in priority order (keywords are matched on the
# lower-cased, accent-free name).
CATEGORY_RULES = [
    ("education", ["colegio", "escuela", "instituto"]),
    ("culture", ["museo", "biblioteca"]),
    ("sport", ["polideportivo"]),
    ("health", ["salud"]),
    ("transport", ["intercambiador", "estacion", "parada"]),
]


def kb(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "kb_entities")


def preferred_labels_of(entities: DataFrame, lang: str = "es") -> DataFrame:
    """(id, label, lang_used): the label in ``lang``, else English, else the smallest language
    key with a value."""
    labels = F.col("labels")
    want = F.try_element_at(labels, F.lit(lang))["value"]
    en = F.try_element_at(labels, F.lit("en"))["value"]
    present = F.filter(F.map_entries(labels), lambda e: e["value"]["value"].isNotNull())
    first = F.array_min(present)
    label = F.coalesce(want, en, first["value"]["value"])
    used = F.when(want.isNotNull(), F.lit(lang)).when(en.isNotNull(), F.lit("en")).otherwise(first["key"])
    return entities.select("id", label.alias("label"), F.when(label.isNotNull(), used).alias("lang_used"))


def preferred_labels(spark: SparkSession, root: str, lang: str = "es") -> DataFrame:
    """Each catalogue entity's label in ``lang``, else English, else any language."""
    return preferred_labels_of(kb(spark, root), lang)


def _claims(c="claims"):
    return F.from_json(F.col(c), CLAIMS_SCHEMA)


def _first_value(claims, prop: str):
    return F.try_element_at(F.try_element_at(claims, F.lit(prop)), F.lit(1))["value"]


def claim_values(prop: str):
    """All values of one claim of a catalogue entity, in list order."""
    return F.transform(F.try_element_at(_claims(), F.lit(prop)), lambda c: c["value"])


def extract_claims_of(entities: DataFrame, lang: str = "es") -> DataFrame:
    """(id, inception, image, website, located_in_labels) from the JSON claims."""
    parsed = entities.select("id", _claims().alias("_c"))
    firsts = parsed.select(
        "id",
        _first_value(F.col("_c"), "inception").alias("inception"),
        _first_value(F.col("_c"), "image").alias("image"),
        _first_value(F.col("_c"), "website").alias("website"),
    )
    refs = parsed.select("id", F.posexplode(F.try_element_at(F.col("_c"), F.lit("located_in"))).alias("_pos", "_e")).select(
        "id", "_pos", F.col("_e")["value"].alias("_ref"))
    labels = preferred_labels_of(entities, lang).select(F.col("id").alias("_ref"), F.col("label").alias("_lab"))
    named = refs.join(labels, "_ref", "left").select("id", "_pos", F.coalesce("_lab", "_ref").alias("_label"))
    lists = named.filter(F.col("_label").isNotNull()).groupBy("id").agg(
        F.array_distinct(F.transform(F.array_sort(F.collect_list(F.struct("_pos", "_label"))), lambda x: x["_label"])).alias(
            "located_in_labels"))
    return firsts.join(lists, "id", "left").select(
        "id", "inception", "image", "website",
        F.coalesce(F.col("located_in_labels"), F.array().cast("array<string>")).alias("located_in_labels"))


def extract_claims(spark: SparkSession, root: str) -> DataFrame:
    """First inception, image and website values and the labels of the places each entity lies in."""
    return extract_claims_of(kb(spark, root))


def latest_population_of(entities: DataFrame) -> DataFrame:
    """(id, population, year): the integer population value with the latest year; undated
    values rank after dated ones; ties go to the first in list order."""
    parsed = entities.select("id", F.posexplode(F.try_element_at(_claims(), F.lit("population"))).alias("_pos", "_e"))
    vals = parsed.select(
        "id", "_pos", F.col("_e")["value"].alias("_v"),
        F.when(F.col("_e")["year"].rlike(r"^[+-]?[0-9]+$"), try_cast(F.col("_e")["year"], "int")).alias("_y"),
    ).filter(F.col("_v").rlike(r"^[+-]?[0-9]+$"))
    key = F.struct(F.col("_y").isNull().alias("a"), (-F.col("_y")).alias("b"), F.col("_pos").alias("c"))
    best = vals.groupBy("id").agg(F.min_by(F.struct("_v", "_y"), key).alias("_b"))
    return best.select("id", try_cast(F.col("_b._v"), "bigint").alias("population"), F.col("_b._y").alias("year"))


def latest_population(spark: SparkSession, root: str) -> DataFrame:
    """Each catalogue entity's population figure with the latest year."""
    return latest_population_of(kb(spark, root))


def classify_entities(spark: SparkSession, root: str) -> DataFrame:
    """The first category whose keyword occurs in the entity's folded name, else ``other``."""
    return kb(spark, root).select("id", classify_keywords(F.col("name"), CATEGORY_RULES, "other").alias("category"))


def format_contact(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue web addresses with a scheme added where they lack one."""
    w = extract_claims_of(kb(spark, root)).select("id", "website")
    site = F.col("website")
    return w.select("id", F.when(site != "", with_scheme(site)).alias("website"))


def stop_name_values(spark: SparkSession, root: str) -> DataFrame:
    """Distinct trimmed, non-empty stop names (column ``value``)."""
    stops = read_table(spark, root, "stops")
    v = trim_ws(F.col("stop_name"))
    return stops.select(v.alias("value")).filter(F.col("value").isNotNull() & (F.col("value") != "")).distinct()


def lookup_entity(spark: SparkSession, root: str) -> DataFrame:
    """First catalogue hit for each stop name: exact (lower-cased) before prefix, smallest id.

    Both kinds of hit are equi-joins: names are grouped by their lower-cased text, and by each
    of their lower-cased prefixes, keeping the smallest id per key, before the join; so a
    common prefix is one row, never a hot key.
    """
    values = stop_name_values(spark, root).withColumn("_k", F.lower("value"))
    ents = kb(spark, root).select("id", "name", F.lower("name").alias("_n")).filter(F.col("_n").isNotNull())
    exact = ents.groupBy(F.col("_n").alias("_k")).agg(F.min(F.struct("id", "name")).alias("_exact"))
    prefixes = ents.select(
        "id", "name",
        F.explode(F.transform(F.sequence(F.lit(1), F.greatest(F.length("_n"), F.lit(1))), lambda i: F.substring("_n", 1, i))).alias("_k"),
    ).filter(F.length("_k") > 0)
    prefix = prefixes.groupBy("_k").agg(F.min(F.struct("id", "name")).alias("_prefix"))
    hit = values.join(exact, "_k", "left").join(prefix, "_k", "left")
    best = F.coalesce(F.col("_exact"), F.col("_prefix"))
    kind = F.when(F.col("_exact").isNotNull(), "exact").when(F.col("_prefix").isNotNull(), "prefix")
    return hit.select("value", best["id"].alias("id"), best["name"].alias("name"), kind.alias("match_kind"))


def district_edits(entities: DataFrame) -> DataFrame:
    """(key, canonical): folded district names of the catalogue to their stored name; the
    smallest id wins when two share a folded name."""
    d = entities.filter(F.array_contains(F.col("types"), "district"))
    return d.groupBy(fold(F.col("name")).alias("_key")).agg(F.min_by("name", "id").alias("_canon"))


def recode_districts(accidents: DataFrame, entities: DataFrame) -> DataFrame:
    """Accidents with ``district`` recoded to the catalogue's canonical name and the stored
    value kept as ``district_raw``. The edit table is one row per catalogue district."""
    edits = district_edits(entities).select("_key", F.col("_canon").alias("_value"))
    a = accidents.withColumn("district_raw", F.col("district"))
    return mass_edit(a, "district", edits, key=fold(F.col("district")))


def mass_edit_districts(spark: SparkSession, root: str) -> DataFrame:
    """Recode the many spellings of district names to the catalogue's names."""
    out = recode_districts(read_table(spark, root, "accidents"), kb(spark, root))
    return out.select("case_id", "district_raw", "district")


def accidents_per_district(spark: SparkSession, root: str) -> DataFrame:
    """People involved and distinct cases per recoded district (NULL is its own group)."""
    out = recode_districts(read_table(spark, root, "accidents"), kb(spark, root))
    return out.groupBy("district").agg(F.count("*").alias("people"), F.count_distinct("case_id").alias("cases"))


def bus_stop_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue entities typed ``bus stop`` (id, name)."""
    return kb(spark, root).filter(F.array_contains(F.col("types"), "bus stop")).select("id", "name")


def reconcile_stop_names(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The ``k`` catalogue bus stops most similar to each distinct stop name."""
    from ..operators.reconcile import reconcile

    return reconcile(stop_name_values(spark, root), bus_stop_candidates(spark, root), k)


def close_stop_names(spark: SparkSession, root: str, k: int = 3, min_score: float = 80.0) -> DataFrame:
    """The ``k`` most similar catalogue bus stops of each stop name among those scoring at
    least ``min_score``; unlike :func:`reconcile_stop_names` it scores near pairs only."""
    from ..operators.reconcile import close_matches

    return close_matches(stop_name_values(spark, root), bus_stop_candidates(spark, root), k, min_score)


def match_best(spark: SparkSession, root: str, min_score: float = 80.0) -> DataFrame:
    """Each stop name's top candidate, accepted when its score reaches ``min_score``."""
    from ..operators.reconcile import match_best as accept

    return accept(stop_name_values(spark, root), close_stop_names(spark, root, 1, min_score), min_score)


# ---------------------------------------------------------------- reference SQL
# Plain SQL statements of what some of the jobs above return, over views named after the
# input tables. Tests run them in DuckDB and compare with the Spark results.

FOLD_SQL = "regexp_replace(strip_accents(lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'))), '\\s+', ' ', 'g')"

STOP_VALUES_SQL = """
SELECT DISTINCT regexp_replace(stop_name, '^\\s+|\\s+$', '', 'g') AS value FROM stops
WHERE regexp_replace(stop_name, '^\\s+|\\s+$', '', 'g') <> ''
"""

RECONCILE_STOP_NAMES_SQL = """
WITH v AS (""" + STOP_VALUES_SQL + """),
c AS (SELECT id, name FROM kb_entities WHERE list_contains(types, 'bus stop')),
s AS (SELECT v.value, c.id, c.name, """ + FOLD_SQL.format(c="v.value") + """ AS a, """ + FOLD_SQL.format(c="c.name") + """ AS b
      FROM v, c),
sc AS (SELECT value, id, name,
              CASE WHEN greatest(length(a), length(b)) = 0 THEN 100.0
                   ELSE 100.0 * (1.0 - levenshtein(a, b) / greatest(length(a), length(b))) END AS score FROM s),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY value ORDER BY score DESC, id) AS INTEGER) AS rank FROM sc)
SELECT value, rank, id, name, score FROM r WHERE rank <= 3
"""

MATCH_BEST_SQL = """
WITH r AS (""" + RECONCILE_STOP_NAMES_SQL + """)
SELECT value, CASE WHEN score >= 80 THEN id END, CASE WHEN score >= 80 THEN name END,
       CASE WHEN score >= 80 THEN score END, coalesce(score >= 80, false)
FROM r WHERE rank = 1
"""

LOOKUP_ENTITY_SQL = """
WITH v AS (""" + STOP_VALUES_SQL + """),
hits AS (SELECT v.value, k.id, k.name, CASE WHEN lower(k.name) = lower(v.value) THEN 0 ELSE 1 END AS kind
         FROM v JOIN kb_entities k ON starts_with(lower(k.name), lower(v.value))),
best AS (SELECT * FROM hits QUALIFY row_number() OVER (PARTITION BY value ORDER BY kind, id) = 1)
SELECT v.value, best.id, best.name, CASE best.kind WHEN 0 THEN 'exact' WHEN 1 THEN 'prefix' END
FROM v LEFT JOIN best ON v.value = best.value
"""

DISTRICT_EDITS_SQL = """
SELECT """ + FOLD_SQL.format(c="name") + """ AS k, arg_min(name, id) AS canon FROM kb_entities
WHERE list_contains(types, 'district') GROUP BY 1
"""

MASS_EDIT_DISTRICTS_SQL = """
SELECT a.case_id, a.district AS district_raw, coalesce(e.canon, a.district) AS district
FROM accidents a LEFT JOIN (""" + DISTRICT_EDITS_SQL + """) e ON """ + FOLD_SQL.format(c="a.district") + """ = e.k
"""

ACCIDENTS_PER_DISTRICT_SQL = """
SELECT district, count(*) AS people, count(DISTINCT case_id) AS cases
FROM (""" + MASS_EDIT_DISTRICTS_SQL + """) GROUP BY district
"""

CLASSIFY_ENTITIES_SQL = """
WITH n AS (SELECT id, strip_accents(lower(name)) AS t FROM kb_entities)
SELECT id, CASE
  WHEN contains(t, 'colegio') OR contains(t, 'escuela') OR contains(t, 'instituto') THEN 'education'
  WHEN contains(t, 'museo') OR contains(t, 'biblioteca') THEN 'culture'
  WHEN contains(t, 'polideportivo') THEN 'sport'
  WHEN contains(t, 'salud') THEN 'health'
  WHEN contains(t, 'intercambiador') OR contains(t, 'estacion') OR contains(t, 'parada') THEN 'transport'
  ELSE 'other' END AS category
FROM n
"""
