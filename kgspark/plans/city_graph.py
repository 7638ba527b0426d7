"""Jobs over the city knowledge graph, loaded from raw N-Triples dumps (``graph_lines``).

Each public function takes ``(spark, root)``, reads the tables below ``root`` and returns a
DataFrame. Jobs that must leave files behind write them below the shared folder named by
``spark.checkpoint.dir`` (see :mod:`kgspark.config`).
"""

from __future__ import annotations

import logging
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import cut_lineage, job_dir, read_if_present, read_table
from ..functions.geo import repair_coordinate
from ..functions.iri import KB_HOST_PATTERN, kb_id_from_iri, local_name
from ..functions.text import strip_accents, try_cast
from ..functions.typed import compare, plain_number, term_number
from ..operators import aggregates as agg
from ..operators import graph as gops
from ..operators import patterns as pat
from ..operators.linking import canonical_links, complete_missing, link_by_keys
from ..operators.entities import facility_table as build_facility_table
from ..operators.quality import validate_shapes as run_shapes
from ..sources.ntriples import load_graph, parse_lines, write_ntriples
from ..terms import (
    FOAF,
    GEO_LAT,
    GEO_LONG,
    KB_ENTITY,
    ONT,
    OWL_CLASS,
    OWL_DISJOINT,
    OWL_FUNCTIONAL,
    OWL_OBJECT_PROPERTY,
    OWL_SAMEAS,
    RDF_TYPE,
    RDFS_COMMENT,
    RDFS_DOMAIN,
    RDFS_LABEL,
    RDFS_RANGE,
    RDFS_SUBCLASS,
    TRIPLE_COLUMNS,
    XSD_DECIMAL,
    XSD_INTEGER,
    XSD_STRING,
)

log = logging.getLogger(__name__)

#: Names the folder of a stored graph that jobs read instead of the dumps.
GRAPH_SETTING = "spark.kgspark.graph"

PERSON = ONT + "Person"
FACILITY = ONT + "Facility"
NEIGHBOURHOOD = ONT + "Neighbourhood"
PART_OF = ONT + "partOf"


def graph_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "graph_lines")


def city_graph(spark: SparkSession, root: str, read_once: bool = False) -> DataFrame:
    """G: the distinct triples of every dump line, blank nodes scoped per file.

    A session setting ``spark.kgspark.graph`` names a graph stored by :func:`store_graph`;
    jobs then read it and parse nothing. Without it the lines are parsed and G is stored in
    the job's shared folder partitioned by predicate, so that a job using G several times
    neither parses the text again nor reads predicates it does not ask for (a filter on ``p``
    prunes whole folders). A job that reads G once (``read_once``) stores nothing.
    """
    stored = spark.conf.get(GRAPH_SETTING, None)
    if stored:
        return spark.read.parquet(stored).select(*TRIPLE_COLUMNS)
    g = load_graph(graph_lines(spark, root))
    return g if read_once else _write_graph(g, f"{job_dir(spark, 'graph')}/triples", by_predicate=True)


def store_graph(spark: SparkSession, root: str, path: str) -> None:
    """Parse the dumps and store G at ``path``, which must not exist yet, one folder for each
    predicate with files of even size. Name the path in ``spark.kgspark.graph`` to use it."""
    _write_graph(load_graph(graph_lines(spark, root)), path, by_predicate=True)


def _write_graph(g: DataFrame, path: str, by_predicate: bool = False) -> DataFrame:
    g = g.select(*TRIPLE_COLUMNS)
    if by_predicate:
        # One folder per predicate lets later queries prune to the predicates they read;
        # rebalancing gives each a few files of even size.
        g.hint("rebalance", "p").write.partitionBy("p").parquet(path)
    else:
        g.write.parquet(path)
    return g.sparkSession.read.parquet(path).select(*TRIPLE_COLUMNS)


# ---------------------------------------------------------------- loading and storage


def ntriples_load(spark: SparkSession, root: str) -> DataFrame:
    """Bulk-load the dumps: write the reject table (file, line_no, line) and the triple table."""
    out = job_dir(spark, "ntriples_load")
    triples, rejects = parse_lines(graph_lines(spark, root))
    rejects.write.mode("overwrite").parquet(f"{out}/rejects")
    return _write_graph(triples.distinct(), f"{out}/triples")


def city_graph_build(spark: SparkSession, root: str) -> DataFrame:
    """The graph's main batch job: triples partitioned by predicate, rejects, shape report and
    class census, all written below one job folder."""
    out = job_dir(spark, "city_graph_build")
    triples, rejects = parse_lines(graph_lines(spark, root))
    rejects.write.mode("overwrite").parquet(f"{out}/rejects")
    g = _write_graph(triples.distinct(), f"{out}/triples", by_predicate=True)
    report = run_shapes(g, default_shapes())
    report.write.mode("overwrite").parquet(f"{out}/shape_report")
    conforms = spark.read.parquet(f"{out}/shape_report").isEmpty()
    log.warning("city graph %s the shapes", "conforms to" if conforms else "violates")
    class_census_of(g).write.mode("overwrite").parquet(f"{out}/class_census")
    return g


def graph_incremental_merge(spark: SparkSession, root: str) -> DataFrame:
    """Merge dump files batch by batch into a stored triple table.

    The store starts from ``ontology.nt`` and ``places.nt``; every other file is one batch, in
    file-name order. Each batch writes only triples not already stored by earlier batches
    into its own partition (overwriting that partition, so a rerun or a restart after a
    failure in the middle of a batch cannot add a triple twice), then records itself in the
    batch log. Batches already in the log are skipped.
    """
    out = job_dir(spark, "graph_incremental_merge")
    lines = graph_lines(spark, root)
    first = ["ontology.nt", "places.nt"]
    files = [r["file"] for r in lines.select("file").distinct().orderBy("file").collect()]
    batches = [("000-initial", first)] + [
        (f"{i + 1:03d}-{f}", [f]) for i, f in enumerate(f for f in files if f not in first)
    ]
    for name, batch_files in batches:
        merge_batch(spark, lines.filter(F.col("file").isin(batch_files)), f"{out}/store", f"{out}/batch_log", name)
    return spark.read.parquet(f"{out}/store").select(*TRIPLE_COLUMNS)


#: Buckets of a store of merged batches; fixed for its lifetime.
STORE_BUCKETS = 64


def merge_batch(spark: SparkSession, batch_lines: DataFrame, store: str, batch_log: str, name: str) -> bool:
    """Merge one batch of N-Triples lines into ``store``; returns False if it was already done.

    The store keeps its triples in buckets by all their terms. A batch is dealt to the same buckets
    and compared there, so only its own lines are shuffled, however much is stored.
    """
    done = read_if_present(spark, batch_log)
    if done is not None and not done.filter(F.col("batch") == name).isEmpty():
        return False
    table = f"merged_triples_{uuid.uuid4().hex}"
    terms = ", ".join(TRIPLE_COLUMNS)
    spark.sql(f"CREATE TABLE {table} ({terms.replace(',', ' STRING,')} STRING, batch STRING) USING parquet "
              f"OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY (batch) CLUSTERED BY ({terms}) INTO {STORE_BUCKETS} BUCKETS LOCATION '{store}'")
    try:
        if read_if_present(spark, store) is not None:
            spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
        earlier = spark.table(table).filter(F.col("batch") != name).select(*TRIPLE_COLUMNS)
        new = parse_lines(batch_lines)[0].repartition(STORE_BUCKETS, *TRIPLE_COLUMNS).distinct()
        new.join(earlier.hint("merge"), TRIPLE_COLUMNS, "left_anti").withColumn(
            "batch", F.lit(name)).write.insertInto(table, overwrite=True)
    finally:
        spark.sql(f"DROP TABLE {table}")  # only the name; the files stay in ``store``
    spark.createDataFrame([(name,)], "batch string").write.mode("append").parquet(batch_log)
    return True


def merge_people_sources(spark: SparkSession, root: str) -> DataFrame:
    """Set union of the two people sources, loaded separately; blank nodes stay per file."""
    lines = graph_lines(spark, root)
    a = load_graph(lines.filter(F.col("file").startswith("people-a-")))
    b = load_graph(lines.filter(F.col("file").startswith("people-b-")))
    return gops.merge_graphs(a, b)


def ntriples_export(spark: SparkSession, root: str) -> DataFrame:
    """Write G as N-Triples text files and return the written lines."""
    out = job_dir(spark, "ntriples_export")
    write_ntriples(city_graph(spark, root, read_once=True), f"{out}/nt")
    return spark.read.text(f"{out}/nt").select(F.col("value").alias("line"))


def row_index(spark: SparkSession, root: str) -> DataFrame:
    """Position of every dump line in (file, line_no) order, from 0 with no gaps."""
    from ..operators.ordering import with_row_index

    return with_row_index(graph_lines(spark, root).select("file", "line_no"), ["file", "line_no"], "row_index")


# ---------------------------------------------------------------- patterns and paths


def triple_pattern_lookup(spark: SparkSession, root: str, s: str | None = None, p: str | None = RDF_TYPE,
                          o: str | None = ONT + "Library", o_kind: str | None = "iri") -> DataFrame:
    """Triples matching one pattern; the default finds every subject typed ``ont:Library``."""
    return gops.triples(city_graph(spark, root, read_once=True), s=s, p=p, o=o, o_kind=o_kind if o is not None else None)


def fixed_path(spark: SparkSession, root: str) -> DataFrame:
    """Pairs joined by ``ont:partOf / ont:partOf``."""
    return gops.path(city_graph(spark, root), [PART_OF, PART_OF])


def partof_closure(spark: SparkSession, root: str) -> DataFrame:
    """Transitive closure of ``ont:partOf`` with shortest hop counts; cycles end the search."""
    return gops.closure(gops.edges(city_graph(spark, root), PART_OF)).select(
        "from_node", "to_node", F.col("hops").cast("int"))


def colleague_closure(spark: SparkSession, root: str) -> DataFrame:
    """Everyone reachable through ``ont:hasColleague`` (one or more hops)."""
    return gops.closure(gops.edges(city_graph(spark, root), ONT + "hasColleague")).select(
        "from_node", "to_node", F.col("hops").cast("int"))


def adjacency_reach(spark: SparkSession, root: str,
                    start: str = "http://data.example.org/resource/place/N001") -> DataFrame:
    """Neighbourhoods reachable from ``start`` by ``ont:adjacentTo`` (zero or more hops)."""
    return gops.reach_from(gops.edges(city_graph(spark, root), ONT + "adjacentTo"), start)


def class_instances(spark: SparkSession, root: str, cls: str = PERSON) -> DataFrame:
    """Distinct instances of ``cls`` and of all its subclasses."""
    return gops.instances_of(city_graph(spark, root), cls)


def class_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    """Every class with its direct superclass, NULL for roots."""
    return gops.class_hierarchy(city_graph(spark, root), OWL_CLASS)


def rdfs_inference(spark: SparkSession, root: str) -> DataFrame:
    """G plus everything its subclass, subproperty, inverse, domain and range axioms imply."""
    return gops.infer(city_graph(spark, root))


def remove_triples(spark: SparkSession, root: str) -> DataFrame:
    """G without mailboxes and comments."""
    return gops.remove_triples(city_graph(spark, root, read_once=True), [(None, FOAF + "mbox", None), (None, RDFS_COMMENT, None)])


def set_values(spark: SparkSession, root: str, prop: str = ONT + "capacity") -> DataFrame:
    """Where a subject states ``prop`` several times, keep only the triple with the largest
    integer value; subjects with no integer value are left alone."""
    g = city_graph(spark, root)
    vals = g.filter(F.col("p") == prop)
    as_int = F.when(F.col("o").rlike(r"^[+-]?[0-9]+$"), try_cast(F.col("o"), "decimal(38,0)"))
    winners = (
        vals.withColumn("_v", as_int)
        .groupBy("s", "p")
        .agg(
            F.count("*").alias("_n"),
            F.max_by(F.struct(*TRIPLE_COLUMNS), F.struct(F.col("_v"), *[F.col(c) for c in TRIPLE_COLUMNS])).alias("_t"),
            F.max("_v").alias("_max"),
        )
        .filter((F.col("_n") >= 2) & F.col("_max").isNotNull())
        .select("_t.*")
    )
    return gops.set_values(g, winners)


def bag_union(spark: SparkSession, root: str) -> DataFrame:
    """Given names of local people and family names of staff records, stacked as one bag."""
    g = city_graph(spark, root)
    left = g.filter((F.col("p") == FOAF + "givenName") & F.col("s").startswith("http://data.example.org/resource/person/"))
    right = g.filter((F.col("p") == FOAF + "familyName") & F.col("s").startswith("http://staff.example.net/id/"))
    return left.select(F.col("s").alias("person"), F.col("o").alias("given")).unionByName(
        right.select(F.col("s").alias("person"), F.col("o").alias("family")), allowMissingColumns=True
    ).select("person", "given", "family")


def star_chain_match(spark: SparkSession, root: str, district: str = "http://data.example.org/resource/place/D1") -> DataFrame:
    """People working at a facility inside a neighbourhood of ``district``, with given names.

    The most selective pattern (the constant district) comes first, so each later join
    starts from a small set of bindings.
    """
    g = city_graph(spark, root)
    solutions = pat.match(g, [
        ("?neighbourhood", PART_OF, district),
        ("?facility", PART_OF, "?neighbourhood"),
        ("?person", ONT + "worksAt", "?facility"),
        ("?person", FOAF + "givenName", "?given"),
    ])
    return solutions.select("person", "facility", "neighbourhood", "given").distinct()


def optional_properties(spark: SparkSession, root: str) -> DataFrame:
    """Every person with optional given name, family name and mailbox (NULL where missing);
    each property is its own optional group, so a person gets one row per combination."""
    g = city_graph(spark, root)
    people = gops.instances_of(g, PERSON).select(F.col("s").alias("person"))
    for prop, var in ((FOAF + "givenName", "?given"), (FOAF + "familyName", "?family"), (FOAF + "mbox", "?mbox")):
        people = pat.optional(people, g, [("?person", prop, var)])
    return people.select("person", "given", "family", "mbox")


def typed_filter(spark: SparkSession, root: str, min_capacity: int = 800, west_of: float = -3.7) -> DataFrame:
    """Facilities that are large or do not lie west of a meridian, with the capacity and longitude
    by which this holds. A value that is missing or no number decides nothing: such a row stays only
    if the other value alone makes the condition true."""
    g = city_graph(spark, root)
    bindings = gops.instances_of(g, FACILITY).withColumnRenamed("s", "facility")
    for name, prop in (("capacity", ONT + "capacity"), ("long", GEO_LONG)):
        bindings = pat.optional(bindings, g, [("?facility", prop, f"?{name}")], terms=True)
    large = compare(term_number("capacity"), ">=", plain_number(min_capacity))
    west = compare(term_number("long"), "<", plain_number(west_of))
    return bindings.where(large | ~west).select("facility", "capacity", "long")


def first_value_per_subject(spark: SparkSession, root: str) -> DataFrame:
    """One label per neighbourhood (the smallest), NULL when it has none."""
    g = city_graph(spark, root)
    subjects = gops.triples(g, p=RDF_TYPE, o=NEIGHBOURHOOD).select("s").distinct()
    labels = gops.triples(g, p=RDFS_LABEL, o_kind="literal").groupBy("s").agg(F.min("o").alias("label"))
    return subjects.join(labels, "s", "left")


def label_text_search(spark: SparkSession, root: str, q: str = "san gines") -> DataFrame:
    """Labels containing ``q``, ignoring case and accents."""
    g = city_graph(spark, root, read_once=True)
    folded_q = strip_accents(F.lower(F.lit(q)))
    labels = gops.triples(g, p=RDFS_LABEL)
    return labels.filter(strip_accents(F.lower(F.col("o"))).contains(folded_q)).select(
        "s", F.col("o").alias("label"), F.col("o_lang").alias("lang")).distinct()


def local_names(spark: SparkSession, root: str) -> DataFrame:
    """Every IRI of the graph with its decoded last segment."""
    g = city_graph(spark, root)
    iris = (
        g.select(F.col("s").alias("iri"))
        .unionByName(g.select(F.col("p").alias("iri")))
        .unionByName(g.filter(F.col("o_kind") == "iri").select(F.col("o").alias("iri")))
        .filter(~F.col("iri").startswith("_:"))
        .distinct()
    )
    return iris.select("iri", local_name(F.col("iri")).alias("local_name"))


# ---------------------------------------------------------------- facilities


def facility_table(spark: SparkSession, root: str) -> DataFrame:
    """One flat, typed row per facility."""
    return build_facility_table(city_graph(spark, root))


def busy_neighbourhoods(spark: SparkSession, root: str, min_count: int = 50) -> DataFrame:
    """Neighbourhoods holding more than ``min_count`` facilities."""
    ft = facility_table(spark, root).filter(F.col("neighbourhood").isNotNull())
    return agg.having(agg.count_by(ft, ["neighbourhood"], name="facilities"), F.col("facilities") > min_count)


def sample_per_neighbourhood(spark: SparkSession, root: str) -> DataFrame:
    """A repeatable sample label and kind per neighbourhood (the smallest of each)."""
    ft = facility_table(spark, root).filter(F.col("neighbourhood").isNotNull())
    return agg.sample_by(ft.select("neighbourhood", F.col("label").alias("sample_label"),
                                   F.col("kind").alias("sample_kind")), ["neighbourhood"], ["sample_label", "sample_kind"])


def neighbourhood_kinds_concat(spark: SparkSession, root: str) -> DataFrame:
    """The sorted distinct facility kinds of each neighbourhood, joined with ', '."""
    ft = facility_table(spark, root).filter(F.col("neighbourhood").isNotNull())
    return agg.group_concat(ft, ["neighbourhood"], "kind", ", ", name="kinds")


def _ranked_page(df: DataFrame, order: list, page: int, size: int) -> DataFrame:
    from ..operators.ordering import page_of

    return page_of(df, order, page, size, "rank")


def order_and_page(spark: SparkSession, root: str, page: int = 2, size: int = 25) -> DataFrame:
    """Facilities by capacity (descending, NULL last), label (NULL first), facility; one page."""
    ft = facility_table(spark, root).select("facility", "capacity", "label")
    order = [F.col("capacity").desc_nulls_last(), F.col("label").asc_nulls_first(), F.col("facility").asc()]
    return _ranked_page(ft, order, page, size)


def facility_faceted_search(spark: SparkSession, root: str, kinds=("School", "Library"),
                            neighbourhoods=("http://data.example.org/resource/place/N001",
                                            "http://data.example.org/resource/place/N002",
                                            "http://data.example.org/resource/place/N003"),
                            capacity=(100, 500), text: str = "rio", page: int = 0, size: int = 50) -> DataFrame:
    """The facility search request: AND across facets, OR within one; an empty facet is
    skipped; one page sorted by label (NULL last) and facility."""
    from ..operators.query import faceted_filter

    ft = facility_table(spark, root)
    cond = faceted_filter(
        any_of={"kind": list(kinds), "neighbourhood": list(neighbourhoods)},
        ranges={"capacity": capacity},
        text={"label": text},
    )
    hits = ft.filter(cond).select("facility", "label", "kind", "capacity", "neighbourhood")
    return _ranked_page(hits, [F.col("label").asc_nulls_last(), F.col("facility").asc()], page, size)


def results_json_write(spark: SparkSession, root: str) -> DataFrame:
    """Write facility rows as JSON records keeping null fields, and read them back."""
    from ..sources.tables import read_results_json, write_results_json

    out = job_dir(spark, "results_json_write")
    ft = facility_table(spark, root)
    write_results_json(ft, f"{out}/json")
    return read_results_json(spark, f"{out}/json", ft.schema)


def unlinked_facilities(spark: SparkSession, root: str) -> DataFrame:
    """Facilities with no owl:sameAs link to an IRI."""
    g = city_graph(spark, root)
    fac = gops.instances_of(g, FACILITY)
    linked = gops.triples(g, p=OWL_SAMEAS, o_kind="iri").select("s")
    return fac.join(linked, "s", "left_anti").select(F.col("s").alias("facility"))


def top_capacity_staff(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """People working at the ``k`` largest facilities, with the facility's capacity."""
    g = city_graph(spark, root)
    ft = build_facility_table(g)
    top = ft.filter(F.col("capacity").isNotNull()).orderBy(F.col("capacity").desc(), F.col("facility")).limit(k)
    works = gops.triples(g, p=ONT + "worksAt").select(F.col("s").alias("person"), F.col("o").alias("facility"))
    return works.join(top.select("facility", "capacity"), "facility").select("person", "facility", "capacity").distinct()


def external_kb_join(spark: SparkSession, root: str) -> DataFrame:
    """Follow each facility's catalogue link and bring back the catalogue name and position."""
    ft = facility_table(spark, root).filter(F.col("kb_id").isNotNull())
    kb = read_table(spark, root, "kb_entities").select(
        F.col("id").alias("kb_id"), F.col("name").alias("kb_name"), F.col("lat").alias("kb_lat"), F.col("lon").alias("kb_lon"))
    return ft.join(kb, "kb_id").select("facility", "kb_id", "kb_name", "kb_lat", "kb_lon")


# ---------------------------------------------------------------- quality of the graph


def class_census_of(g: DataFrame, namespace: str = ONT) -> DataFrame:
    types = g.filter((F.col("p") == RDF_TYPE) & (F.col("o_kind") == "iri") & F.col("o").startswith(namespace))
    return types.groupBy(F.col("o").alias("class_iri")).agg(F.count_distinct("s").alias("instances"))


def class_census(spark: SparkSession, root: str, namespace: str = ONT) -> DataFrame:
    """Classes of ``namespace`` in use, with their number of direct instances."""
    return class_census_of(city_graph(spark, root, read_once=True), namespace)


def property_census(spark: SparkSession, root: str, cls: str = FACILITY) -> DataFrame:
    """Predicates used by instances of ``cls``: subjects, triples and distinct whole-term values."""
    g = city_graph(spark, root)
    inst = gops.instances_of(g, cls)
    used = g.join(inst, "s", "left_semi")
    return used.groupBy("p").agg(
        F.count_distinct("s").alias("n_subjects"),
        F.count("*").alias("n_triples"),
        F.count_distinct("o", "o_kind", "o_dt", "o_lang").alias("n_values"),
    )


def link_audit(spark: SparkSession, root: str) -> DataFrame:
    """External links per class, and link targets that are not web addresses."""
    g = city_graph(spark, root)
    types = g.filter((F.col("p") == RDF_TYPE) & (F.col("o_kind") != "literal")).select(
        "s", F.col("o").alias("class_iri")).distinct()
    same = g.filter(F.col("p") == OWL_SAMEAS)
    is_iri = F.col("o_kind") == "iri"
    web = F.col("o").startswith("http://") | F.col("o").startswith("https://")
    per_s = same.groupBy("s").agg(
        F.max(is_iri.cast("int")).alias("_linked"),
        F.count("*").alias("_links"),
        F.sum(((F.col("o_kind") == "literal") | (is_iri & ~web)).cast("int")).alias("_bad"),
    )
    return types.join(per_s, "s", "left").groupBy("class_iri").agg(
        F.count("*").alias("n_instances"),
        F.coalesce(F.sum("_linked"), F.lit(0)).cast("bigint").alias("n_linked"),
        F.coalesce(F.sum("_links"), F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce(F.sum("_bad"), F.lit(0)).cast("bigint").alias("n_bad_targets"),
    )


def default_shapes() -> list[dict]:
    """The city graph's shapes: facility capacity and coordinates, place links, person names."""
    dec_pattern = r"^-?[0-9]+[.][0-9]+$"
    return [
        {"target": FACILITY, "path": ONT + "capacity", "datatype": XSD_INTEGER},
        {"target": FACILITY, "path": GEO_LAT, "datatype": XSD_DECIMAL, "pattern": dec_pattern},
        {"target": FACILITY, "path": GEO_LONG, "datatype": XSD_DECIMAL, "pattern": dec_pattern},
        {"target": FACILITY, "path": PART_OF, "node_kind": "iri", "class": NEIGHBOURHOOD},
        {"target": PERSON, "path": FOAF + "givenName", "datatype": XSD_STRING},
    ]


def validate_shapes(spark: SparkSession, root: str) -> DataFrame:
    """Every shape violation of the graph; no rows means it conforms."""
    out = job_dir(spark, "validate_shapes")
    report = run_shapes(city_graph(spark, root), default_shapes())
    report.write.mode("overwrite").parquet(f"{out}/report")
    report = spark.read.parquet(f"{out}/report")
    log.warning("city graph %s the shapes", "conforms to" if report.isEmpty() else "violates")
    return report


def check_expectations(spark: SparkSession, root: str) -> DataFrame:
    """Grade the graph against expectations about labels, superclasses, domains, ranges and
    property counts; one row per (expectation, entity) with ``passed``."""
    g = city_graph(spark, root)
    classes = g.filter((F.col("p") == RDF_TYPE) & (F.col("o") == OWL_CLASS) & F.col("s").startswith(ONT)).select("s").distinct()

    def has(p: str, extra=None) -> DataFrame:
        t = g.filter(F.col("p") == p)
        if extra is not None:
            t = t.filter(extra)
        return t.select("s").distinct().withColumn("_has", F.lit(True))

    def graded(entities: DataFrame, name: str, ok: DataFrame) -> DataFrame:
        return entities.join(ok, "s", "left").select(
            F.lit(name).alias("expectation"), F.col("s").alias("entity"), F.coalesce("_has", F.lit(False)).alias("passed"))

    label_en = graded(classes, "class_label", has(RDFS_LABEL, (F.col("o_kind") == "literal") & (F.col("o_lang") == "en")))
    parent = graded(classes.filter(~F.col("s").isin(ONT + "Place", ONT + "Agent")), "class_parent", has(RDFS_SUBCLASS))
    props = g.filter((F.col("p") == RDF_TYPE) & (F.col("o") == OWL_OBJECT_PROPERTY)).select("s").distinct()
    dr = has(RDFS_DOMAIN).select("s").join(has(RDFS_RANGE), "s")
    dom_rng = graded(props, "property_domain_range", dr)
    fac = build_facility_table(g).select(F.col("facility").alias("s"))
    one_place = g.filter(F.col("p") == PART_OF).groupBy("s").count().filter(F.col("count") == 1).select(
        "s", F.lit(True).alias("_has"))
    fac_one = graded(fac, "facility_one_place", one_place)
    people = gops.instances_of(g, PERSON)
    named = g.filter(F.col("p").isin(FOAF + "givenName", FOAF + "name")).select("s").distinct().withColumn("_has", F.lit(True))
    person_named = graded(people, "person_named", named)
    return reduce(DataFrame.unionByName, [label_en, parent, dom_rng, fac_one, person_named])


def check_axioms(spark: SparkSession, root: str) -> DataFrame:
    """Instances of two disjoint classes, and subjects with several values of a functional
    property."""
    g = city_graph(spark, root)
    dis = gops.edges(g, OWL_DISJOINT)
    pairs = cut_lineage(dis.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).filter(
        F.col("a") != F.col("b")).distinct())
    # Only classes at or below one that a disjointness names can break it. They are few and go to
    # every task; shuffled by class, all instances of a class would meet in one task.
    named = pairs.select(F.col("a").alias("sup")).unionByName(pairs.select(F.col("b").alias("sup"))).distinct()
    up = gops.closure(gops.edges(g, RDFS_SUBCLASS)).select(F.col("from_node").alias("cls"), F.col("to_node").alias("sup"))
    below = named.select(F.col("sup").alias("cls"), "sup").unionByName(up.join(named, "sup", "left_semi")).distinct()
    typed = g.filter((F.col("p") == RDF_TYPE) & (F.col("o_kind") != "literal")).select("s", F.col("o").alias("cls"))
    member = typed.join(F.broadcast(below), "cls").select("s", "sup").distinct()
    ma = member.withColumnRenamed("sup", "a")
    mb = member.withColumnRenamed("sup", "b")
    disjoint = ma.join(F.broadcast(pairs), "a").join(mb, ["s", "b"]).select(
        F.lit("disjoint").alias("kind"), "s", F.col("a").alias("term_a"), F.col("b").alias("term_b"),
        F.lit(None).cast("bigint").alias("n_values"))
    functional = g.filter((F.col("p") == RDF_TYPE) & (F.col("o") == OWL_FUNCTIONAL)).select(F.col("s").alias("p")).distinct()
    multi = (
        g.join(F.broadcast(functional), "p", "left_semi")
        .groupBy("s", "p")
        .agg(F.count_distinct("o", "o_kind", "o_dt", "o_lang").alias("n_values"))
        .filter(F.col("n_values") >= 2)
        .select(F.lit("functional").alias("kind"), "s", F.col("p").alias("term_a"),
                F.lit(None).cast("string").alias("term_b"), "n_values")
    )
    return disjoint.unionByName(multi).distinct()


def repair_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Repaired values of the graph's latitude and longitude literals."""
    g = city_graph(spark, root)
    pts = g.filter(F.col("p").isin(GEO_LAT, GEO_LONG) & (F.col("o_kind") == "literal"))
    value = F.when(F.col("p") == GEO_LAT, repair_coordinate(F.col("o"), 2, 90.0)).otherwise(
        repair_coordinate(F.col("o"), 1, 180.0))
    return pts.select("s", "p", F.col("o").alias("raw"), value.alias("value")).distinct()


# ---------------------------------------------------------------- links to the catalogue


def canonical_kb_links(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue id and canonical IRI behind every spelling of an owl:sameAs link; only IRI
    objects can carry an id."""
    g = city_graph(spark, root)
    same = g.filter(F.col("p") == OWL_SAMEAS).select(
        "s", F.col("o").alias("target"), F.col("o_kind").alias("target_kind")).distinct()
    same = same.withColumn("_iri", F.when(F.col("target_kind") == "iri", F.col("target")))
    out = canonical_links(same, "_iri", KB_ENTITY, KB_HOST_PATTERN, read_table(spark, root, "kb_entities"))
    return out.select("s", "target", "target_kind", "kb_id", "canonical_iri", "in_catalog")


LOCAL_PEOPLE = "http://data.example.org/resource/person/"
STAFF_PEOPLE = "http://staff.example.net/id/"
NAME_KEYS = [FOAF + "givenName", FOAF + "familyName"]


def people_links(g: DataFrame) -> DataFrame:
    """(left_iri, right_iri) of people whose given and family names agree after normalisation."""
    subjects = g.select("s").distinct()
    left = subjects.filter(F.col("s").startswith(LOCAL_PEOPLE))
    right = subjects.filter(F.col("s").startswith(STAFF_PEOPLE))
    return link_by_keys(g, left, right, NAME_KEYS)


def people_link_by_keys(spark: SparkSession, root: str) -> DataFrame:
    """Link people of the two sources by name keys and write the links as owl:sameAs triples."""
    from ..terms import explode_triples, iri_triple

    out = job_dir(spark, "people_link_by_keys")
    links = people_links(city_graph(spark, root))
    links.write.mode("overwrite").parquet(f"{out}/links")
    links = spark.read.parquet(f"{out}/links")
    write_ntriples(explode_triples(links, [iri_triple(F.col("left_iri"), OWL_SAMEAS, F.col("right_iri"))]), f"{out}/sameas")
    return links


def people_completion(spark: SparkSession, root: str) -> DataFrame:
    """Names and mailboxes copied from linked staff records to people who have none."""
    g = city_graph(spark, root)
    return complete_missing(g, people_links(g), [FOAF + "givenName", FOAF + "familyName", FOAF + "mbox"])


def smallest_kb_ids(g: DataFrame) -> DataFrame:
    """The smallest catalogue id (``kb_id``) that each ``node`` is linked to."""
    linked = g.filter((F.col("p") == OWL_SAMEAS) & (F.col("o_kind") == "iri")).select(
        F.col("s").alias("node"), kb_id_from_iri(F.col("o")).alias("kb_id"))
    return linked.filter(F.col("kb_id").isNotNull()).groupBy("node").agg(F.min("kb_id").alias("kb_id"))


def facility_hierarchy_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """:func:`facility_hierarchy` over the graph and catalogue below ``root``."""
    return facility_hierarchy(city_graph(spark, root), read_table(spark, root, "kb_entities"))


def facility_hierarchy(g: DataFrame, entities: DataFrame) -> DataFrame:
    """Each facility with its neighbourhood, district and municipality, their labels and the
    district's population in the catalogue; missing levels are NULL."""
    from . import catalogue

    ft = build_facility_table(g).select("facility", "neighbourhood")
    part = g.filter((F.col("p") == PART_OF)).select(F.col("s").alias("child"), F.col("o").alias("parent"))
    types = g.filter(F.col("p") == RDF_TYPE).select(F.col("s").alias("parent"), F.col("o").alias("ptype"))

    def parent_of_type(t: str, child: str, name: str) -> DataFrame:
        return (part.join(types.filter(F.col("ptype") == t), "parent")
                .groupBy(F.col("child").alias(child)).agg(F.min("parent").alias(name)))

    dist = parent_of_type(ONT + "District", "neighbourhood", "district")
    muni = parent_of_type(ONT + "Municipality", "district", "municipality")
    es_label = g.filter((F.col("p") == RDFS_LABEL) & (F.col("o_kind") == "literal") & (F.col("o_lang") == "es")).groupBy(
        F.col("s").alias("node")).agg(F.min("o").alias("local_label"))
    same = smallest_kb_ids(g)
    kb_label = catalogue.preferred_labels_of(entities, "es").select(
        F.col("id").alias("kb_id"), F.col("label").alias("kb_label"))
    pop = catalogue.latest_population_of(entities).select(
        F.col("id").alias("kb_id"), F.col("population").alias("kb_population"))
    node_info = (
        es_label.join(same, "node", "full")
        .join(kb_label, "kb_id", "left")
        .join(pop, "kb_id", "left")
        .select("node", F.coalesce("local_label", "kb_label").alias("label"), "kb_population")
    )

    def info(prefix: str) -> DataFrame:
        return node_info.select(F.col("node").alias(prefix), F.col("label").alias(f"{prefix}_label"),
                                F.col("kb_population").alias(f"{prefix}_population"))

    out = (
        ft.join(dist, "neighbourhood", "left")
        .join(muni, "district", "left")
        .join(info("neighbourhood"), "neighbourhood", "left")
        .join(info("district"), "district", "left")
        .join(info("municipality"), "municipality", "left")
    )
    return out.select(
        "facility", "neighbourhood", "neighbourhood_label", "district", "district_label",
        F.col("district_population").cast("bigint").alias("district_population"),
        "municipality", "municipality_label",
    )


# ---------------------------------------------------------------- other serialisations


def turtle_export(spark: SparkSession, root: str) -> DataFrame:
    """Write G as Turtle files (prefix lines at the top of every file, one block per
    subject) and return the blocks (s, block)."""
    from ..sources.rdf_text import turtle_blocks, write_turtle

    out = job_dir(spark, "turtle_export")
    g = city_graph(spark, root)
    write_turtle(g, f"{out}/ttl")
    return turtle_blocks(g)


def rdfxml_export(spark: SparkSession, root: str) -> DataFrame:
    """Write G as RDF/XML documents (namespaces at the root, one description per subject)
    and return the records (s, record)."""
    from ..sources.rdf_text import rdfxml_records, write_rdfxml

    out = job_dir(spark, "rdfxml_export")
    g = city_graph(spark, root)
    write_rdfxml(g, f"{out}/rdf")
    return rdfxml_records(g)


def jsonld_export(spark: SparkSession, root: str) -> DataFrame:
    """Write G as JSON-LD (one node object per subject under the default context) and
    return the nodes (s, node)."""
    from ..sources.rdf_text import jsonld_nodes, write_jsonld

    out = job_dir(spark, "jsonld_export")
    g = city_graph(spark, root)
    write_jsonld(g, f"{out}/jsonld")
    return jsonld_nodes(g)
