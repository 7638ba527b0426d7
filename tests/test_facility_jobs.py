"""Jobs over facilities against plain Python over the facility table and an independent parse."""

import json
from collections import defaultdict

import pytest
from test_graph import _python_parse

from kgspark.plans import catalogue
from kgspark.plans import city_graph as cg

O = "http://data.example.org/ontology#"
LABEL = "http://www.w3.org/2000/01/rdf-schema#label"
TYPE = "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"


@pytest.fixture(scope="module")
def triples(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/graph_lines.parquet").select("file", "line").collect()
    return _python_parse([tuple(r) for r in raw])


@pytest.fixture(scope="module")
def facilities(spark, small_dir):
    return cg.facility_table(spark, small_dir).collect()


@pytest.fixture(scope="module")
def per_neighbourhood(facilities):
    groups = defaultdict(list)
    for row in facilities:
        if row.neighbourhood is not None:
            groups[row.neighbourhood].append(row)
    return groups


def test_built_and_merged_graphs_equal_the_parse(spark, small_dir, triples):
    for build in (cg.city_graph_build, cg.graph_incremental_merge):
        found = [tuple(r) for r in build(spark, small_dir).collect()]
        assert len(found) == len(set(found)) and set(found) == set(map(tuple, triples))


def test_busy_neighbourhoods(spark, small_dir, per_neighbourhood):
    sizes = {n: len(rows) for n, rows in per_neighbourhood.items()}
    least = sorted(sizes.values())[len(sizes) // 2]
    found = {tuple(r) for r in cg.busy_neighbourhoods(spark, small_dir, least).collect()}
    assert found == {(n, size) for n, size in sizes.items() if size > least} and found


def test_samples_and_kinds(spark, small_dir, per_neighbourhood):
    def values(rows, name):
        return sorted({r[name] for r in rows if r[name] is not None})

    samples = {r[0]: tuple(r)[1:] for r in cg.sample_per_neighbourhood(spark, small_dir).collect()}
    kinds = {r[0]: tuple(r)[1:] for r in cg.neighbourhood_kinds_concat(spark, small_dir).collect()}
    for n, rows in per_neighbourhood.items():
        own, labels = values(rows, "kind"), values(rows, "label")
        assert samples.pop(n) == (labels[0] if labels else None, own[0] if own else None)
        assert kinds.pop(n) == (", ".join(own), len(own))
    assert not samples and not kinds


def test_external_names(spark, small_dir, facilities):
    known = {r.id: r for r in spark.read.parquet(f"{small_dir}/kb_entities.parquet").select("id", "name", "lat", "lon").collect()}
    expected = {(f.facility, f.kb_id, *tuple(known[f.kb_id])[1:]) for f in facilities if f.kb_id in known}
    assert {tuple(r) for r in cg.external_kb_join(spark, small_dir).collect()} == expected and expected


def test_hierarchy(spark, small_dir, facilities, triples):
    part_of, typed, labels = defaultdict(set), defaultdict(set), defaultdict(set)
    for s, p, o, kind, _, lang in triples:
        if p == O + "partOf" and kind != "literal":
            part_of[s].add(o)
        elif p == TYPE:
            typed[s].add(o)
        elif p == LABEL and lang == "es":
            labels[s].add(o)
    links = defaultdict(set)
    for r in cg.canonical_kb_links(spark, small_dir).collect():
        row = r.asDict()
        if row["kb_id"]:
            links[row.get("facility") or row.get("s") or r[0]].add(row["kb_id"])
    preferred = {r.id: r.label for r in catalogue.preferred_labels(spark, small_dir).collect()}
    people = {r.id: r.population for r in catalogue.latest_population(spark, small_dir).collect()}

    def up(node, cls):
        return min((n for n in part_of[node] if O + cls in typed[n]), default=None) if node else None

    def name(node):
        return min(labels[node]) if labels[node] else preferred.get(min(links[node], default=None)) if node else None

    rows = {r.facility: tuple(r)[1:] for r in cg.facility_hierarchy_enrichment(spark, small_dir).collect()}
    assert len(rows) == len(facilities)
    for f in facilities:
        district = up(f.neighbourhood, "District")
        city = up(district, "Municipality")
        count = people.get(min(links[district], default=None)) if district else None
        assert rows[f.facility] == (f.neighbourhood, name(f.neighbourhood), district, name(district), count, city, name(city))


def test_catalogue_labels_claims_and_population(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/kb_entities.parquet").select("id", "labels", "claims").collect()
    labels, numbers, flat = {}, {}, {}
    for r in rows:
        known = {k: v["value"] for k, v in (r.labels or {}).items() if v is not None and v["value"] is not None}
        used = next((k for k in ("es", "en", *sorted(known)) if k in known), None)
        labels[r.id] = (known.get(used), used)
    for r in rows:
        try:
            claims = json.loads(r.claims)
        except ValueError:
            claims = {}
        counted = [(c.get("year"), int(c["value"])) for c in claims.get("population", [])
                   if str(c["value"]).lstrip("+-").isdecimal()]
        if counted:
            year, value = max(counted, key=lambda c: (c[0] is not None, c[0] or 0))
            numbers[r.id] = (value, year)
        first = [claims[k][0].get("value") if claims.get(k) else None for k in ("inception", "image", "website")]
        places = [labels.get(c["value"], (None,))[0] or c["value"] for c in claims.get("located_in", [])]
        flat[r.id] = (*first, list(dict.fromkeys(places)))
    assert {r.id: tuple(r)[1:] for r in catalogue.preferred_labels(spark, small_dir).collect()} == labels
    assert {r.id: tuple(r)[1:] for r in catalogue.latest_population(spark, small_dir).collect()} == numbers
    assert {r.id: tuple(r)[1:] for r in catalogue.extract_claims(spark, small_dir).collect()} == flat
    sites = {k: v[2] if not v[2] or v[2].startswith("http") else f"https://{v[2]}" for k, v in flat.items()}
    assert {r.id: r.website for r in catalogue.format_contact(spark, small_dir).collect()} == {k: v or None for k, v in sites.items()}
