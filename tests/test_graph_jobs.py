"""Graph jobs on the sf0.001 tables against brute-force Python computations over the
triples of an independent Python parse of the same lines."""

import re
from collections import defaultdict, deque

import pytest

from kgspark.plans import city_graph as cg
from test_graph import _python_parse

O = "http://data.example.org/ontology#"
TYPE = "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"
SUB = "http://www.w3.org/2000/01/rdf-schema#subClassOf"
LABEL = "http://www.w3.org/2000/01/rdf-schema#label"
SAME = "http://www.w3.org/2002/07/owl#sameAs"


@pytest.fixture(scope="module")
def triples(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/graph_lines.parquet").select("file", "line").collect()
    return _python_parse([tuple(r) for r in raw])


def closure_pairs(edges):
    nxt = defaultdict(set)
    for a, b in edges:
        nxt[a].add(b)
    out = {}
    for start in list(nxt):
        dist, q = {}, deque([(start, 0)])
        seen = set()
        while q:
            node, d = q.popleft()
            for m in nxt.get(node, ()):
                if m not in seen:
                    seen.add(m)
                    dist[m] = d + 1
                    q.append((m, d + 1))
        out.update({(start, m): d for m, d in dist.items()})
    return out


def subclasses(triples, cls):
    down = [(o, s) for s, p, o, k, _, _ in triples if p == SUB and k != "literal"]
    reach = closure_pairs(down)
    return {cls} | {b for (a, b) in reach if a == cls}


def instances(triples, cls):
    classes = subclasses(triples, cls)
    return {s for s, p, o, k, _, _ in triples if p == TYPE and k != "literal" and o in classes}


def test_partof_closure(spark, small_dir, triples):
    edges = {(s, o) for s, p, o, k, _, _ in triples if p == O + "partOf" and k != "literal"}
    want = {(a, b, d) for (a, b), d in closure_pairs(edges).items()}
    got = {tuple(r) for r in cg.partof_closure(spark, small_dir).collect()}
    assert got == want


def test_class_census(spark, small_dir, triples):
    per = defaultdict(set)
    for s, p, o, k, _, _ in triples:
        if p == TYPE and k == "iri" and o.startswith(O):
            per[o].add(s)
    got = {tuple(r) for r in cg.class_census(spark, small_dir).collect()}
    assert got == {(c, len(v)) for c, v in per.items()}


def test_class_instances(spark, small_dir, triples):
    got = {r.s for r in cg.class_instances(spark, small_dir).collect()}
    assert got == instances(triples, O + "Person")


def test_facility_table(spark, small_dir, triples):
    fac = instances(triples, O + "Facility")
    classes = subclasses(triples, O + "Facility")
    by_s = defaultdict(list)
    for t in triples:
        if t[0] in fac:
            by_s[t[0]].append(t)
    kb = re.compile(r"^https?://(www\.)?kb\.example\.net(/[^?#]*)?/(E[0-9]{6})$")
    want = set()
    for f in fac:
        ts = by_s[f]

        def vals(pred, cond=lambda t: True):
            return [t for t in ts if t[1] == pred and cond(t)]

        labels = vals(LABEL, lambda t: t[3] == "literal")
        label = None
        for lang in ("es", "en", None):
            c = [t[2] for t in labels if lang is None or t[5] == lang]
            if c:
                label = min(c)
                break
        kind = min(t[2] for t in vals(TYPE) if t[2] in classes).split("#")[-1]
        caps = [int(t[2]) for t in vals(O + "capacity") if re.fullmatch(r"[+-]?[0-9]+", t[2])]
        dec = r"[+-]?([0-9]+\.[0-9]*|\.[0-9]+)"
        lats = [float(t[2]) for t in vals("http://www.w3.org/2003/01/geo/wgs84_pos#lat") if re.fullmatch(dec, t[2])]
        lons = [float(t[2]) for t in vals("http://www.w3.org/2003/01/geo/wgs84_pos#long") if re.fullmatch(dec, t[2])]
        nb = [t[2] for t in vals(O + "partOf", lambda t: t[3] == "iri")]
        home = [t[2] for t in vals(O + "homepage")]
        ids = [kb.match(t[2]).group(3) for t in vals(SAME, lambda t: t[3] == "iri") if kb.match(t[2])]
        want.add((f, label, kind, min(caps) if caps else None, min(lats) if lats else None,
                  min(lons) if lons else None, min(nb) if nb else None, min(home) if home else None,
                  min(ids) if ids else None))
    got = {tuple(r) for r in cg.facility_table(spark, small_dir).collect()}
    assert got == want


def test_link_audit(spark, small_dir, triples):
    typed = {(s, o) for s, p, o, k, _, _ in triples if p == TYPE and k != "literal"}
    same = [(s, o, k) for s, p, o, k, _, _ in triples if p == SAME]
    want = set()
    for c in {o for _, o in typed}:
        inst = {s for s, o in typed if o == c}
        links = [x for x in same if x[0] in inst]
        linked = {s for s, o, k in links if k == "iri"}
        bad = [x for x in links if x[2] == "literal" or (x[2] == "iri" and not re.match(r"https?://", x[1]))]
        want.add((c, len(inst), len(linked), len(links), len(bad)))
    got = {tuple(r) for r in cg.link_audit(spark, small_dir).collect()}
    assert got == want


def test_canonical_kb_links(spark, small_dir, triples):
    ids = {r.id for r in spark.read.parquet(f"{small_dir}/kb_entities.parquet").select("id").collect()}
    kb = re.compile(r"^https?://(www\.)?kb\.example\.net(/[^?#]*)?/(E[0-9]{6})$")
    want = set()
    for s, p, o, k, _, _ in triples:
        if p == SAME:
            m = kb.match(o) if k == "iri" else None
            kid = m.group(3) if m else None
            want.add((s, o, k, kid, f"http://kb.example.net/entity/{kid}" if kid else None, kid in ids))
    got = {tuple(r) for r in cg.canonical_kb_links(spark, small_dir).collect()}
    assert got == want


def test_rdfs_inference(spark, small_dir, triples):
    r = "http://www.w3.org/2000/01/rdf-schema#"
    inv = "http://www.w3.org/2002/07/owl#inverseOf"

    def ax(p):
        return {(s, o) for s, pp, o, k, _, _ in triples if pp == p and k != "literal"}

    sub, subp, dom, rng = ax(SUB), ax(r + "subPropertyOf"), ax(r + "domain"), ax(r + "range")
    inverse = ax(inv) | {(b, a) for a, b in ax(inv)}
    total = set(triples)
    delta = set(triples)

    def kind(x):
        return "bnode" if x.startswith("_:") else "iri"

    while delta:
        new = set()
        for s, p, o, k, dt, lg in delta:
            if p == TYPE and k != "literal":
                new |= {(s, TYPE, d, "iri", "", "") for c, d in sub if c == o}
            new |= {(s, q, o, k, dt, lg) for ip, q in subp if ip == p}
            if k != "literal":
                new |= {(o, q, s, kind(s), "", "") for ip, q in inverse if ip == p}
                new |= {(o, TYPE, c, "iri", "", "") for ip, c in rng if ip == p}
            new |= {(s, TYPE, c, "iri", "", "") for ip, c in dom if ip == p}
        delta = new - total
        total |= delta
    got = {tuple(x) for x in cg.rdfs_inference(spark, small_dir).collect()}
    assert got == total


def test_set_values(spark, small_dir, triples):
    cap = O + "capacity"
    per = defaultdict(list)
    for t in triples:
        if t[1] == cap:
            per[t[0]].append(t)
    want = set(triples)
    for s, ts in per.items():
        ints = [t for t in ts if re.fullmatch(r"[+-]?[0-9]+", t[2])]
        if len(ts) >= 2 and ints:
            best = max(int(t[2]) for t in ints)
            winners = [t for t in ints if int(t[2]) == best]
            want -= set(ts)
            want.add(max(winners))
    got = {tuple(x) for x in cg.set_values(spark, small_dir).collect()}
    assert got == want


def test_first_value_and_fixed_path(spark, small_dir, triples):
    nbs = {s for s, p, o, k, _, _ in triples if p == TYPE and o == O + "Neighbourhood"}
    labels = defaultdict(list)
    for s, p, o, k, _, _ in triples:
        if p == LABEL and k == "literal":
            labels[s].append(o)
    want = {(s, min(labels[s]) if labels[s] else None) for s in nbs}
    assert {tuple(r) for r in cg.first_value_per_subject(spark, small_dir).collect()} == want
    part = [(s, o) for s, p, o, k, _, _ in triples if p == O + "partOf" and k != "literal"]
    want = {(a, d) for a, b in part for c, d in part if b == c}
    assert {tuple(r) for r in cg.fixed_path(spark, small_dir).collect()} == want


def test_star_chain_and_optional(spark, small_dir, triples):
    foaf = "http://xmlns.com/foaf/0.1/"
    d = "http://data.example.org/resource/place/D1"
    part = {(s, o) for s, p, o, k, _, _ in triples if p == O + "partOf"}
    nbs = {s for s, o in part if o == d}
    works = [(s, o) for s, p, o, k, _, _ in triples if p == O + "worksAt"]
    given = defaultdict(set)
    family, mbox = defaultdict(set), defaultdict(set)
    for s, p, o, k, _, _ in triples:
        if p == foaf + "givenName":
            given[s].add(o)
        if p == foaf + "familyName":
            family[s].add(o)
        if p == foaf + "mbox":
            mbox[s].add(o)
    want = {(pe, f, n, g) for pe, f in works for (f2, n) in part if f2 == f and n in nbs for g in given[pe]}
    assert {tuple(r) for r in cg.star_chain_match(spark, small_dir).collect()} == want
    rows = []
    for pe in instances(triples, O + "Person"):
        for g in sorted(given[pe]) or [None]:
            for f in sorted(family[pe]) or [None]:
                for m in sorted(mbox[pe]) or [None]:
                    rows.append((pe, g, f, m))
    got = sorted((tuple(r) for r in cg.optional_properties(spark, small_dir).collect()), key=str)
    assert got == sorted(rows, key=str)


def test_more_graph_jobs(spark, small_dir, triples):
    foaf = "http://xmlns.com/foaf/0.1/"
    comment = "http://www.w3.org/2000/01/rdf-schema#comment"
    owl_class = "http://www.w3.org/2002/07/owl#Class"
    # remove_triples: no mailbox and no comment triples remain, everything else does.
    want = {t for t in triples if t[1] not in (foaf + "mbox", comment)}
    assert {tuple(r) for r in cg.remove_triples(spark, small_dir).collect()} == want
    # class_hierarchy: declared classes and both ends of subClassOf, with direct parents.
    sub = {(s, o) for s, p, o, k, _, _ in triples if p == SUB and k != "literal"}
    classes = {s for s, p, o, k, _, _ in triples if p == TYPE and o == owl_class and k == "iri"}
    classes |= {a for a, _ in sub} | {b for _, b in sub}
    want = {(c, d) for c, d in sub} | {(c, None) for c in classes if not any(a == c for a, _ in sub)}
    assert {tuple(r) for r in cg.class_hierarchy(spark, small_dir).collect()} == want
    # colleague_closure and adjacency_reach against breadth-first search.
    col = {(s, o) for s, p, o, k, _, _ in triples if p == O + "hasColleague" and k != "literal"}
    assert {tuple(r) for r in cg.colleague_closure(spark, small_dir).collect()} == {
        (a, b, d) for (a, b), d in closure_pairs(col).items()}
    adj = {(s, o) for s, p, o, k, _, _ in triples if p == O + "adjacentTo" and k != "literal"}
    start = "http://data.example.org/resource/place/N001"
    reach = {(b, d) for (a, b), d in closure_pairs(adj).items() if a == start and b != start}
    assert {tuple(r) for r in cg.adjacency_reach(spark, small_dir).collect()} == reach | {(start, 0)}


def test_facility_derived_jobs(spark, small_dir, triples):
    ft = [r.asDict() for r in cg.facility_table(spark, small_dir).collect()]
    fac = {r["facility"] for r in ft}
    # unlinked_facilities: no owl:sameAs with an IRI object.
    linked = {s for s, p, o, k, _, _ in triples if p == SAME and k == "iri"}
    assert {r.facility for r in cg.unlinked_facilities(spark, small_dir).collect()} == fac - linked
    # order_and_page: capacity descending (NULL last), label ascending (NULL first), facility.
    def key(r):
        return (r["capacity"] is None, -(r["capacity"] or 0), r["label"] is not None, r["label"] or "", r["facility"])

    ordered = sorted(ft, key=key)
    want = [(r["facility"], r["capacity"], r["label"], i + 1) for i, r in enumerate(ordered)][50:75]
    got = sorted((tuple(r) for r in cg.order_and_page(spark, small_dir).collect()), key=lambda x: x[3])
    assert got == want
    # property_census over instances of Facility.
    per = defaultdict(lambda: (set(), 0, set()))
    for s, p, o, k, dt, lg in triples:
        if s in fac:
            subj, n, vals = per[p]
            per[p] = (subj | {s}, n + 1, vals | {(o, k, dt, lg)})
    want = {(p, len(a), n, len(v)) for p, (a, n, v) in per.items()}
    assert {tuple(r) for r in cg.property_census(spark, small_dir).collect()} == want


def _fold(x):
    import unicodedata

    return "".join(c for c in unicodedata.normalize("NFD", x.lower()) if not unicodedata.combining(c))


def test_search_and_lookup_jobs(spark, small_dir, triples):
    from urllib.parse import unquote_to_bytes

    foaf = "http://xmlns.com/foaf/0.1/"
    q = _fold("san gines")
    want = {(s, o, lg) for s, p, o, k, dt, lg in triples if p == LABEL and q in _fold(o)}
    assert {tuple(r) for r in cg.label_text_search(spark, small_dir).collect()} == want
    want = {t for t in triples if t[1] == TYPE and t[2] == O + "Library" and t[3] == "iri"}
    assert {tuple(r) for r in cg.triple_pattern_lookup(spark, small_dir).collect()} == want
    left = [(s, o, None) for s, p, o, k, _, _ in triples
            if p == foaf + "givenName" and s.startswith("http://data.example.org/resource/person/")]
    right = [(s, None, o) for s, p, o, k, _, _ in triples
             if p == foaf + "familyName" and s.startswith("http://staff.example.net/id/")]
    assert sorted(map(tuple, cg.bag_union(spark, small_dir).collect()), key=str) == sorted(left + right, key=str)

    def local(iri):
        seg = iri.split("#")[-1] if "#" in iri else iri.split("/")[-1]
        if re.search(r"%(?![0-9A-Fa-f]{2})", seg):
            return seg
        try:
            return unquote_to_bytes(seg).decode("utf-8")
        except UnicodeDecodeError:
            return seg

    iris = {s for s, *_ in triples if not s.startswith("_:")} | {p for _, p, *_ in triples}
    iris |= {o for _, _, o, k, _, _ in triples if k == "iri"}
    assert {tuple(r) for r in cg.local_names(spark, small_dir).collect()} == {(i, local(i)) for i in iris}


def test_people_and_staff_jobs(spark, small_dir, triples):
    foaf = "http://xmlns.com/foaf/0.1/"
    keys = defaultdict(lambda: (set(), set()))
    for s, p, o, k, _, _ in triples:
        if p == foaf + "givenName":
            keys[s][0].add(_fold(o.strip()))
        if p == foaf + "familyName":
            keys[s][1].add(_fold(o.strip()))
    left = [s for s in keys if s.startswith("http://data.example.org/resource/person/")]
    right = [s for s in keys if s.startswith("http://staff.example.net/id/")]
    want = {(a, b) for a in left for b in right
            if keys[a][0] & keys[b][0] and keys[a][1] & keys[b][1]}
    assert {tuple(r) for r in cg.people_link_by_keys(spark, small_dir).collect()} == want
    props = [foaf + "givenName", foaf + "familyName", foaf + "mbox"]
    has = {(s, p) for s, p, *_ in triples if p in props}
    added = {(a, t[1], t[2], t[3], t[4], t[5]) for a, b in want for t in triples
             if t[0] == b and t[1] in props and (a, t[1]) not in has}
    assert {tuple(r) for r in cg.people_completion(spark, small_dir).collect()} == added
    ft = [r.asDict() for r in cg.facility_table(spark, small_dir).collect()]
    top = sorted((r for r in ft if r["capacity"] is not None), key=lambda r: (-r["capacity"], r["facility"]))[:10]
    cap = {r["facility"]: r["capacity"] for r in top}
    want = {(s, o, cap[o]) for s, p, o, *_ in triples if p == O + "worksAt" and o in cap}
    assert {tuple(r) for r in cg.top_capacity_staff(spark, small_dir).collect()} == want


def test_faceted_search(spark, small_dir):
    ft = [r.asDict() for r in cg.facility_table(spark, small_dir).collect()]
    nbs = {f"http://data.example.org/resource/place/N00{i}" for i in (1, 2, 3)}
    hits = [r for r in ft if r["kind"] in ("School", "Library") and r["neighbourhood"] in nbs
            and r["capacity"] is not None and 100 <= r["capacity"] <= 500
            and r["label"] is not None and "rio" in _fold(r["label"])]
    hits.sort(key=lambda r: (r["label"] is None, r["label"] or "", r["facility"]))
    want = [(r["facility"], r["label"], r["kind"], r["capacity"], r["neighbourhood"], i + 1)
            for i, r in enumerate(hits)][:50]
    got = sorted((tuple(r) for r in cg.facility_faceted_search(spark, small_dir).collect()), key=lambda x: x[5])
    assert got == want


def test_axioms_and_expectations(spark, small_dir, triples):
    owl = "http://www.w3.org/2002/07/owl#"
    foaf = "http://xmlns.com/foaf/0.1/"
    r = "http://www.w3.org/2000/01/rdf-schema#"
    sub = [(s, o) for s, p, o, k, _, _ in triples if p == SUB and k != "literal"]
    up = closure_pairs(sub)
    typed = {(s, o) for s, p, o, k, _, _ in triples if p == TYPE and k != "literal"}
    member = typed | {(s, d) for s, c in typed for (a, d) in up if a == c}
    pairs = {tuple(sorted((s, o))) for s, p, o, k, _, _ in triples if p == owl + "disjointWith" and k != "literal" and s != o}
    want = {("disjoint", s, a, b, None) for a, b in pairs for s, c in member if c == a and (s, b) in member}
    functional = {s for s, p, o, *_ in triples if p == TYPE and o == owl + "FunctionalProperty"}
    vals = defaultdict(set)
    for s, p, o, k, dt, lg in triples:
        if p in functional:
            vals[(s, p)].add((o, k, dt, lg))
    want |= {("functional", s, p, None, len(v)) for (s, p), v in vals.items() if len(v) >= 2}
    assert {tuple(x) for x in cg.check_axioms(spark, small_dir).collect()} == want

    classes = {s for s, p, o, k, _, _ in triples if p == TYPE and o == owl + "Class" and s.startswith(O)}
    has = defaultdict(set)
    for s, p, o, k, dt, lg in triples:
        has[s].add((p, lg if k == "literal" else None))
    preds = defaultdict(set)
    for s, p, *_ in triples:
        preds[s].add(p)
    exp = {("class_label", c, (LABEL, "en") in has[c]) for c in classes}
    exp |= {("class_parent", c, SUB in preds[c]) for c in classes if c not in (O + "Place", O + "Agent")}
    props = {s for s, p, o, *_ in triples if p == TYPE and o == owl + "ObjectProperty"}
    exp |= {("property_domain_range", p, r + "domain" in preds[p] and r + "range" in preds[p]) for p in props}
    part_count = defaultdict(int)
    for s, p, *_ in triples:
        if p == O + "partOf":
            part_count[s] += 1
    exp |= {("facility_one_place", f, part_count[f] == 1) for f in instances(triples, O + "Facility")}
    exp |= {("person_named", x, bool({foaf + "givenName", foaf + "name"} & preds[x]))
            for x in instances(triples, O + "Person")}
    assert {tuple(x) for x in cg.check_expectations(spark, small_dir).collect()} == exp


def test_merge_sources_and_coordinates(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/graph_lines.parquet").select("file", "line").collect()
    people = [(f, line) for f, line in raw if f.startswith("people-a-") or f.startswith("people-b-")]
    assert {tuple(x) for x in cg.merge_people_sources(spark, small_dir).collect()} == _python_parse(people)

    def repair(raw_text, digits, limit):
        t = raw_text.strip()
        neg = t.startswith("-")
        body = re.sub(r"^[-+]", "", t)
        text = body.replace(",", ".") if len(re.findall(r"[.,]", body)) <= 1 else (
            re.sub(r"[.,]", "", body)[:digits] + "." + re.sub(r"[.,]", "", body)[digits:])
        if not re.fullmatch(r"(\d+\.?\d*|\.\d+)", text):
            return None
        v = -float(text) if neg else float(text)
        return v if abs(v) <= limit else None

    geo = "http://www.w3.org/2003/01/geo/wgs84_pos#"
    for r in cg.repair_coordinates(spark, small_dir).collect():
        lat = r.p == geo + "lat"
        want = repair(r.raw, 2 if lat else 1, 90.0 if lat else 180.0)
        assert (want is None and r.value is None) or abs(want - r.value) < 1e-9


def test_merging_a_batch_shuffles_no_stored_triple(spark, tmp_path):
    def lines(file, numbers):
        return spark.createDataFrame([(file, n, f'<http://e/{n}> <http://e/p> "{n}" .') for n in numbers],
                                     "file string, line_no long, line string")

    store, batches = str(tmp_path / "store"), str(tmp_path / "log")
    assert cg.merge_batch(spark, lines("a", range(50)), store, batches, "a")
    assert cg.merge_batch(spark, lines("b", range(40, 60)), store, batches, "b")
    assert not cg.merge_batch(spark, lines("b", range(99)), store, batches, "b")
    # A stop after the triples were written and before the batch was noted.
    assert cg.merge_batch(spark, lines("b", range(40, 60)), store, str(tmp_path / "lost_log"), "b")
    stored = spark.read.parquet(store)
    assert sorted(r.s for r in stored.collect()) == sorted(f"http://e/{n}" for n in range(60))
    assert {r.batch: r["count"] for r in stored.groupBy("batch").count().collect()} == {"a": 50, "b": 10}
    files = {f.name.split("_")[-1].split(".")[0] for f in (tmp_path / "store" / "batch=a").glob("*.parquet")}
    assert len(files) > 1  # dealt to buckets by their terms
