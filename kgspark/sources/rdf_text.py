"""Bulk Turtle, RDF/XML and JSON-LD export and load for machine-written files.

Writers group the triple table by subject and format one record per subject with native
string and array functions. Every output file starts with its own header (prefix lines,
XML root and namespace declarations) so that each part file is a complete document that a
later job can read on its own.

Readers handle the flat, machine-written shapes these writers produce (and the common
hand-written ones of the same shape): Turtle subject blocks separated by blank lines, flat
``rdf:Description`` records, and JSON-LD node objects. Nested syntax is rejected, not
guessed. Parsing runs as regular expressions and higher-order array functions inside
Spark, one record at a time, so files split across tasks like any text input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..terms import DEFAULT_PREFIXES, RDF_TYPE, TRIPLE_COLUMNS, XSD_STRING
from .ntriples import escape_literal, unescape_literal

_LOCAL = r"^[A-Za-z_][A-Za-z0-9_-]*$"


def _ordered_prefixes(prefixes: dict[str, str]) -> list[tuple[str, str]]:
    """Longest namespace first, so a namespace inside another never shadows it."""
    return sorted(prefixes.items(), key=lambda kv: -len(kv[1]))


def shorten_iri(c: Column, prefixes: dict[str, str]) -> Column:
    """``prefix:local`` when the IRI starts with a namespace and the rest is a plain local
    name, else the IRI in angle brackets."""
    out = F.concat(F.lit("<"), c, F.lit(">"))
    for pfx, ns in reversed(_ordered_prefixes(prefixes)):
        rest = F.substring(c, len(ns) + 1, 1 << 30)
        ok = c.startswith(ns) & rest.rlike(_LOCAL)
        out = F.when(ok, F.concat(F.lit(pfx + ":"), rest)).otherwise(out)
    return out


def _turtle_object(prefixes: dict[str, str]) -> Column:
    o, kind, dt, lang = F.col("o"), F.col("o_kind"), F.col("o_dt"), F.col("o_lang")
    lit = F.concat(F.lit('"'), escape_literal(o), F.lit('"'))
    return (
        F.when(kind == "iri", shorten_iri(o, prefixes))
        .when(kind == "bnode", o)
        .when(lang != "", F.concat(lit, F.lit("@"), lang))
        .when((dt == "") | (dt == XSD_STRING), lit)
        .otherwise(F.concat(lit, F.lit("^^"), shorten_iri(dt, prefixes)))
    )


def prefix_header(prefixes: dict[str, str]) -> str:
    return "".join(f"@prefix {p}: <{ns}> .\n" for p, ns in prefixes.items())


def turtle_blocks(g: DataFrame, prefixes: dict[str, str] = DEFAULT_PREFIXES) -> DataFrame:
    """(s, block): one Turtle statement per subject, its predicate-object pairs sorted by
    (p, o, o_kind, o_dt, o_lang) in code-point order and joined by ``' ;'``, a line break and
    four spaces, ending ``' .'``. ``rdf:type`` as predicate is written ``a``."""
    pred = F.when(F.col("p") == RDF_TYPE, F.lit("a")).otherwise(shorten_iri(F.col("p"), prefixes))
    pair = F.struct(*[F.col(c) for c in ["p", "o", "o_kind", "o_dt", "o_lang"]],
                    F.concat(pred, F.lit(" "), _turtle_object(prefixes)).alias("text"))
    grouped = g.groupBy("s").agg(F.array_sort(F.collect_list(pair)).alias("_pairs"))
    subj = F.when(F.col("s").startswith("_:"), F.col("s")).otherwise(shorten_iri(F.col("s"), prefixes))
    body = F.array_join(F.transform("_pairs", lambda x: x["text"]), " ;\n    ")
    return grouped.select("s", F.concat(subj, F.lit(" "), body, F.lit(" .")).alias("block"))


def _group_keys(spark: SparkSession, n: int) -> DataFrame:
    """(_f, _key) for groups 0..n-1: a key that hash partitioning into ``n`` partitions sends
    to partition ``_f``, so repartitioning by ``_key`` gives every group a task of its own
    and no task is left empty."""
    cand = spark.range(64 * n).select(F.col("id").alias("_key"), F.pmod(F.hash(F.col("id")), F.lit(n)).alias("_f"))
    return cand.groupBy(F.col("_f").cast("int").alias("_f")).agg(F.min("_key").alias("_key"))


def write_with_header(records: DataFrame, path: str, header: str, footer: str | None = None,
                      files: int | None = None, sep: str = "\n") -> None:
    """Write text records (column ``value``) so that every output file starts with ``header``
    (and ends with ``footer``), records separated by ``sep``.

    Records are spread over ``files`` groups by hash; each group is written by one task,
    which sorts the group's header row first, so every part file is a complete document.
    The group table has one row per output file.
    """
    spark = records.sparkSession
    n = files or max(int(spark.conf.get("spark.sql.shuffle.partitions", "200")), 1)
    keys = _group_keys(spark, n)
    body = records.select(F.pmod(F.xxhash64("value"), F.lit(n)).cast("int").alias("_f"), F.lit(1).alias("_k"),
                          F.concat(F.col("value"), F.lit(sep[:-1])).alias("value"))
    body = body.join(F.broadcast(keys), "_f").drop("_f")
    parts = [body, keys.select("_key", F.lit(0).alias("_k"), F.lit(header.removesuffix("\n")).alias("value"))]
    if footer is not None:
        parts.append(keys.select("_key", F.lit(2).alias("_k"), F.lit(footer.removesuffix("\n")).alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    (out.repartition(n, "_key").sortWithinPartitions("_key", "_k", "value").select("value")
     .write.mode("overwrite").text(path))


def write_turtle(g: DataFrame, path: str, prefixes: dict[str, str] = DEFAULT_PREFIXES, files: int | None = None) -> None:
    """Turtle files of one block per subject; every file starts with all prefix lines and
    blocks are separated by blank lines."""
    blocks = turtle_blocks(g, prefixes).select(F.col("block").alias("value"))
    write_with_header(blocks, path, prefix_header(prefixes) + "\n", files=files, sep="\n\n")


# ---------------------------------------------------------------- Turtle reading

_T_IRI = r"<[^<>\"{}|^`\\\x00-\x20]*>"
_T_STR = r'"(?:[^"\\\r\n]++|\\.)*+"'
_T_PNAME = r"[A-Za-z_][A-Za-z0-9_-]*:(?:[A-Za-z0-9_](?:[A-Za-z0-9_.-]*[A-Za-z0-9_-])?)?"
_T_LIT = _T_STR + r"(?:@[A-Za-z]+(?:-[A-Za-z0-9]+)*|\^\^(?:" + _T_IRI + "|" + _T_PNAME + "))?"
_T_BNODE = r"_:[A-Za-z0-9_](?:[A-Za-z0-9_.-]*[A-Za-z0-9_-])?"
TURTLE_TOKEN = "(" + "|".join([_T_IRI, _T_LIT, _T_BNODE, _T_PNAME, r"a(?=[\s<\"_])", r"[;,.\[\]()]"]) + ")"
_PREFIX_LINE = r"@prefix\s+([A-Za-z_][A-Za-z0-9_-]*)?:\s*<([^>]*)>\s*\."
_PUNCT = [";", ",", ".", "[", "]", "(", ")"]

_PAIR = T.ArrayType(T.StructType([T.StructField("p", T.StringType()), T.StructField("o", T.StringType())]))


def _walk(tokens: Column) -> Column:
    """Predicate-object pairs of a block's tokens after the subject, or NULL when the tokens
    are not ``pred obj (, obj)* (; pred obj (, obj)*)* [;] .`` (nested syntax included)."""
    init = F.struct(F.lit(0).alias("m"), F.lit(None).cast("string").alias("p"),
                    F.array().cast(_PAIR).alias("out"), F.lit(False).alias("bad"))

    def step(acc: Column, tok: Column) -> Column:
        m, p, out, bad = acc["m"], acc["p"], acc["out"], acc["bad"]
        term = ~tok.isin(_PUNCT)
        pred_ok = term & ~tok.startswith('"') & ~tok.startswith("_:")
        new_m = (
            F.when(bad, m)
            .when((m == 0) & pred_ok, F.lit(1))
            .when((m == 0) & (tok == ".") & p.isNotNull(), F.lit(3))
            .when((m == 1) & term, F.lit(2))
            .when((m == 2) & (tok == ","), F.lit(1))
            .when((m == 2) & (tok == ";"), F.lit(0))
            .when((m == 2) & (tok == "."), F.lit(3))
            .otherwise(F.lit(-1))
        )
        new_p = F.when((m == 0) & pred_ok, tok).otherwise(p)
        new_out = F.when((m == 1) & term & ~bad, F.concat(out, F.array(F.struct(p.alias("p"), tok.alias("o"))))).otherwise(out)
        return F.struct(F.when(new_m == -1, m).otherwise(new_m).alias("m"), new_p.alias("p"), new_out.alias("out"),
                        (bad | (new_m == -1)).alias("bad"))

    return F.aggregate(tokens, init, step, lambda acc: F.when(~acc["bad"] & (acc["m"] == 3), acc["out"]))


def _expand(tok: Column, pmap: Column) -> Column:
    """IRI of an IRI token, a prefixed name (NULL for an unknown prefix) or ``a``."""
    pfx = F.substring_index(tok, ":", 1)
    local = F.substring(tok, F.length(pfx) + 2, 1 << 30)
    return (
        F.when(tok.startswith("<"), F.substring(tok, F.lit(2), F.length(tok) - 2))
        .when(tok == "a", F.lit(RDF_TYPE))
        .otherwise(F.concat(F.try_element_at(pmap, pfx), local))
    )


def _declared(tok: Column, pmap: Column) -> Column:
    """Whether a token names no prefix, or one that the file declares."""
    name = F.when(tok.startswith('"'), F.regexp_extract(tok, r'(?s)"\^\^([^<"]*)$', 1)).otherwise(tok)
    plain = name.isin("", "a", *_PUNCT) | name.startswith("<") | name.startswith("_:")
    return plain | F.map_contains_key(pmap, F.substring_index(name, ":", 1))


_LIT_PARTS = r'(?s)^"(.*)"(?:@([A-Za-z0-9-]+)|\^\^(.+))?$'


def parse_turtle_blocks(blocks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(triples, rejects) from Turtle records with columns (file, block, prefixes); prefixes
    is a map from prefix to namespace. A rejected block is returned whole with its file; a block is
    also rejected when it uses a prefix that is not declared."""
    toks = F.regexp_extract_all(F.col("block"), F.lit(TURTLE_TOKEN), 1)
    leftover = F.regexp_replace(F.col("block"), TURTLE_TOKEN, "")
    parsed = blocks.withColumn("_toks", toks).withColumn(
        "_pairs", F.when(leftover.rlike(r"^\s*$"), _walk(F.slice("_toks", 2, 1 << 30))))
    parsed = parsed.withColumn("_subj", F.col("_toks")[0])
    subj_ok = F.col("_subj").isNotNull() & ~F.col("_subj").isin(_PUNCT) & ~F.col("_subj").startswith('"')
    pm = F.col("prefixes")
    declared = F.forall("_toks", lambda tok: _declared(tok, pm))
    readable = F.coalesce(subj_ok & (F.size("_pairs") > 0) & declared, F.lit(False))
    good, rejects = parsed.filter(readable), parsed.filter(~readable).select("file", "block")
    flat = good.select(
        F.when(F.col("_subj").startswith("_:"), F.col("_subj")).otherwise(_expand(F.col("_subj"), pm)).alias("s"),
        F.explode("_pairs").alias("_x"), "prefixes")
    o = F.col("_x.o")
    kind = F.when(o.startswith('"'), "literal").when(o.startswith("_:"), "bnode").otherwise("iri")
    lex = F.regexp_extract(o, _LIT_PARTS, 1)
    lang = F.regexp_extract(o, _LIT_PARTS, 2)
    dt_tok = F.regexp_extract(o, _LIT_PARTS, 3)
    triples = flat.select(
        "s",
        _expand(F.col("_x.p"), pm).alias("p"),
        F.when(kind == "literal", lex).when(kind == "bnode", o).otherwise(_expand(o, pm)).alias("o"),
        kind.alias("o_kind"),
        F.when(kind != "literal", F.lit("")).when(lang != "", F.lit("")).when(dt_tok != "", _expand(dt_tok, pm))
        .otherwise(F.lit(XSD_STRING)).alias("o_dt"),
        F.when(kind == "literal", F.lower(lang)).otherwise(F.lit("")).alias("o_lang"),
    )
    lit = F.col("o_kind") == "literal"
    decoded = triples.withColumn("o", F.when(lit, unescape_literal(F.col("o"))).otherwise(F.col("o")))
    return decoded.select(*TRIPLE_COLUMNS), rejects


def read_turtle(spark: SparkSession, paths: str | list[str]) -> tuple[DataFrame, DataFrame]:
    """(distinct triples, rejected blocks) of machine-written Turtle files: ``@prefix``
    lines and subject blocks separated by blank lines. Blank-node labels are kept as written."""
    recs = spark.read.option("lineSep", "\n\n").text(paths).select(
        F.input_file_name().alias("file"), F.trim(F.col("value")).alias("block")).filter(F.col("block") != "")
    is_prefix = F.col("block").startswith("@prefix")
    decl = recs.filter(is_prefix).select("file", F.explode(F.regexp_extract_all(
        F.col("block"), F.lit(_PREFIX_LINE), 0)).alias("_d")).select(
        "file", F.coalesce(F.regexp_extract("_d", _PREFIX_LINE, 1), F.lit("")).alias("k"),
        F.regexp_extract("_d", _PREFIX_LINE, 2).alias("v")).distinct()
    pmaps = decl.groupBy("file").agg(F.map_from_entries(F.collect_list(F.struct("k", "v"))).alias("prefixes"))
    blocks = recs.filter(~is_prefix).join(pmaps, "file", "left").withColumn(
        "prefixes", F.coalesce(F.col("prefixes"), F.create_map().cast("map<string,string>")))
    triples, rejects = parse_turtle_blocks(blocks)
    return triples.distinct(), rejects


# ---------------------------------------------------------------- RDF/XML

def _xml_escape(c: Column) -> Column:
    out = F.replace(c, F.lit("&"), F.lit("&amp;"))
    out = F.replace(out, F.lit("<"), F.lit("&lt;"))
    out = F.replace(out, F.lit(">"), F.lit("&gt;"))
    return F.replace(out, F.lit('"'), F.lit("&quot;"))


# The local name of an IRI, which no name character comes before.
_LOCAL_END = r"(?<![A-Za-z0-9_.-])[0-9.-]*([A-Za-z_][A-Za-z0-9_.-]*)$"


def rdfxml_records(g: DataFrame, prefixes: dict[str, str] = DEFAULT_PREFIXES, entities: bool = False) -> DataFrame:
    """(s, record): one ``rdf:Description`` element per subject. Predicates in a known
    namespace use its prefix; others declare a namespace on the property element. With
    ``entities``, IRIs in attribute values start with a ``&prefix;`` entity reference."""

    def attr_iri(c: Column) -> Column:
        out = _xml_escape(c)
        if entities:
            for pfx, uri in reversed(_ordered_prefixes(prefixes)):
                rest = _xml_escape(F.substring(c, len(uri) + 1, 1 << 30))
                out = F.when(c.startswith(uri), F.concat(F.lit(f"&{pfx};"), rest)).otherwise(out)
        return out

    # The parts of a predicate are columns of their own, so that it is taken apart once for each triple.
    g = g.withColumn("_local", F.regexp_extract("p", _LOCAL_END, 1))
    g = g.withColumn("_ns", F.substring("p", F.lit(1), F.length("p") - F.length("_local")))
    qname = F.lit(None).cast("string")
    for pfx, uri in reversed(_ordered_prefixes(prefixes)):
        qname = F.when(F.col("_ns") == uri, F.concat(F.lit(pfx + ":"), F.col("_local"))).otherwise(qname)
    g = g.withColumn("_qname", qname)
    decl = F.when(F.col("_qname").isNull(), F.concat(F.lit(' xmlns:ns0="'), _xml_escape(F.col("_ns")), F.lit('"'))).otherwise(F.lit(""))
    name = F.coalesce("_qname", F.concat(F.lit("ns0:"), F.col("_local")))
    o, kind, dt, lang = F.col("o"), F.col("o_kind"), F.col("o_dt"), F.col("o_lang")
    attrs = (
        F.when(kind == "iri", F.concat(F.lit(' rdf:resource="'), attr_iri(o), F.lit('"')))
        .when(kind == "bnode", F.concat(F.lit(' rdf:nodeID="'), F.substring(o, 3, 1 << 30), F.lit('"')))
        .when(lang != "", F.concat(F.lit(' xml:lang="'), lang, F.lit('"')))
        .when((dt != "") & (dt != XSD_STRING), F.concat(F.lit(' rdf:datatype="'), attr_iri(dt), F.lit('"')))
        .otherwise(F.lit(""))
    )
    elem = F.when(kind != "literal", F.concat(F.lit("  <"), name, decl, attrs, F.lit("/>"))).otherwise(
        F.concat(F.lit("  <"), name, decl, attrs, F.lit(">"), _xml_escape(o), F.lit("</"), name, F.lit(">")))
    pair = F.struct(*[F.col(c) for c in ["p", "o", "o_kind", "o_dt", "o_lang"]], elem.alias("text"))
    grouped = g.groupBy("s").agg(F.array_sort(F.collect_list(pair)).alias("_pairs"))
    about = F.when(F.col("s").startswith("_:"), F.concat(F.lit('rdf:nodeID="'), F.substring("s", 3, 1 << 30), F.lit('"'))
                   ).otherwise(F.concat(F.lit('rdf:about="'), attr_iri(F.col("s")), F.lit('"')))
    body = F.array_join(F.transform("_pairs", lambda x: x["text"]), "\n")
    return grouped.select("s", F.concat(F.lit("<rdf:Description "), about, F.lit(">\n"), body,
                                        F.lit("\n</rdf:Description>")).alias("record"))


def write_rdfxml(g: DataFrame, path: str, prefixes: dict[str, str] = DEFAULT_PREFIXES, files: int | None = None,
                 entities: bool = False) -> None:
    """RDF/XML files: every file is one ``rdf:RDF`` document with the namespaces declared at
    its root and one description record per subject. With ``entities`` the document type
    declares one entity per prefix and attribute IRIs use them."""
    ns = " ".join(f'xmlns:{p}="{u}"' for p, u in prefixes.items())
    dtd = ""
    if entities:
        dtd = "<!DOCTYPE rdf:RDF [\n" + "".join(f'  <!ENTITY {p} "{u}">\n' for p, u in prefixes.items()) + "]>\n"
    header = f'<?xml version="1.0" encoding="utf-8"?>\n{dtd}<rdf:RDF {ns}>\n'
    recs = rdfxml_records(g, prefixes, entities).select(F.col("record").alias("value"))
    write_with_header(recs, path, header, footer="</rdf:RDF>\n", files=files, sep="\n")


_ENTITY = r"<!ENTITY\s+([A-Za-z_][\w.-]*)\s+\"([^\"]*)\"\s*>"
_XMLNS = r"xmlns:([A-Za-z_][\w.-]*)=\"([^\"]*)\""
_DESC = r"(?s)<rdf:Description\b[^>]*?(?:/>|>.*?</rdf:Description>)"
_PROP = r"(?s)<([A-Za-z_][\w.-]*:[A-Za-z_][\w.-]*)((?:\s+[\w.:-]+=\"[^\"]*\")*)\s*(?:/>|>(.*?)</\1>)"


def _attr(attrs: Column, name: str) -> Column:
    rx = r"\s" + name.replace(".", r"\.") + r"=\"([^\"]*)\""
    return F.when(attrs.rlike(rx), F.regexp_extract(attrs, rx, 1))


def _declared_namespace(attrs: Column, prefix: Column) -> Column:
    """The namespace that a tag's attributes declare for ``prefix``, or NULL."""
    start = F.concat(F.lit("xmlns:"), prefix, F.lit('="'))
    after = F.call_function("substring_index", attrs, start, F.lit(-1))
    return F.when(attrs.contains(start), F.substring_index(after, '"', 1))


def _xml_unescape(c: Column) -> Column:
    out = F.replace(c, F.lit("&lt;"), F.lit("<"))
    out = F.replace(out, F.lit("&gt;"), F.lit(">"))
    out = F.replace(out, F.lit("&quot;"), F.lit('"'))
    out = F.replace(out, F.lit("&apos;"), F.lit("'"))
    return F.replace(out, F.lit("&amp;"), F.lit("&"))


def _expand_entities(text: Column, entities: Column) -> Column:
    """Replace ``&name;`` references by the DTD entity values of the document."""
    return F.aggregate(F.map_entries(entities), text,
                       lambda acc, e: F.replace(acc, F.concat(F.lit("&"), e["key"], F.lit(";")), e["value"]))


def read_rdfxml(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Distinct triples of flat RDF/XML documents: ``rdf:Description`` records whose
    properties are empty elements with ``rdf:resource`` or ``rdf:nodeID``, or text elements
    with ``xml:lang`` or ``rdf:datatype``. DTD entities and namespace prefixes (at the root, on
    the record or on the property element) are expanded.

    Text is cut where a record ends, so tasks share large files and hold one record at a time. The
    heads of the files, with their entities and prefixes, are read first and sent to all tasks."""
    texts = spark.read.option("lineSep", "rdf:Description>").text(paths).select(F.input_file_name().alias("file"), "value")
    heads = texts.where(F.col("value").contains("<!DOCTYPE") | F.col("value").contains("<rdf:RDF")).select(
        "file", F.regexp_extract("value", r"<rdf:RDF\b[^>]*>", 0).alias("root"),
        F.substring_index("value", "<rdf:RDF", 1).alias("dtd"))
    heads = heads.select(
        "file",
        F.map_from_arrays(F.regexp_extract_all("dtd", F.lit(_ENTITY), 1), F.regexp_extract_all("dtd", F.lit(_ENTITY), 2)).alias("_ents"),
        F.map_from_arrays(F.regexp_extract_all("root", F.lit(_XMLNS), 1), F.regexp_extract_all("root", F.lit(_XMLNS), 2)).alias("_ns"))
    # What does not end in a closing tag is an opening tag without attributes or the end of a file.
    descs = texts.where(F.col("value").endswith("</")).select("file", F.explode(F.regexp_extract_all(
        F.concat("value", F.lit("rdf:Description>")), F.lit(_DESC), 0)).alias("d"))
    inner = F.regexp_replace(F.regexp_replace("d", r"^<rdf:Description\b[^>]*>", ""), r"</rdf:Description>$", "")
    props = descs.select("file", F.regexp_extract("d", r"^<rdf:Description\b([^>]*?)/?>", 1).alias("head"),
                         F.explode(F.regexp_extract_all(inner, F.lit(_PROP), 0)).alias("e"))
    none = F.create_map().cast("map<string,string>")
    props = props.join(F.broadcast(heads), "file", "left").withColumns(
        {"_ents": F.coalesce("_ents", none), "_ns": F.coalesce("_ns", none)})
    # Each part is a column of its own, so that no expression is matched again for every use.
    props = props.withColumns({f"_{i}": F.regexp_extract("e", _PROP, i) for i in (1, 2, 3)})
    head, name, attrs, text, ents = (F.col(c) for c in ("head", "_1", "_2", "_3", "_ents"))
    props = props.withColumns({
        "_about": _attr(head, "rdf:about"), "_node": _attr(head, "rdf:nodeID"), "_resource": _attr(attrs, "rdf:resource"),
        "_nid": _attr(attrs, "rdf:nodeID"), "_dt": _attr(attrs, "rdf:datatype"), "_lang": _attr(attrs, "xml:lang")})
    subj = F.coalesce(_xml_unescape(_expand_entities(F.col("_about"), ents)), F.concat(F.lit("_:"), F.col("_node")))
    pfx = F.substring_index(name, ":", 1)
    ns_uri = F.coalesce(_declared_namespace(attrs, pfx), _declared_namespace(head, pfx), F.try_element_at(F.col("_ns"), pfx))
    p = F.concat(_xml_unescape(_expand_entities(ns_uri, ents)), F.substring_index(name, ":", -1))
    res, nid, dt, lang = (F.col(c) for c in ("_resource", "_nid", "_dt", "_lang"))
    kind = F.when(res.isNotNull(), "iri").when(nid.isNotNull(), "bnode").otherwise("literal")
    o = (F.when(res.isNotNull(), _xml_unescape(_expand_entities(res, ents)))
         .when(nid.isNotNull(), F.concat(F.lit("_:"), nid))
         .otherwise(_xml_unescape(text)))
    triples = props.select(
        subj.alias("s"), p.alias("p"), o.alias("o"), kind.alias("o_kind"),
        F.when(kind != "literal", F.lit("")).when(lang.isNotNull(), F.lit(""))
        .when(dt.isNotNull(), _xml_unescape(_expand_entities(dt, ents))).otherwise(F.lit(XSD_STRING)).alias("o_dt"),
        F.when((kind == "literal") & lang.isNotNull(), F.lower(lang)).otherwise(F.lit("")).alias("o_lang"),
    )
    return triples.filter(F.col("s").isNotNull() & F.col("p").isNotNull()).distinct()


# ---------------------------------------------------------------- JSON-LD

def json_string(c: Column) -> Column:
    """JSON text of a string value (quoted and escaped)."""
    return F.regexp_extract(F.to_json(F.struct(c.alias("v"))), r'^\{"v":(.*)\}$', 1)


def jsonld_nodes(g: DataFrame, context: dict[str, str] = DEFAULT_PREFIXES) -> DataFrame:
    """(s, node): one JSON-LD node object per subject, as JSON text. Property names are
    compact IRIs under ``context`` (full IRIs otherwise); ``rdf:type`` becomes ``@type``;
    every value is an array of value or node objects, sorted."""
    def compact(c: Column) -> Column:
        short = shorten_iri(c, context)
        return F.when(short.startswith("<"), c).otherwise(short)

    o, kind, dt, lang = F.col("o"), F.col("o_kind"), F.col("o_dt"), F.col("o_lang")
    val = (
        F.when(kind != "literal", F.to_json(F.struct(o.alias("@id"))))
        .when(lang != "", F.to_json(F.struct(o.alias("@value"), lang.alias("@language"))))
        .when((dt == "") | (dt == XSD_STRING), F.to_json(F.struct(o.alias("@value"))))
        .otherwise(F.to_json(F.struct(o.alias("@value"), compact(dt).alias("@type"))))
    )
    is_type = (F.col("p") == RDF_TYPE) & (kind == "iri")
    key = F.when(is_type, F.lit("@type")).otherwise(compact(F.col("p")))
    v = F.when(is_type, json_string(compact(o))).otherwise(val)
    per_p = g.select("s", key.alias("k"), v.alias("v")).groupBy("s", "k").agg(
        F.array_join(F.array_sort(F.collect_list("v")), ",").alias("vs"))
    members = F.concat(json_string(F.col("k")), F.lit(":["), F.col("vs"), F.lit("]"))
    nodes = per_p.groupBy("s").agg(F.array_join(F.array_sort(F.collect_list(members)), ",").alias("_m"))
    return nodes.select("s", F.concat(F.lit('{"@id":'), json_string(F.col("s")), F.lit(","), F.col("_m"),
                                      F.lit("}")).alias("node"))


def write_jsonld(g: DataFrame, path: str, context: dict[str, str] = DEFAULT_PREFIXES) -> None:
    """JSON-LD as JSON lines: one document per subject, each with the supplied context."""
    import json

    ctx = json.dumps({"@context": context})[:-1]
    nodes = jsonld_nodes(g, context)
    line = F.concat(F.lit(ctx + ',"@graph":['), F.col("node"), F.lit("]}"))
    nodes.select(line.alias("value")).write.mode("overwrite").text(path)


_MAP = "map<string,string>"


def _node_triples(nodes: DataFrame, context: dict[str, str], vocab: str | None) -> DataFrame:
    """Triples of parsed node objects (column ``node``, a string map keeping nested JSON as
    text) under a term and prefix context."""
    ctx = F.create_map(*[x for k, v in context.items() for x in (F.lit(k), F.lit(v))]) if context else \
        F.create_map().cast(_MAP)

    def expand(c: Column) -> Column:
        pfx = F.substring_index(c, ":", 1)
        has_pfx = c.contains(":") & F.try_element_at(ctx, pfx).isNotNull()
        return (F.when(c.rlike(r"^[a-z][a-z0-9+.-]*://") | c.startswith("_:"), c)
                .when(has_pfx, F.concat(F.try_element_at(ctx, pfx), F.substring(c, F.length(pfx) + 2, 1 << 30)))
                .when(F.try_element_at(ctx, c).isNotNull(), F.try_element_at(ctx, c))
                .otherwise(F.concat(F.lit(vocab or ""), c) if vocab else F.lit(None).cast("string")))

    subj = expand(F.col("node")["@id"])
    entries = nodes.select(subj.alias("s"), F.explode(F.map_entries("node")).alias("e")).filter(
        F.col("s").isNotNull() & ~F.col("e.key").isin("@id", "@context"))
    raw = F.col("e.value")
    items = F.when(raw.startswith("["), F.from_json(raw, "array<string>")).otherwise(F.array(raw))
    vals = entries.select("s", F.col("e.key").alias("k"), F.explode(items).alias("v"))
    obj = F.when(F.col("v").startswith("{"), F.from_json(F.col("v"), _MAP))
    is_type = F.col("k") == "@type"
    ref = F.coalesce(obj["@id"], F.when(is_type, F.col("v")))
    kind = F.when(ref.isNotNull(), F.when(ref.startswith("_:"), "bnode").otherwise("iri")).otherwise("literal")
    lex = F.coalesce(obj["@value"], F.when(obj.isNull(), F.col("v")))
    dt = obj["@type"]
    lang = obj["@language"]
    triples = vals.select(
        "s",
        F.when(is_type, F.lit(RDF_TYPE)).otherwise(expand(F.col("k"))).alias("p"),
        F.when(kind == "literal", lex).otherwise(expand(ref)).alias("o"),
        kind.alias("o_kind"),
        F.when(kind != "literal", F.lit("")).when(lang.isNotNull(), F.lit("")).when(dt.isNotNull(), expand(dt))
        .otherwise(F.lit(XSD_STRING)).alias("o_dt"),
        F.when((kind == "literal") & lang.isNotNull(), F.lower(lang)).otherwise(F.lit("")).alias("o_lang"),
    )
    return triples.filter(F.col("p").isNotNull() & F.col("o").isNotNull() & F.col("o_dt").isNotNull())


def read_jsonld(spark: SparkSession, paths: str | list[str], context: dict[str, str], vocab: str | None = None
                ) -> DataFrame:
    """Distinct triples of JSON-LD records (one JSON document per line): a node object, or an
    object whose ``@graph`` lists node objects. Terms are read with the supplied context
    (term or prefix to IRI) and ``@vocab``; ``@id``, ``@type``, ``@value`` and ``@language``
    are understood. A document's own ``@context`` is not read."""
    docs = spark.read.text(paths).select(F.from_json(F.col("value"), _MAP).alias("doc")).filter(F.col("doc").isNotNull())
    graph = docs.filter(F.col("doc")["@graph"].isNotNull()).select(
        F.explode(F.from_json(F.col("doc")["@graph"], "array<string>")).alias("_n")).select(
        F.from_json(F.col("_n"), _MAP).alias("node"))
    single = docs.filter(F.col("doc")["@graph"].isNull()).select(F.col("doc").alias("node"))
    return _node_triples(graph.unionByName(single), context, vocab).distinct()

