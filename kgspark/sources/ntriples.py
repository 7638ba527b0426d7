"""Bulk N-Triples reading and writing.

Lines are parsed with one Java regular expression per line on the executors, so loading is
a map-only job that splits like any text input. Escapes are decoded with native string
functions, so no row leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import trim_ws
from ..terms import TRIPLE_COLUMNS, XSD_STRING

_IRI = r'<[^<>"{}|^`\\\x00-\x20]*>'
_BNODE = r"_:[A-Za-z0-9_](?:[A-Za-z0-9_.\-]*[A-Za-z0-9_\-])?"
_STR = r'"(?:[^"\\\r\n]++|\\[tbnrf"\'\\]|\\u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8})*+"'
_LIT = _STR + r"(?:@[A-Za-z]+(?:-[A-Za-z0-9]+)*|\^\^" + _IRI + ")?"
LINE_PATTERN = (
    rf"^\s*({_IRI}|{_BNODE})[ \t]*({_IRI})[ \t]*({_IRI}|{_BNODE}|{_LIT})[ \t]*\.\s*(?:#.*)?$"
)
_LIT_PARTS = r'(?s)^"(.*)"(?:@([A-Za-z0-9-]+)|\^\^<([^>]*)>)?$'

# An escape sequence, a surrogate pair written as two \u escapes, or a run of other text.
_ESC_TOKEN = (r"\\u[dD][89abAB][0-9a-fA-F]{2}\\u[dD][c-fC-F][0-9a-fA-F]{2}"
              r"|\\u[0-9a-fA-F]{4}|\\U[0-9a-fA-F]{8}|\\.|[^\\]+|\\")
# The one-character escapes of N-Triples and Turtle strings and the characters they stand for.
_SIMPLE_ESCAPES = {"t": "\t", "b": "\b", "n": "\n", "r": "\r", "f": "\f", '"': '"', "'": "'", "\\": "\\"}


def _decode_token(tok: Column) -> Column:
    simple = F.lit(None).cast("string")
    for ch, out in _SIMPLE_ESCAPES.items():
        simple = F.when(tok == "\\" + ch, F.lit(out)).otherwise(simple)
    return (
        F.when(~tok.startswith("\\"), tok)
        .when(F.length(tok) == 12, F.decode(F.unhex(F.concat(F.substring(tok, 3, 4), F.substring(tok, 9, 4))), "UTF-16BE"))
        .when(tok.startswith("\\u") & (F.length(tok) == 6), F.decode(F.unhex(F.substring(tok, 3, 4)), "UTF-16BE"))
        .when(tok.startswith("\\U") & (F.length(tok) == 10), F.decode(F.unhex(F.substring(tok, 3, 8)), "UTF-32"))
        .otherwise(F.coalesce(simple, tok))
    )


def unescape_literal(c: Column) -> Column:
    """Decode string escapes (\\t \\b \\n \\r \\f \\" \\' \\\\ \\uXXXX \\UXXXXXXXX, surrogate pairs
    joined) with native functions: the text is cut into escape and plain tokens, each escape
    is decoded from its hexadecimal code, and the tokens are joined again."""
    toks = F.regexp_extract_all(c, F.lit(_ESC_TOKEN), 0)
    return F.when(c.contains("\\"), F.array_join(F.transform(toks, _decode_token), "")).otherwise(c)


def _is_skipped(line: Column) -> Column:
    t = trim_ws(line)
    return line.isNull() | (t == "") | t.startswith("#")


def parse_lines(lines: DataFrame, file_col: str = "file", line_col: str = "line",
                line_no_col: str = "line_no") -> tuple[DataFrame, DataFrame]:
    """Parse raw N-Triples lines into (triples, rejects).

    ``triples`` has the six triple columns (not deduplicated); ``rejects`` has
    (file, line_no, line) for every non-blank, non-comment line that is not exactly one
    statement. Blank-node labels are scoped per file: ``_:x`` in file ``f`` becomes
    ``_:x_<md5 hex of f>``.
    """
    line = F.col(line_col)
    base = lines.filter(~_is_skipped(line))
    ok = F.coalesce(line.rlike(LINE_PATTERN), F.lit(False))
    rejects = base.filter(~ok).select(
        F.col(file_col).alias("file"), F.col(line_no_col).alias("line_no"), line.alias("line")
    )
    good = base.filter(ok)
    fh = F.md5(F.col(file_col))
    # One regular-expression pass splits a line into its three terms; the object comes last
    # and the split is limited to three parts, so separators inside a literal are kept.
    terms = F.split(F.regexp_replace(line, LINE_PATTERN, "$1\u0001$2\u0001$3"), "\u0001", 3)
    parsed = good.select(terms.alias("_t"), fh.alias("_fh")).select(
        F.get("_t", 0).alias("_s"), F.get("_t", 1).alias("_p"), F.get("_t", 2).alias("_o"), "_fh")
    o = F.col("_o")
    kind = F.when(o.startswith("<"), "iri").when(o.startswith("_:"), "bnode").otherwise("literal")
    # Tag and datatype first, lexical form last, for the same reason.
    lit = F.split(F.regexp_replace(o, _LIT_PARTS, "$2\u0001$3\u0001$1"), "\u0001", 3)
    parsed = parsed.withColumn("_k", kind).withColumn("_lit", F.when(F.col("_k") == "literal", lit))
    kind = F.col("_k")
    lang = F.get("_lit", 0)
    dt = F.get("_lit", 1)
    lex = F.get("_lit", 2)

    def node(tok: Column) -> Column:
        return F.when(tok.startswith("<"), F.substring(tok, F.lit(2), F.length(tok) - 2)).otherwise(
            F.concat(tok, F.lit("_"), F.col("_fh"))
        )

    triples = parsed.select(
        node(F.col("_s")).alias("s"),
        F.substring(F.col("_p"), F.lit(2), F.length(F.col("_p")) - 2).alias("p"),
        F.when(kind == "literal", lex).otherwise(node(o)).alias("o"),
        kind.alias("o_kind"),
        F.when(kind != "literal", F.lit(""))
        .when(lang != "", F.lit(""))
        .when(dt != "", dt)
        .otherwise(F.lit(XSD_STRING))
        .alias("o_dt"),
        F.when(kind == "literal", F.lower(lang)).otherwise(F.lit("")).alias("o_lang"),
    )
    return _decode_escapes(triples), rejects


def _decode_escapes(triples: DataFrame) -> DataFrame:
    """Decode escapes in literals; only literals holding a backslash do any work."""
    is_lit = F.col("o_kind") == "literal"
    return triples.withColumn("o", F.when(is_lit, unescape_literal(F.col("o"))).otherwise(F.col("o"))).select(
        *TRIPLE_COLUMNS)


def load_graph(lines: DataFrame) -> DataFrame:
    """The distinct triples of raw N-Triples lines (bad lines are ignored here)."""
    triples, _ = parse_lines(lines)
    return triples.distinct()


def escape_literal(c: Column) -> Column:
    """Escape backslash, double quote, line feed and carriage return for N-Triples."""
    out = F.replace(c, F.lit("\\"), F.lit("\\\\"))
    out = F.replace(out, F.lit('"'), F.lit('\\"'))
    out = F.replace(out, F.lit("\n"), F.lit("\\n"))
    return F.replace(out, F.lit("\r"), F.lit("\\r"))


def node_text(c: Column) -> Column:
    """An IRI in angle brackets, or a blank-node label as it is."""
    return F.when(c.startswith("_:"), c).otherwise(F.concat(F.lit("<"), c, F.lit(">")))


def object_text(o: Column, kind: Column, dt: Column, lang: Column, shorten=None) -> Column:
    """N-Triples text of an object term; ``shorten`` may rewrite a datatype IRI (for Turtle)."""
    lit = F.concat(F.lit('"'), escape_literal(o), F.lit('"'))
    dt_text = shorten(dt) if shorten is not None else node_text(dt)
    return (
        F.when(kind == "iri", shorten(o) if shorten is not None else node_text(o))
        .when(kind == "bnode", o)
        .when(lang != "", F.concat(lit, F.lit("@"), lang))
        .when((dt == "") | (dt == XSD_STRING), lit)
        .otherwise(F.concat(lit, F.lit("^^"), dt_text))
    )


def ntriples_lines(g: DataFrame) -> DataFrame:
    """One N-Triples line per triple, as a single ``line`` column."""
    line = F.concat_ws(
        " ",
        node_text(F.col("s")),
        node_text(F.col("p")),
        object_text(F.col("o"), F.col("o_kind"), F.col("o_dt"), F.col("o_lang")),
        F.lit("."),
    )
    return g.select(line.alias("line"))


def write_ntriples(g: DataFrame, path: str, mode: str = "overwrite", compression: str = "gzip") -> None:
    """Write a triple table as N-Triples text files in folder ``path``.

    Every line repeats long IRIs, so plain text takes about twenty times the room of the same
    table in columns. The files are therefore compressed; Spark and RDF stores read them as they are.
    """
    ntriples_lines(g).write.mode(mode).option("compression", compression).text(path)


def read_ntriples(spark, paths: str | list[str]) -> tuple[DataFrame, DataFrame]:
    """Read N-Triples text files into (triples, rejects); each file scopes its blank nodes."""
    lines = spark.read.text(paths).select(
        F.input_file_name().alias("file"), F.col("value").alias("line")
    )
    # Plain text files carry no line numbers; rejects are reported by file and text.
    lines = lines.withColumn("line_no", F.lit(None).cast("bigint"))
    return parse_lines(lines)
