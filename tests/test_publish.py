"""The published graph holds what its sources state, each triple once."""

import os
import re

from helpers import plan_text
from kgspark.config import read_table
from kgspark.plans.timetable import STOP_AREA_LINKING_SQL, timetable_triples
from kgspark.sources.ntriples import ntriples_lines, read_ntriples, write_ntriples
from kgspark.terms import ONT, RDF_TYPE, RDFS_LABEL, RES, explode_triples, iri_triple, literal_triple
from pyspark.sql import functions as F

LINE = re.compile(r"(\S+) <([^>]*)> (.*) \.$")


def test_ntriples_files_take_little_room(spark, tmp_path):
    out = str(tmp_path / "nt")
    number = F.col("id").cast("string")
    graph = explode_triples(spark.range(20000), [
        iri_triple(F.concat(F.lit(RES + "stop/"), number), RDF_TYPE, F.lit(ONT + "BusStop")),
        literal_triple(F.concat(F.lit(RES + "stop/"), number), RDFS_LABEL, F.concat(F.lit("Plaza "), number))])
    write_ntriples(graph, out)
    text = sum(len(r.line) + 1 for r in ntriples_lines(graph).collect())
    assert sum(os.path.getsize(os.path.join(out, f)) for f in os.listdir(out)) < text / 5
    back, rejects = read_ntriples(spark, out)
    assert rejects.isEmpty() and sorted(back.collect()) == sorted(graph.collect())


def test_stop_times_are_read_once(spark, small_dir):
    tables = [read_table(spark, small_dir, t) for t in ("stops", "routes", "trips", "stop_times")]
    graph = timetable_triples(*tables)
    assert len(re.findall(r"FileScan parquet [^\n]*stop_times", plan_text(graph))) == 1
    repeated = timetable_triples(*(t.union(t) for t in tables))
    assert repeated.count() == graph.count() == graph.distinct().count()
