"""Graph jobs on a graph stored once."""

from __future__ import annotations

from kgspark.plans import city_graph as cg


def test_jobs_read_the_stored_graph(spark, small_dir, tmp_path):
    parsed = {tuple(r) for r in cg.triple_pattern_lookup(spark, small_dir).collect()}
    stored = f"{tmp_path}/graph"
    cg.store_graph(spark, small_dir, stored)
    spark.conf.set(cg.GRAPH_SETTING, stored)
    try:
        # The folder of dumps is not read any more.
        found = cg.triple_pattern_lookup(spark, "/no/such/folder")
        assert {tuple(r) for r in found.collect()} == parsed and parsed
        assert all("/p=" in file for file in found.inputFiles())
    finally:
        spark.conf.unset(cg.GRAPH_SETTING)
