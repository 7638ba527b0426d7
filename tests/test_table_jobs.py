"""Table jobs against pandas-free Python over the same rows."""

from collections import Counter
from itertools import combinations

from kgspark.operators.reconcile import apply_judgments
from kgspark.plans import recipes, sensors, timetable


def test_transformed_columns(spark, small_dir):
    source = spark.read.parquet(f"{small_dir}/accidents.parquet")
    found = recipes.transform_column(spark, small_dir)
    assert found.columns == ["case_id", "case_year", *source.columns[1:]]
    expected = Counter()
    for r in source.collect():
        row = r.asDict()
        if row["district_code"] is not None:
            row["district"] = " ".join(w[:1].upper() + w[1:].lower() for w in row["district"].split())
        start = row["case_id"][:4]
        expected[(row["case_id"], int(start) if len(start) == 4 and start.isdecimal() else None, *list(row.values())[1:])] += 1
    assert Counter(map(tuple, found.collect())) == expected


def _text(value):
    return None if value is None else str(value)


def test_column_profile(spark, small_dir):
    source = spark.read.parquet(f"{small_dir}/sensor_counts.parquet")
    rows = source.collect()
    for r in sensors.column_profile(spark, small_dir).collect():
        values = [row[r.column_name] for row in rows]
        known = sorted({_text(v) for v in values if v is not None})
        missing = values.count(None)
        assert r.data_type == dict(source.dtypes)[r.column_name]
        assert (r.n_null, r.n_unique, r.low_cardinality) == (missing, len(known), len(known) <= 3)
        assert abs(r.pct_null - 100 * missing / len(values)) < 1e-9
        assert r.sample_values == ", ".join(known[:3])


def test_semantic_types(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/sensor_counts.parquet").collect()
    found = {r.column_name: r for r in sensors.semantic_types(spark, small_dir).collect()}
    assert {k: r.detected_type for k, r in found.items()} == {
        "id": "numeric", "location_id": "numeric", "sensor_name": "categorical", "date": "date", "hour": "numeric",
        "direction_1": "numeric", "direction_2": "numeric", "total": "numeric",
    }
    for name in ("hour", "total"):
        known = [r[name] for r in rows if r[name] is not None]
        assert found[name].range_info == f"{min(known)} — {max(known)}"
        assert (found[name].n_missing, found[name].n_unique) == (len(rows) - len(known), len(set(known)))


def test_equivalent_columns(spark, small_dir):
    source = spark.read.parquet(f"{small_dir}/stop_times.parquet")
    rows, expected = source.collect(), set()
    for a, b in combinations(source.columns, 2):
        pairs = {(_text(r[a]), _text(r[b])) for r in rows}
        exact = all(x == y for x, y in pairs)
        if exact or all((x and x.strip().lower()) == (y and y.strip().lower()) for x, y in pairs):
            expected.add((a, b, exact, True))
    assert {tuple(r) for r in sensors.equivalent_columns(spark, small_dir).collect()} == expected


def test_feed_report(spark, small_dir):
    for r in timetable.timetable_feed_ingest(spark, small_dir).collect():
        source = spark.read.parquet(f"{small_dir}/{r.table_name}.parquet")
        assert (r.n_records, r.n_columns, r.error) == (source.count(), len(source.columns), None)


def test_last_judgment_wins(spark):
    matches = spark.createDataFrame(
        [("a", "1", True), ("b", "2", True), ("c", None, False), ("d", "4", True)], "value string, id string, matched boolean")
    decisions = spark.createDataFrame(
        [("a", 1, "9"), ("a", 2, None), ("c", 2, "7"), ("c", 1, "8"), ("new", 1, "5")], "value string, seq int, id string")
    assert {tuple(r) for r in apply_judgments(matches, decisions).collect()} == {
        ("a", None, False, "manual"), ("b", "2", True, "auto"), ("c", "7", True, "manual"), ("d", "4", True, "auto"),
        ("new", "5", True, "manual"),
    }
