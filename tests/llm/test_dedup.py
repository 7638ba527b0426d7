import random

import duckdb
import numpy as np
import pytest
import xxhash

from kgspark.llm import exact_dedup, simhash
from kgspark.llm.components import connected_components


def test_exact_dedup_equals_sql(spark, small_dir):
    found = exact_dedup.deduplicate_documents(spark, small_dir)
    db = duckdb.connect()
    db.sql(f"CREATE VIEW documents AS SELECT * FROM '{small_dir}/documents.parquet'")
    expected = db.sql(exact_dedup.EXACT_DEDUP_SQL).fetchall()
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_exact_dedup_odd_rows(docs_of):
    docs = docs_of([(1, "Ab"), (2, "aB"), (2, "aB"), (None, None), (4, ""), (5, "É"), (6, "é")])
    rows = exact_dedup.exact_dedup(docs).collect()
    kept = sorted((r.doc_id, r.group_size) for r in rows if r.kept)
    assert kept == [(2, 3), (4, 2), (5, 1), (6, 1)]
    assert exact_dedup.drop_exact_copies(docs).count() == 4
    assert exact_dedup.exact_dedup(docs.where("false")).isEmpty()


def test_frequent_digests_are_split_off_with_exact_counts(spark):
    rows = spark.range(3000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'hot', cast(id AS string)) AS text_sha256", "id AS row_id"
    )
    frequent = exact_dedup.frequent_digests(rows, counters=64, winners=10).collect()
    assert [(r.text_sha256, r.group_size, r.keep.doc_id) for r in frequent] == [("hot", 1000, 2997)]


def _slow_fingerprint(text):
    words = text.encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", ["", " \t", "One", "a b c d", "A b\x0bc d é É a b c d e", "x " * 99])
def test_fingerprint(text):
    assert simhash.fingerprint(text) == _slow_fingerprint(text)


def test_near_links_equal_brute_force(spark):
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(40)] + [0, (1 << 64) - 1]
    prints = set(centres)
    for centre in centres:
        for _ in range(12):
            flips = rng.sample(range(64), rng.randint(1, 7))
            prints.add(centre ^ sum(1 << b for b in flips))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = simhash.near_links(spark.createDataFrame([(p,) for p in signed], "print long"))
    found = {frozenset(map(int, row)) for row in links.collect()}
    array = np.array(signed, np.int64)
    expected = {
        frozenset((a, b))
        for k, a in enumerate(signed)
        for b in array[k + 1 :][np.bitwise_count((array[k + 1 :] ^ a).view(np.uint64)) <= 4].tolist()
    }
    assert found == expected


def test_components_of_a_long_chain_and_a_ring(spark):
    links = [(k, k + 1) for k in range(60)] + [(100 + k, 100 + (k + 1) % 9) for k in range(9)]
    random.Random(1).shuffle(links)
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in rows} == {k: 0 for k in range(61)} | {k: 100 for k in range(100, 109)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).isEmpty()


def test_near_dedup_groups_copies_and_empty_texts(docs_of):
    long = " ".join(f"w{k}" for k in range(3000))
    docs = docs_of([(7, long), (3, long + " end"), (5, None), (9, " "), (8, "other words here now")])
    groups = {r.doc_id: r.component_id for r in simhash.near_dedup(docs).collect()}
    assert groups == {7: 3, 3: 3, 5: 5, 9: 5, 8: 8}
    assert {r.doc_id for r in simhash.drop_near_copies(docs).collect()} == {3, 5, 8}
