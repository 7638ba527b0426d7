import re
from collections import Counter
from math import floor, log

import duckdb
import pytest

from kgspark.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def slow_terms(text):
    return [re.sub("[A-Z]", lambda c: c[0].lower(), t) for t in TERM.findall(text or "")]


def slow_search(docs, items, k=10):
    tfs = [(i, Counter(slow_terms(text))) for i, text in docs]
    n_docs, n_terms = sum(1 for _, c in tfs if c), sum(c.total() for _, c in tfs)
    df = Counter(t for _, c in tfs for t in c)
    found = []
    for item, text in items:
        scores = []
        for doc, own in tfs:
            m = 100 - 75 + 75 * own.total() * n_docs // max(n_terms, 1)
            score = sum(
                floor(1000 * log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 8 * m))
                for t in slow_terms(text)
                if own[t]
            )
            if score > 0:
                scores.append((-score, doc))
        found += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


def test_terms():
    for text in ["", "A-b\x7f9é, É_x\x80", "Straße 12.5\tİ ẞ", "\ud800x"]:
        assert [t.decode("utf-8", "surrogatepass") for t in ranked_search.terms(text)] == slow_terms(text)


@pytest.mark.parametrize("postings", [3000, 2_000_000])
def test_search_equals_brute_force(spark, small_dir, monkeypatch, postings):
    monkeypatch.setattr(ranked_search, "_PIECE_POSTINGS", postings)
    docs = duckdb.sql(f"SELECT doc_id, text FROM '{small_dir}/documents.parquet'").fetchall()
    items = duckdb.sql(f"SELECT item_id, text FROM '{small_dir}/benchmark.parquet'").fetchall()
    found = ranked_search.benchmark_matches(spark, small_dir).collect()
    assert sorted(map(tuple, found)) == slow_search(docs, items)


def test_ties_repeats_and_odd_rows(spark, docs_of):
    rows = [(k, "red fox") for k in range(40, 20, -1)] + [(3, "red"), (3, "red"), (4, None), (5, ""), (6, "x " * 9999 + "fox")]
    items = [(1, "Fox fox!"), (1, "Fox fox!"), (2, None), (3, "?"), (4, "unseen"), (5, "red x")]
    extra = [(*item, 7) for item in items]
    questions = spark.createDataFrame(extra, "item_id long, text string, rank int")
    found = ranked_search.search(docs_of(rows), questions, k=4).collect()
    assert sorted(map(tuple, found)) == slow_search(rows, [items[0], *items[2:]], 4)
    assert ranked_search.search(docs_of(rows).where("false"), questions).isEmpty()
    assert ranked_search.search(docs_of([*rows, (None, "red")]), questions.where("false")).isEmpty()
