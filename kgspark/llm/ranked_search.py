"""Ranked lexical search with a length-stratified index.

A document's score depends on its length only through a whole number, its normaliser ``m``.
Documents with the same ``m`` form a stratum. In a stratum a term's postings are grouped by how
often the term occurs, and all documents of a group get the same impact, which is computed once.
The impact of the largest group bounds what the term can add there. Strata are visited from the
highest bound down, until no other can reach the results found so far.

The index holds the terms that the queries ask for. It is dealt out by ``m``, with a frequent length
spread over tasks; each task finds its own best documents for every query, and these are merged.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat
from math import floor, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kgspark.config import job_dir, read_table
from kgspark.llm.decontaminate import benchmark_blocks

#: ASCII letters and digits and all characters beyond ASCII are part of terms.
_IN_TERMS = bytes(
    ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b >= 128 else 32 for b in range(256)
)
_FLUSH_TERMS = 500_000
_PIECE_POSTINGS = 2_000_000
_FIRST_STRATA = 8


def terms(text: str) -> list[bytes]:
    """The terms of a text with A-Z in lower case."""
    return text.encode("utf-8", "surrogatepass").translate(_IN_TERMS).split()


def term_frequencies(docs: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """For each document the number ``n`` of its terms, repeats included, and which terms of the
    ``vocabulary`` (a list) it holds how often: ``doc_id, n, terms, tfs``."""

    def counted(ids: list, sizes: list[int], found: list[np.ndarray]) -> pa.RecordBatch:
        width = len(vocabulary.value)
        document = np.repeat(np.arange(len(found)), [len(own) for own in found])
        keys, tfs = np.unique(document * width + np.concatenate(found), return_counts=True)
        cuts = pa.array(np.searchsorted(keys, np.arange(len(found) + 1) * width), pa.int32())
        columns = [
            pa.array(ids, pa.int64()),
            pa.array(sizes, pa.int64()),
            pa.ListArray.from_arrays(cuts, pa.array(keys % width, pa.int32())),
            pa.ListArray.from_arrays(cuts, pa.array(tfs, pa.int32())),
        ]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "terms", "tfs"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = _numbered(vocabulary).get
        ids, sizes, found, held = [], [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text"), strict=True):
                words = terms(text.as_py())
                own = np.fromiter(map(number, words, repeat(-1)), np.int64, len(words))
                ids.append(doc_id.as_py())
                sizes.append(len(words))
                found.append(own[own >= 0])
                held += len(found[-1]) + 1
                if held > _FLUSH_TERMS:
                    yield counted(ids, sizes, found)
                    ids, sizes, found, held = [], [], [], 0
        if ids:
            yield counted(ids, sizes, found)

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(count, "doc_id long, n long, terms array<int>, tfs array<int>")


@lru_cache(maxsize=1)
def _numbered(vocabulary: Broadcast) -> dict[bytes, int]:
    return {term: k for k, term in enumerate(vocabulary.value)}


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of the given ranges, one range after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


class Best(NamedTuple):
    """A query's best documents so far, in order."""

    scores: np.ndarray
    ids: np.ndarray

    def with_more(self, scores: np.ndarray, ids: np.ndarray, k: int) -> Best:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        if len(scores) > k:
            high = scores >= np.partition(scores, -k)[-k]
            scores, ids = scores[high], ids[high]
        order = np.lexsort((ids, -scores))[:k]
        return Best(scores[order], ids[order])


NOTHING = Best(np.empty(0, np.int64), np.empty(0, np.int64))


class StratifiedIndex:
    """Postings of some documents, given by their ``ids`` and normalisers ``m``.

    A posting is a row of ``document`` (a place in ``ids``), ``term`` and ``tf``; ``weights`` are by term.
    """

    def __init__(
        self, ids: np.ndarray, m: np.ndarray, document: np.ndarray, term: np.ndarray, tf: np.ndarray,
        weights: np.ndarray,
    ) -> None:
        self.ids = ids
        values, stratum = np.unique(m, return_inverse=True)
        self.strata = len(values)
        order = np.lexsort((tf, stratum[document], term))
        self.document, term, tf = document[order], term[order], tf[order]
        own = stratum[self.document]
        same_list = (np.diff(term, prepend=-1) == 0) & (np.diff(own, prepend=-1) == 0)
        group = np.flatnonzero(~(same_list & (np.diff(tf, prepend=-1) == 0)))
        times = tf[group].astype(np.int64)
        impact = weights[term[group]] * (10**9 * times // (1000 * times + 8 * values[own[group]]))
        self.impact = np.repeat(impact, np.diff([*group, len(tf)]))
        # one list for each term and stratum, its largest impact last
        self.starts = np.flatnonzero(~same_list)
        self.sizes = np.diff([*self.starts, len(tf)])
        self.stratum = own[self.starts]
        self.most = self.impact[self.starts + self.sizes - 1] if len(tf) else self.impact
        self.lists = np.searchsorted(term[self.starts], np.arange(len(weights) + 1))

    def search(self, query: np.ndarray, times: np.ndarray, k: int, best: Best = NOTHING) -> Best:
        """The ``k`` best of ``best`` and the documents here, for terms that the query has so many
        ``times``."""
        counts = self.lists[query + 1] - self.lists[query]
        lists, times = _ranges(self.lists[query], counts), np.repeat(times, counts)
        bounds = np.zeros(self.strata, np.int64)
        np.add.at(bounds, self.stratum[lists], self.most[lists] * times)
        visits, at, step = np.argsort(-bounds, kind="stable"), 0, _FIRST_STRATA
        place = np.empty(self.strata, np.int64)
        place[visits] = np.arange(self.strata)
        place = place[self.stratum[lists]]
        while at < self.strata:
            reachable = best.scores[-1] if len(best.scores) == k else 1
            if bounds[visits[at]] < reachable:
                break
            now = (place >= at) & (place < at + step)
            own = lists[now]
            postings = _ranges(self.starts[own], self.sizes[own])
            scores = np.zeros(len(self.ids), np.int64)
            added = self.impact[postings] * np.repeat(times[now], self.sizes[own])
            np.add.at(scores, self.document[postings], added)
            high = np.flatnonzero(scores >= reachable)
            best = best.with_more(scores[high], self.ids[high], k)
            at, step = at + step, 2 * step
        return best


def _search_pieces(
    batches: Iterator[pa.RecordBatch], queries: list[tuple], weights: np.ndarray, k: int
) -> Iterator[pa.RecordBatch]:
    """Documents sorted by ``m`` in pieces that fit into memory, each with an index of its own."""
    best, held, postings = [NOTHING] * len(queries), [], 0

    def search_held() -> None:
        docs = pa.Table.from_batches(held).combine_chunks()
        sizes = docs.column("terms").combine_chunks().value_lengths().to_numpy()
        flat = [docs.column(c).combine_chunks().flatten().to_numpy() for c in ("terms", "tfs")]
        document = np.repeat(np.arange(len(sizes)), sizes)
        ids, m = (docs.column(c).to_numpy() for c in ("doc_id", "m"))
        index = StratifiedIndex(ids, m, document, *flat, weights)
        for number, (query, times) in enumerate(queries):
            best[number] = index.search(query, times, k, best[number])

    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            held.append(part := batch.slice(at, 1000))
            postings += len(part.column("terms").flatten())
            if postings > _PIECE_POSTINGS:
                search_held()
                held, postings = [], 0
    if held:
        search_held()
    found = np.repeat(np.arange(len(best)), [len(own.ids) for own in best])
    columns = [found, *(np.concatenate(own) for own in zip(*best, strict=True))] if best else [found] * 3
    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query", "score", "doc_id"])


def search(docs: DataFrame, items: DataFrame, k: int = 10, block_chars: int = 16_000_000) -> DataFrame:
    """The ``k`` best documents (``doc_id, text``) for each of ``items`` (``item_id, text``):
    ``item_id, rank, doc_id, score``.

    A term weighs the more, the fewer documents hold it, and counts as often as the item repeats it.
    Only scores above zero count; equal ones are ordered by ``doc_id``. A NULL or empty text has no
    terms: such an item finds nothing, such a document is never found. Rows with a repeated id are
    documents of their own; rows without an id count in the statistics only. Equal items are searched
    once. Items are sent to the workers in blocks of ``block_chars`` characters, usually one.
    """
    spark = docs.sparkSession
    names = items.select("item_id").schema.add("query", "long")
    results = None
    for block in benchmark_blocks(items, block_chars):
        asked = [Counter(terms(row.text)) for row in block]
        vocabulary = sorted(set().union(*asked))
        number = {term: place for place, term in enumerate(vocabulary)}
        queries = [
            (np.array([number[t] for t in own], np.int64), np.array(list(own.values()), np.int64))
            for own in asked
        ]
        stored = job_dir(spark, "ranked-search")
        term_frequencies(docs, spark.sparkContext.broadcast(vocabulary)).withColumn(
            "row_id", F.monotonically_increasing_id()
        ).write.parquet(stored)
        index = spark.read.parquet(stored)
        size = index.agg(F.count_if(F.col("n") > 0).alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
        holding = np.zeros(len(vocabulary), np.int64)
        for row in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holding[row.term] = row["count"]
        weights = np.array([floor(1000 * log((2 * size.docs + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)
        shared = spark.sparkContext.broadcast((queries, weights))

        def best_here(batches: Iterator[pa.RecordBatch], shared: Broadcast = shared) -> Iterator[pa.RecordBatch]:
            return _search_pieces(batches, *shared.value, k)

        normaliser = F.expr(f"25 + (cast(75 * n AS decimal(38, 0)) * {size.docs}) div {max(size.terms, 1)}")
        found = (
            index.where("doc_id IS NOT NULL AND size(terms) > 0")
            .select("doc_id", "terms", "tfs", "row_id", normaliser.alias("m"))
            .repartitionByRange("m", "row_id")
            .sortWithinPartitions("m")
            .mapInArrow(best_here, "query long, score long, doc_id long")
        )
        ids = spark.createDataFrame([(row.item_id, place) for place, row in enumerate(block)], names)
        ranked = found.withColumn(
            "rank", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
        ).where(F.col("rank") <= k)
        own = ranked.join(ids, "query").select("item_id", "rank", "doc_id", "score")
        results = own if results is None else results.unionByName(own)
    if results is None:
        nothing = items.where("false").select("item_id")
        return nothing.selectExpr("item_id", "1 AS rank", "0L AS doc_id", "0L AS score")
    return results


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten best documents of the ``documents`` table for each item of ``benchmark``."""
    return search(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
