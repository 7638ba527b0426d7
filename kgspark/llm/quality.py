"""Text quality scores from a factorisation machine.

A text is described by its hashed words, by levels of some statistics of its structure and by levels
of numeric metadata. Every feature has a weight and a short vector; the product of two vectors is the
weight of the pair, so that pairs need no weights of their own. A text's pairs are summed in linear
time: over each place of the vectors, half of the squared sum less the sum of squares.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.ml.classification import FMClassifier
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kgspark.config import read_table
from kgspark.llm.language_id import held_out

_WORDS = 4096
_LEVELS = 16
_STATISTICS = 9
_REMEMBERED = 300_000
_CAPITALS = bytes(range(65, 91))
_SMALL = bytes(range(97, 123))
_DIGITS = b"0123456789"
_MARKS = b"!?"
_SYMBOLS = b"#$%&*+/<=>@[\\]^_`{|}~"
_SCALES = np.array([1.0] * (_STATISTICS - 2) + [64.0, 4096.0])


class _Buckets(dict):
    """The feature of each word, by the hash of its lower case."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > _REMEMBERED:
            self.clear()
        bucket = self[word] = xxhash.xxh3_64_intdigest(word) % _WORDS
        return bucket


def structure(raw: bytes, words: list[bytes], repeats: int) -> list[float]:
    """Shares of capitals, digits, marks, symbols and other bytes, of repeated words and of words
    that differ from the one before; then the mean lengths of words and lines."""
    small, letters = (len(raw) - len(raw.translate(None, kind)) for kind in (_SMALL, _SMALL + _CAPITALS))
    size, n = max(len(raw), 1), max(len(words), 1)
    counts = [len(raw) - len(raw.translate(None, kind)) for kind in (_DIGITS, _MARKS, _SYMBOLS)]
    return [
        (letters - small) / max(letters, 1),
        *(count / size for count in counts),
        (len(raw) - letters - sum(counts)) / size,
        1 - len(set(words)) / n,
        repeats / n,
        len(raw) / n,
        len(words) / (raw.count(b"\n") + 1),
    ]


def structure_levels(values: list[float]) -> np.ndarray:
    """Each statistic's level between zero and its scale; low values are told apart more finely."""
    given = np.array(values)
    share = np.sqrt(np.clip(given / _SCALES, 0, 1))
    return np.minimum((share * (_LEVELS - 1)).astype(np.int64) + (given > 0), _LEVELS - 1)


def metadata_levels(values: list[float | None]) -> np.ndarray:
    """The binary logarithm of each number; missing ones have a level of their own."""
    known = np.nan_to_num(np.array(values, np.float64), nan=-1)
    size = np.log2(np.maximum(known, 0) + 1).astype(np.int64)
    return np.where(known < 0, _LEVELS - 1, np.minimum(size, _LEVELS - 2))


def describe(text: str, metadata: list[float | None], buckets: _Buckets) -> tuple[np.ndarray, np.ndarray]:
    """The features of a text in ascending order and their values."""
    raw = text.encode("utf-8", "replace")
    words = raw.lower().split()
    own = np.fromiter(map(buckets.__getitem__, words), np.int64, len(words))
    found, times = np.unique(own, return_counts=True)
    values = np.log1p(times)
    values /= np.sqrt(values @ values) or 1.0
    repeats = int((own[1:] == own[:-1]).sum())
    level = np.concatenate([structure_levels(structure(raw, words, repeats)), metadata_levels(metadata)])
    more = _WORDS + np.arange(len(level)) * _LEVELS + level
    return np.concatenate([found, more]), np.concatenate([values, np.ones(len(more))])


class Machine:
    """A trained factorisation machine: a constant, a weight and a vector for each feature."""

    def __init__(self, constant: float, weights: np.ndarray, vectors: np.ndarray) -> None:
        self.constant, self.weights, self.vectors = constant, weights, vectors

    def score(self, features: np.ndarray, values: np.ndarray) -> float:
        """The probability of label 1."""
        each = self.vectors[features] * values[:, None]
        pairs = 0.5 * float((each.sum(axis=0) ** 2 - (each**2).sum(axis=0)).sum())
        level = self.constant + float(self.weights[features] @ values) + pairs
        return float(1 / (1 + np.exp(-np.clip(level, -700, 700))))


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """``docs`` with the ``label`` of at most ``rows`` labelled documents, those with the lowest id
    hashes. An id that is labelled twice is good only if all its labels say so."""
    usable = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL")
    once = usable.groupBy("doc_id").agg(F.min("quality").cast("double").alias("label"))
    return docs.join(F.broadcast(once.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)), "doc_id")


def train(sample: DataFrame, metadata_columns: int, rounds: int = 60) -> Machine:
    """Fit a machine to a bounded sample (``label, text, given``)."""
    size = _WORDS + (_STATISTICS + metadata_columns) * _LEVELS
    buckets = _Buckets()

    @F.udf(VectorUDT())
    def vector(text, given):
        return Vectors.sparse(size, *describe(text, given, buckets))

    rows = sample.select("label", vector("text", "given").alias("features")).cache()
    model = FMClassifier(factorSize=4, maxIter=rounds, stepSize=0.1, regParam=1e-4, seed=1).fit(rows)
    rows.unpersist()
    return Machine(model.intercept, model.linear.toArray(), model.factors.toArray())


def score_column(text: Column, given: Column, machine: Machine) -> Column:
    """The machine's score of a text column and an array of metadata."""

    @F.pandas_udf("double")
    def score(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        buckets = _Buckets()
        for texts, metadata in batches:
            both = zip(texts, metadata, strict=True)
            yield pd.Series([machine.score(*describe(*own, buckets)) for own in both], dtype=float)

    return score(text, given)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    metadata: tuple[str, ...] = (),
    folds: int = 5,
    sample_rows: int = 12_000,
    threshold: float = 0.3,
) -> DataFrame:
    """One row per row of ``docs`` (``doc_id, text`` and the numeric ``metadata`` columns): ``doc_id,
    held_out, score, predicted``, where a high score is good text.

    ``labels`` (``doc_id, quality``) of documents that are not held out are learned from, at most
    ``sample_rows`` of them. When they do not hold both labels, every score is the label they hold, or
    0 without any. A NULL text is scored as an empty one, NULL metadata as unknown.
    """
    out = held_out(F.col("doc_id"), folds)
    given = F.array(*(F.col(c).cast("double") for c in metadata)).cast("array<double>")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), given.alias("given"))
    sample = labelled_sample(texts, labels.where(~out), sample_rows)
    kinds = {row.label for row in sample.select("label").distinct().collect()}
    if len(kinds) == 2:
        score = score_column(F.col("text"), F.col("given"), train(sample, len(metadata)))
    else:
        score = F.lit(kinds.pop() if kinds else 0.0)
    return texts.select("doc_id", out.alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document in the ``documents`` table."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    return score_quality(docs, labels, metadata=("n_chars",))
