"""Toxicity scores from boosted trees over a few dense features.

A lexicon of hostile words and word beginnings is learned from labelled documents. A text is
then described by how dense such words are, how near they stand to a second person, and by its
capitals, punctuation and disguised words. Gradient-boosted trees score these features, and an
isotonic regression on labelled documents kept apart turns the scores into probabilities.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import log, log1p

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kgspark.config import job_dir, read_table
from kgspark.llm.language_id import held_out

SECOND_PERSON = frozenset(
    """you your yours yourself yourselves u ur ya du dich dir dein deine deinen deiner euch euer
    ihr tu te toi ton ta tes vous votre vos tú ti tus usted ustedes vosotros vuestro""".split()
)
_WORD = re.compile(r"[^\W\d_]+")
_DISGUISED = re.compile(r"[^\W\d_]+(?:[0-9@$*]+[^\W\d_]+)+")
_PLAIN_LETTERS = str.maketrans("013457@$*", "oieastas_")
_RUN = re.compile(r"[!?]{2,}")
_BEGINNINGS = (5, 7)
_NEAR, _WINDOW = 5, 40
_REMEMBERED = 500_000


def _terms(word: str) -> list[str]:
    """The word itself and its beginnings, marked with a star."""
    return [word, *(f"{word[:k]}*" for k in _BEGINNINGS if len(word) > k)]


class Lexicon(dict):
    """The weight of a lower-case word: the largest of its terms' weights, zero for most."""

    def __init__(self, weights: dict[str, float]) -> None:
        self.weights = weights

    def __missing__(self, word: str) -> float:
        if len(self) > _REMEMBERED:
            self.clear()
        weight = self[word] = max(self.weights.get(term, 0.0) for term in _terms(word))
        return weight


def text_features(text: str, lexicon: Lexicon) -> list[float]:
    """The features of a whole text; all are zero for an empty one."""
    words = _WORD.findall(text.lower())
    n = max(len(words), 1)
    weights = np.fromiter(map(lexicon.__getitem__, words), np.float64, len(words))
    hits = np.flatnonzero(weights)
    close = crowded = 0
    if len(hits):
        persons = np.array([k for k, word in enumerate(words) if word in SECOND_PERSON], int)
        around = np.searchsorted(persons, [hits - _NEAR, hits + _NEAR + 1])
        close = int((around[1] > around[0]).sum())
        crowded = int((np.searchsorted(hits, hits + _WINDOW) - np.arange(len(hits))).max())
    disguised = _DISGUISED.findall(text)
    hidden = sum(lexicon[word.lower().translate(_PLAIN_LETTERS)] > 0 for word in disguised)
    capitals = sum(map(str.isupper, _WORD.findall(text))) if text[:1] and not text.islower() else 0
    marks = text.count("!") + text.count("?")
    return [
        len(hits) / n,
        float(weights.sum()) / n,
        float(weights.max(initial=0.0)),
        float(crowded),
        close / n,
        capitals / n,
        marks / n,
        len(_RUN.findall(text)) / n,
        len(disguised) / n,
        float(hidden),
        log1p(len(words)),
    ]


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """``doc_id, toxic, text`` of at most ``rows`` labelled documents, those with the lowest id
    hashes. An id that is labelled twice counts as toxic if any label says so."""
    usable = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL")
    once = usable.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    picked = once.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(
        F.broadcast(picked), "doc_id"
    )


def learn_lexicon(sample: DataFrame, min_docs: int = 4, entries: int = 5000) -> dict[str, float]:
    """Terms at least three times as frequent in toxic text as in other text, with the logarithm
    of that ratio as their weight; the ``entries`` strongest are kept."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for toxic, texts in batch.groupby("toxic")["text"]:
                found, docs = Counter(), Counter()
                for text in texts:
                    own = Counter(_WORD.findall(text.lower()))
                    terms = Counter()
                    for word, times in own.items():
                        for term in _terms(word):
                            terms[term] += times
                    terms[""] = own.total()
                    found.update(terms)
                    docs.update(terms.keys())
                yield pd.DataFrame(
                    {"term": list(found), "toxic": toxic, "n": found.values(), "docs": docs.values()}
                )

    toxic = F.col("toxic") == 1
    terms = (
        sample.select("toxic", "text")
        .mapInPandas(count, "term string, toxic int, n long, docs long")
        .groupBy("term")
        .agg(
            F.sum(F.when(toxic, F.col("n")).otherwise(0)).alias("toxic_n"),
            F.sum(F.when(~toxic, F.col("n")).otherwise(0)).alias("other_n"),
            F.sum(F.when(toxic, F.col("docs")).otherwise(0)).alias("toxic_docs"),
        )
        .where((F.col("toxic_docs") >= min_docs) | (F.col("term") == ""))
    )
    size = terms.where("term = ''").select(
        F.greatest("toxic_n", F.lit(1)).alias("toxic_all"),
        F.greatest("other_n", F.lit(1)).alias("other_all"),
    )
    rate = (F.col("toxic_n") / F.col("toxic_all")) / ((F.col("other_n") + 1) / F.col("other_all"))
    strongest = (
        terms.where("term <> ''")
        .join(F.broadcast(size))
        .select("term", F.log(rate).alias("weight"), "toxic_docs")
        .where(F.col("weight") > log(3))
        .orderBy(F.desc(F.col("weight") * F.sqrt("toxic_docs")), "term")
        .limit(entries)
    )
    return {row.term: row.weight for row in strongest.collect()}


def features_column(text: Column, weights: dict[str, float]) -> Column:
    """The features of a text column as an array; NULL counts as empty."""

    @F.pandas_udf("array<double>")
    def describe(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lexicon = Lexicon(weights)
        for texts in batches:
            yield pd.Series([text_features(text, lexicon) for text in texts], dtype=object)

    return describe(F.coalesce(text, F.lit("")))


def score_toxicity(
    docs: DataFrame, labels: DataFrame, folds: int = 5, sample_rows: int = 12_000
) -> DataFrame:
    """One row per row of ``docs`` (``doc_id, text``): ``doc_id, held_out, score, predicted``.

    ``labels`` (``doc_id, toxic``) of documents that are not held out are learned from, at most
    ``sample_rows`` of them; three quarters train the trees, the others calibrate them. When
    they do not hold both labels, every score is the label they hold, or 0 without any.
    """
    spark = docs.sparkSession
    out = held_out(F.col("doc_id"), folds)
    sample = labelled_sample(docs, labels.where(~out), sample_rows)
    weights = learn_lexicon(sample)
    stored = job_dir(spark, "toxicity-features")
    sample.select(
        F.col("toxic").cast("double").alias("label"),
        (F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(4)) == 0).alias("calibrates"),
        features_column(F.col("text"), weights).alias("described"),
    ).write.parquet(stored)
    rows = spark.read.parquet(stored).withColumn("features", array_to_vector("described"))
    seen = {(row.calibrates, row.label) for row in rows.select("calibrates", "label").distinct().collect()}
    scored = docs.select("doc_id", out.alias("held_out"), "text")
    if len(seen) < 4:
        only = {label for _, label in seen}
        score = F.lit(only.pop() if len(only) == 1 else 0.0)
        return _with_prediction(scored.withColumn("score", score))

    trees = GBTClassifier(maxIter=20, maxDepth=3, stepSize=0.3, minInstancesPerNode=5, seed=1).fit(
        rows.where("NOT calibrates").repartition(4)
    )
    chance = vector_to_array("probability")[1]
    calibration = trees.transform(rows.where("calibrates")).select("label", chance.alias("raw"))
    isotonic = IsotonicRegression(featuresCol="raw", predictionCol="level").fit(calibration)
    described = scored.select(
        "doc_id",
        "held_out",
        array_to_vector(features_column(F.col("text"), weights)).alias("features"),
    )
    levels = isotonic.transform(trees.transform(described).withColumn("raw", chance))
    # a level holds for a range of raw scores, whose order is kept within it
    score = 0.999 * F.col("level") + 0.001 * F.col("raw")
    return _with_prediction(levels.withColumn("score", score))


def _with_prediction(scored: DataFrame) -> DataFrame:
    return scored.select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document in the ``documents`` table."""
    return score_toxicity(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
