"""A hashed maximum-entropy language model, trained and scored over a whole corpus.

The probability of a word is that of its class given the words before it, times its share of the
class. Classes are the most frequent words, each on its own, and groups of words with a common
ending. The class is predicted in two steps of eight choices, each a softmax over hashed features:
each of the last three words (two of them skip what lies between) and the last two together.
Within a class the only feature is the word itself, for which the maximum-entropy solution is its
smoothed relative frequency.

Word counts come from one grouping over all training text. Their number grows with the corpus, and
so do the slots for weights, though far more slowly. Frequent words have slots of their own; other
words and all pairs share the rest by their hashes. The softmax is trained in rounds, each on its own
share of the documents: every task updates a copy of the weights, and the copies are merged in shards.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType

from kgspark.config import job_dir, read_table
from kgspark.llm.language_id import held_out

END = b""
_LEAST_SLOTS, _SLOTS_PER_ROOT = 4096, 128
_CLASSES = 64
_OWN_CLASS = 24
_STEP = 8192
_CHUNK = 200_000
_RATE = np.float32(0.3)
_FLUSH = 200_000
_REMEMBERED = 100_000
_KEPT = 50_000
_SHARD_ROWS, _MERGED = 16_384, 64
_MIX = np.uint32(0x9E3779B1)
_LOW = np.uint32(0xFFFF)


def tokens(text: str) -> list[bytes]:
    """The words of a text with A-Z in lower case, and one end."""
    words = text.encode("utf-8", "replace").lower().split()
    words.append(END)
    return words


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[str]:
    """The texts of a column, one at a time: only one is held as a Python string."""
    return (text.as_py() for batch in batches for text in batch.column("text"))


def count_words(docs: DataFrame) -> DataFrame:
    """How often each token occurs in the texts of ``docs``: ``word binary, n long``."""

    def counts(found: Counter) -> pa.RecordBatch:
        columns = [pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for text in _texts(batches):
            found.update(tokens(text))
            if len(found) > _FLUSH:
                yield counts(found)
                found.clear()
        yield counts(found)

    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"))
    partial = texts.mapInArrow(count, "word binary, n long")
    return partial.groupBy("word").agg(F.sum("n").alias("n"))


class WordClasses(dict):
    """For each word its class in the lowest eight bits, its feature hash in the next 32, and
    above them its place among the ``frequent`` words, counted from one; zero for all others.
    The first of these, which should be the most frequent, are never forgotten."""

    def __init__(
        self, own: list[bytes], endings: list[bytes], frequent: Iterable[bytes] = ()
    ) -> None:
        self.classes = {word: k for k, word in enumerate(own)}
        self.endings = {ending: k for k, ending in enumerate(endings, len(own))}
        self.places = {word: k << 40 for k, word in enumerate(frequent, 1)}
        self.kept: dict[bytes, int] = {}
        self.kept = {word: self[word] for word in islice(self.places, _KEPT)}

    def __missing__(self, word: bytes) -> int:
        if len(self) > _REMEMBERED:
            self.clear()
            self.update(self.kept)
        own = self.classes.get(word)
        if own is None:
            own = self.endings.get(word[-2:], _CLASSES - 1)
        code = self[word] = self.places.get(word, 0) | xxhash.xxh32_intdigest(word) << 8 | own
        return code


def choose_classes(words: DataFrame) -> tuple[list[bytes], list[bytes], np.ndarray]:
    """The words with a class of their own, the endings that form the others, and the smoothed
    mass of every class; the last class has the words with any other ending."""
    ends = words.where(F.length("word") == 0).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    plain = words.where(F.length("word") > 0)
    top = plain.orderBy(F.desc("n"), "word").limit(_OWN_CLASS - 1).collect()
    own = {END: ends} | {bytes(row.word): row.n for row in top}
    others = plain.where(~F.col("word").isin([F.lit(word) for word in own]))
    mass = F.coalesce(F.sum(F.col("n") + 0.1), F.lit(0.0)).alias("mass")
    largest = (
        others.groupBy(F.expr("substring(word, -2, 2)").alias("ending"))
        .agg(mass)
        .orderBy(F.desc("mass"), "ending")
        .limit(_CLASSES - 1 - len(own))
        .collect()
    )
    rest = others.agg(mass).first().mass - sum(row.mass for row in largest)
    shares = np.full(_CLASSES, 0.1)
    known = [*own.values(), *(row.mass for row in largest)]
    shares[: len(known)] += known
    shares[-1] += max(rest, 0)
    return list(own), [bytes(row.ending) for row in largest], shares


def slots_for(train_tokens: int) -> int:
    """How many weight slots a corpus gets: in proportion to the cube root of its tokens, so that a
    copy of the weights stays small enough to be sent to every worker."""
    return max(_LEAST_SLOTS, round(_SLOTS_PER_ROOT * train_tokens ** (1 / 3)))


def _own_slots(slots: int) -> int:
    """How many frequent words have a slot of their own at each distance."""
    return min(slots // 8, _KEPT)


def _features(codes: np.ndarray, place: np.ndarray, slots: int) -> np.ndarray:
    """Five weight slots for each token: four from the words before it in its own text, and one
    that is the same for all."""
    hashes = (codes >> np.uint64(8)).astype(np.uint32)
    ranks = (codes >> np.uint64(40)).astype(np.uint32)
    own, found, before = _own_slots(slots), [], []
    for back in (1, 2, 3):
        word, rank = np.zeros_like(hashes), np.zeros_like(ranks)
        word[back:], rank[back:] = hashes[:-back], ranks[:-back]
        word[place < back], rank[place < back] = back, 0
        frequent = (rank > 0) & (rank <= own)
        shared = _shared_slots(word ^ np.uint32(back), slots)
        found.append(np.where(frequent, rank + np.uint32(own * (back - 1)) - np.uint32(1), shared))
        before.append(word)
    found.append(_shared_slots(before[0] * _MIX ^ before[1], slots))
    return np.stack([*found, np.full_like(hashes, slots)])


def _shared_slots(hashes: np.ndarray, slots: int) -> np.ndarray:
    """Slots beyond those of frequent words."""
    first = 3 * _own_slots(slots)
    mixed = (hashes * _MIX).astype(np.uint64) * np.uint64(slots - first)
    return (mixed >> np.uint64(32)).astype(np.uint32) + np.uint32(first)


def _slot_order(slots: np.ndarray) -> np.ndarray:
    """A stable order by slot, half a number at a time: 16 bits are sorted by counting."""
    order = np.argsort((slots & _LOW).astype(np.uint16), kind="stable")
    high = (slots >> np.uint32(16)).astype(np.uint16)
    return order[np.argsort(high[order], kind="stable")] if high.any() else order


def _chunks(texts: Iterator[str], coder: WordClasses, slots: int) -> Iterator[tuple]:
    """Texts in groups of many tokens: their tokens, codes, slots, classes and lengths."""
    words: list[bytes] = []
    lengths: list[int] = []

    def chunk() -> tuple:
        codes = np.fromiter(map(coder.__getitem__, words), np.uint64, len(words))
        sizes = np.array(lengths)
        place = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        classes = (codes & np.uint64(255)).astype(np.int64)
        return words, codes, _features(codes, place, slots), classes, sizes

    for text in texts:
        own = tokens(text)
        words += own
        lengths.append(len(own))
        if len(words) > _CHUNK:
            yield chunk()
            words, lengths = [], []
    if lengths:
        yield chunk()


def _softmax(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Eight chances for each token, from the weights in the rows of its features."""
    scores = weights.take(rows[0], axis=0)
    for own in rows[1:]:
        scores += weights.take(own, axis=0)
    np.exp(np.clip(scores, -40, 40, out=scores), out=scores)
    return scores / (scores @ np.ones(8, np.float32))[:, None]


def _rows(slots: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every slot has nine rows of weights: one to choose among eight groups of classes, and one
    for each group to choose among its classes."""
    first = slots.astype(np.int32) * 9
    return first, first + 1 + (classes >> 3).astype(np.int32)


def class_chances(weights: np.ndarray, slots: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """The probability of each token's class after the words before it."""
    found = []
    for at in range(0, len(classes), _STEP):
        own = classes[at : at + _STEP]
        groups, members = _rows(slots[:, at : at + _STEP], own)
        each = np.arange(len(own))
        found.append(_softmax(weights, groups)[each, own >> 3])
        found[-1] *= _softmax(weights, members)[each, own & 7]
    return np.concatenate(found)


def train_on(texts: Iterator[str], weights: np.ndarray, coder: WordClasses) -> tuple:
    """Gradient steps over all texts, from ``weights`` on: the changes, and a one for each row
    that was changed. The steps of a row shrink as its past gradients add up."""
    trained, past = weights.copy(), np.zeros(len(weights), np.float32)
    for _, _, slots, classes, _ in _chunks(texts, coder, len(weights) // 9 - 1):
        for at in range(0, len(classes), _STEP):
            own = classes[at : at + _STEP]
            # sorted by group here and by slot below, equal rows stand together
            order = np.argsort((own >> 3).astype(np.uint8), kind="stable")
            own, near = own[order], slots[:, at : at + _STEP][:, order]
            each, choices = np.arange(len(own)), []
            for rows, right in zip(_rows(near, own), (own >> 3, own & 7), strict=True):
                gradient = _softmax(trained, rows)
                gradient[each, right] -= 1
                choices.append((rows, gradient))
            for feature, slot in enumerate(near):
                order = _slot_order(slot)
                for rows, gradient in choices:
                    row = rows[feature].take(order)
                    first = np.flatnonzero(np.diff(row, prepend=-1))
                    change = np.add.reduceat(gradient.take(order, axis=0), first, axis=0)
                    row = row.take(first)
                    seen = past.take(row) + np.einsum("ij,ij->i", change, change)
                    past[row] = seen = seen + np.float32(1e-9)
                    change *= (_RATE / np.sqrt(seen))[:, None]
                    trained[row] = trained.take(row, axis=0) - change
    return trained - weights, (past > 0).astype(np.float32)


def _merge_copies(changes: DataFrame, copies: int) -> DataFrame:
    """The sums of all copies' changes for each shard of the weights, some dozens at a time."""

    def add(keys: tuple, table: pa.Table) -> pa.Table:
        sums = [sum(np.frombuffer(x.as_py(), np.float32) for x in table.column(k)) for k in ("change", "changed")]
        parts = [pa.array([x.tobytes()], pa.binary()) for x in sums]
        return pa.table([*(pa.array([key.as_py()], pa.int32()) for key in keys), *parts], table.column_names)

    while copies > 1:
        changes = changes.withColumn("copy", F.floor(F.col("copy") / _MERGED).cast("int"))
        changes = changes.groupBy("shard", "copy").applyInArrow(add, changes.schema)
        copies = -(-copies // _MERGED)
    return changes


def train(docs: DataFrame, coder: Broadcast, rounds: int, slots: int) -> np.ndarray:
    """The softmax weights after ``rounds`` rounds that together read every text once."""
    spark = docs.sparkSession
    weights = np.zeros(((slots + 1) * 9, 8), np.float32)
    share = F.pmod(F.xxhash64("doc_id", F.lit("round")), F.lit(rounds))
    for turn in range(rounds):
        start = spark.sparkContext.broadcast(weights)

        def update(
            batches: Iterator[pa.RecordBatch], start: Broadcast = start
        ) -> Iterator[pa.RecordBatch]:
            change, changed = train_on(_texts(batches), start.value, WordClasses(*coder.value))
            copy = TaskContext.get().partitionId()
            for shard, at in enumerate(range(0, len(changed) if changed.any() else 0, _SHARD_ROWS)):
                own = slice(at, at + _SHARD_ROWS)
                parts = [pa.array([x[own].tobytes()], pa.binary()) for x in (change, changed)]
                ids = [pa.array([k], pa.int32()) for k in (shard, copy)]
                yield pa.RecordBatch.from_arrays([*ids, *parts], ["shard", "copy", "change", "changed"])

        own = docs.where(share == turn).select(F.coalesce("text", F.lit("")).alias("text"))
        # every task makes a copy of the weights, so small partitions share a task
        copies = max(2 * spark.sparkContext.defaultParallelism, own.rdd.getNumPartitions() // 8)
        changes = own.coalesce(copies).mapInArrow(update, "shard int, copy int, change binary, changed binary")
        for shard, _, change, changed in _merge_copies(changes, copies).collect():
            rows = slice(shard * _SHARD_ROWS, (shard + 1) * _SHARD_ROWS)
            times = np.maximum(np.frombuffer(changed, np.float32), 1)[:, None]
            weights[rows] += np.frombuffer(change, np.float32).reshape(-1, 8) / times
        start.unpersist()
    return weights


def score_texts(
    docs: DataFrame, folds: int = 10, rounds: int = 3, frequent_words: int = 200_000
) -> DataFrame:
    """One row per row of ``docs`` (``doc_id, text``): ``doc_id, held_out, n_tokens, n_known,
    train_tokens, base_score, score``.

    The model learns from all texts that are not held out. ``score`` is its log10 probability of
    the text, ``base_score`` that of independent words with add-0.1 smoothing. NULL counts as
    empty text, which is one end token. Counts of the ``frequent_words`` most frequent words are
    sent to every worker; the tokens left over are joined with the table of all counts.
    """
    spark = docs.sparkSession
    folder = job_dir(spark, "language-model")
    out = held_out(F.col("doc_id"), folds)
    training = docs.where(~out)
    count_words(training).write.parquet(f"{folder}/words")
    words = spark.read.schema("word binary, n long").parquet(f"{folder}/words")
    total = words.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("words")
    ).first()
    own, endings, shares = choose_classes(words)
    frequent = words.orderBy(F.desc("n"), "word").limit(frequent_words).toArrow().to_pydict()
    coder = spark.sparkContext.broadcast((own, endings, frequent["word"][:_KEPT]))
    counts = spark.sparkContext.broadcast(frequent)
    del frequent
    weights = spark.sparkContext.broadcast(train(training, coder, rounds, slots_for(total.n)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.array([0, *counts.value["n"]], np.float64)
        classes_of = WordClasses(*coder.value[:2], counts.value["word"])
        log_shares = np.log10(shares)
        for batch in batches:
            done = 0
            for words, codes, slots, classes, sizes in _chunks(_texts([batch]), classes_of, len(weights.value) // 9 - 1):
                n = known[(codes >> np.uint64(40)).astype(np.int64)]
                chance = class_chances(weights.value, slots, classes)
                rest, starts = np.flatnonzero(n == 0), np.cumsum(sizes) - sizes
                columns = (
                    np.ones(len(n), np.int64),
                    (n > 0).astype(np.int64),
                    np.where(n > 0, np.log10(n + 0.1), 0),
                    np.log10(np.maximum(chance, 1e-30)) - log_shares[classes],
                )
                cuts = np.searchsorted(rest, [*starts, len(words)]).astype(np.int32)
                left = pa.array([words[k] for k in rest], pa.binary())
                own = batch.slice(done, len(sizes))
                done += len(sizes)
                yield pa.RecordBatch.from_arrays(
                    [
                        own.column("doc_id"),
                        own.column("held_out"),
                        *(pa.array(np.add.reduceat(column, starts)) for column in columns),
                        pa.ListArray.from_arrays(pa.array(cuts), left),
                    ],
                    schema.names,
                )

    texts = docs.select(
        "doc_id", out.alias("held_out"), F.coalesce("text", F.lit("")).alias("text")
    )
    schema = texts.drop("text").schema
    for name, kind in (
        ("n_tokens", "long"),
        ("n_known", "long"),
        ("counts", "double"),
        ("classes", "double"),
        ("rest", ArrayType(BinaryType())),
    ):
        schema = schema.add(name, kind)
    texts.mapInArrow(score, schema).withColumn(
        "row_id", F.monotonically_increasing_id()
    ).write.parquet(f"{folder}/scored")
    scored = spark.read.parquet(f"{folder}/scored")
    rest = (
        scored.select("row_id", F.explode("rest").alias("word"))
        .join(words, "word", "left")
        .groupBy("row_id")
        .agg(
            F.count("n").alias("rest_known"),
            F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.1)).alias("rest_counts"),
        )
    )
    by_count = F.col("counts") + F.coalesce("rest_counts", F.lit(0.0))
    norm = float(np.log10(total.n + 0.1 * (total.words + 1)))
    return scored.drop("rest").join(rest, "row_id", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rest_known", F.lit(0))).alias("n_known"),
        F.lit(total.n).cast("long").alias("train_tokens"),
        (by_count - F.col("n_tokens") * norm).alias("base_score"),
        (by_count + F.col("classes")).alias("score"),
    )


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """The language model's score of every document in the ``documents`` table."""
    return score_texts(read_table(spark, root, "documents"))
