"""Language identification by cross-parsing entropy.

For every language a suffix automaton holds all substrings of a labelled sample. A text is
parsed against each automaton into the longest phrases that occur in the sample. The fewer
phrases a text needs, the closer it is to the sample's source; the language with the fewest
phrases, normalised by text length and sample size, wins.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kgspark.config import read_table
from kgspark.llm.worker_cache import keep_latest

UNDETERMINED = "und"
_SYMBOLS = 64
_LANE = 256
_GROUP_CHARS = 2_000_000
_PAD, _GAP = 0, 1
_LETTER = regex.compile(r"\p{L}")


def held_out(doc_id: Column, folds: int) -> Column:
    """Whether a document is kept out of training: a fixed share of all ids, by their hash."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))


def language_samples(
    docs: DataFrame, docs_per_language: int = 64, chars_per_language: int = 32_768
) -> dict[str, str]:
    """A bounded sample of labelled text for each language in ``docs`` (``doc_id, text, lang``).

    Of every language the ``docs_per_language`` documents with the lowest id hashes are read
    and ``chars_per_language`` characters, an equal share from each, are used; what short
    documents leave is filled from the longer ones.
    """
    usable = docs.where("lang IS NOT NULL AND text IS NOT NULL")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    picked = (
        usable.select("lang", "doc_id")
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= docs_per_language)
        .select("lang", "doc_id")
        .distinct()
    )
    share = F.substring("text", 1, chars_per_language)
    rows = (
        usable.join(F.broadcast(picked), ["lang", "doc_id"])
        .select("lang", "doc_id", share.alias("text"))
        .collect()
    )
    texts: dict[str, list[str]] = {}
    for row in sorted(rows, key=lambda r: (r.lang, len(r.text), r.doc_id or 0, r.text)):
        texts.setdefault(row.lang, []).append(row.text)
    samples = {}
    for lang, own in texts.items():
        left, parts = chars_per_language, []
        for k, text in enumerate(own):
            parts.append(text[: left // (len(own) - k)])
            left -= len(parts[-1])
        samples[lang] = "\n".join(parts)
    return samples


def _suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """The transitions of the smallest automaton that accepts all substrings."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in symbols:
        new, at = len(moves), last
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        while at >= 0 and symbol not in moves[at]:
            moves[at][symbol] = new
            at = link[at]
        if at >= 0:
            target = moves[at][symbol]
            if length[target] == length[at] + 1:
                link[new] = target
            else:
                copy = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                link[target] = link[new] = copy
                while at >= 0 and moves[at].get(symbol) == target:
                    moves[at][symbol] = copy
                    at = link[at]
        last = new
    return moves


class CrossParser:
    """Counts for many texts at once the phrases they need in each language's sample.

    Each automaton is one table: ``2 * next state``, plus one where the phrase had to end and
    a new one starts. Texts are parsed in lanes of equal length, one table look-up a symbol.
    """

    def __init__(self, samples: dict[str, str]) -> None:
        self.languages = sorted(samples)
        folded = {lang: samples[lang].lower() for lang in self.languages}
        letters = Counter(
            char for text in folded.values() for char in text if _LETTER.match(char)
        )
        self.symbol_of = np.full(0x110000, _GAP, np.uint8)
        self.symbol_of[[c for c in range(0x250, 0x110000) if chr(c).isalpha()]] = _SYMBOLS - 1
        self.symbol_of[[c for c in range(0x250) if chr(c).isalpha()]] = _SYMBOLS - 1
        for k, (char, _) in enumerate(letters.most_common(_SYMBOLS - 3)):
            self.symbol_of[ord(char)] = k + 2
        self.tables, self.scale = [], []
        for lang in self.languages:
            symbols = self._symbols(folded[lang])
            self.tables.append(self._table(_suffix_automaton(symbols.tolist())))
            self.scale.append(math.log2(len(symbols) + 2))

    def _symbols(self, text: str) -> np.ndarray:
        """Letters as symbols; whatever stands between words is one gap."""
        raw = text.encode("utf-32-le", "replace")
        symbols = self.symbol_of[np.frombuffer(raw, np.uint32)]
        gap = symbols == _GAP
        return symbols[~(gap & np.roll(gap, 1))] if len(symbols) > 1 else symbols

    @staticmethod
    def _table(moves: list[dict[int, int]]) -> np.ndarray:
        table = np.full((len(moves), _SYMBOLS), -1, np.int32)
        for state, own in enumerate(moves):
            table[state, list(own)] = np.fromiter(own.values(), np.int32, len(own)) * 2
        restart = np.where(table[0] < 0, 0, table[0]) + 1
        table = np.where(table < 0, restart, table)
        table[:, _PAD] = 0
        return (table // 2 * _SYMBOLS * 2 + table % 2).astype(np.int32).ravel()

    def phrases(self, texts: list[str]) -> np.ndarray:
        """Normalised phrases per symbol: one row for each text, one column per language."""
        group = np.cumsum([len(text) for text in texts]) // _GROUP_CHARS
        starts = np.flatnonzero(np.diff(group, prepend=-1)).tolist()
        parts = zip(starts, [*starts[1:], len(texts)], strict=True)
        return np.vstack([self._phrases(texts[a:b]) for a, b in parts])

    def _phrases(self, texts: list[str]) -> np.ndarray:
        coded = [self._symbols(text.lower()) for text in texts]
        sizes = np.array([len(symbols) for symbols in coded], np.int64)
        lanes = -(-sizes // _LANE)
        first = np.cumsum(lanes) - lanes
        grid = np.zeros(int(lanes.sum()) * _LANE, np.uint8)
        for at, symbols in zip((first * _LANE).tolist(), coded, strict=True):
            grid[at : at + len(symbols)] = symbols
        steps = np.ascontiguousarray(grid.reshape(-1, _LANE).T)
        owner = np.repeat(np.arange(len(texts)), lanes)
        found = np.zeros((len(texts), len(self.languages)))
        for k, table in enumerate(self.tables):
            state, ended = np.zeros(steps.shape[1], np.int32), np.zeros(steps.shape[1], np.int32)
            for step in steps:
                move = table[state + step]
                ended += move & 1
                state = move >> 1
            found[:, k] = np.bincount(owner, ended + 1, len(texts)) * self.scale[k]
        return found / np.maximum(sizes, 1)[:, None]


def _parser(samples: tuple[tuple[str, str], ...]) -> CrossParser:
    return CrossParser(dict(samples))


def language_column(text: Column, samples: dict[str, str]) -> Column:
    """``struct<lang_pred string, score double>`` for a text column.

    ``score`` compares the best language with the next best: one half when they tie, towards
    one as the lead grows. NULL text and text without a letter are ``und`` with score 0.
    Ties go to the first language in alphabetical order. Without any labelled sample every
    text is ``und``.
    """
    known = tuple(sorted(samples.items()))

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        parser = keep_latest(_parser, known)
        names = np.array([*parser.languages, UNDETERMINED], object)
        for texts in batches:
            best, score = np.full(len(texts), -1), np.zeros(len(texts))
            rows = [k for k, text in enumerate(texts) if text and _LETTER.search(text)]
            if rows and known:
                cost = parser.phrases([texts.iloc[k] for k in rows])
                best[rows] = cost.argmin(axis=1)
                ranked = np.sort(cost, axis=1)
                second = ranked[:, 1] if len(known) > 1 else np.full(len(rows), np.inf)
                score[rows] = 1 / (1 + (ranked[:, 0] / second) ** 4)
            yield pd.DataFrame({"lang_pred": names[best], "score": score})

    # evaluated once for each text, however often the result is used
    return predict.asNondeterministic()(text)


def identify_languages(docs: DataFrame, folds: int = 5) -> DataFrame:
    """One row per row of ``docs`` (``doc_id, text, lang``):
    ``doc_id, held_out, lang_pred, score``.

    Languages are learned from the labelled documents that are not held out; labels, sources
    and ids play no part in a prediction.
    """
    out = held_out(F.col("doc_id"), folds)
    samples = language_samples(docs.where(~out))
    return docs.select(
        "doc_id",
        out.alias("held_out"),
        language_column(F.col("text"), samples).alias("found"),
    ).select("doc_id", "held_out", "found.*")


def drop_undetermined(docs: DataFrame, folds: int = 5) -> DataFrame:
    """``docs`` without the rows whose text has no language: NULL text and text without any letter.
    All columns are kept, and a missing ``lang`` is filled with the language found. Without any
    labelled sample no language can be named; texts with a letter stay all the same."""
    samples = language_samples(docs.where(~held_out(F.col("doc_id"), folds)))
    if not samples:
        return docs.where(F.coalesce(docs["text"].rlike(r"\p{L}"), F.lit(False)))
    found = docs.select(
        F.struct(*(docs[name] for name in docs.columns)).alias("row"),
        language_column(docs["text"], samples)["lang_pred"].alias("found"),
    ).where(F.col("found") != UNDETERMINED)
    return found.select(
        *(
            F.coalesce("row.lang", "found").alias(name) if name == "lang" else F.col(f"row.`{name}`")
            for name in docs.columns
        )
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document in the ``documents`` table."""
    return identify_languages(read_table(spark, root, "documents"))
