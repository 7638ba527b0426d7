"""Benchmark decontamination by template windows.

Questions leak into training text not only word for word but also with other numbers, names or
units. Both sides are therefore turned into templates, in which such values are typed
placeholders. Windows of template tokens are looked up in a hash table of the benchmark's
windows. Where enough of an item's windows turn up in a document, the values behind the
placeholders are compared: a re-parameterised question replaces equal values by equal values.

A capital letter at the beginning of a sentence does not tell names from other words. There, both
readings are looked up; a word that the benchmark also writes in lower case must stay the same.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kgspark.config import read_table
from kgspark.llm.worker_cache import keep_latest

#: Words that are units when they follow a number.
UNITS = frozenset(
    """mm cm m km g kg mg t l ml cl s ms min h hz khz mhz ghz kb mb gb tb w kw kwh v a pa bar c f k
    inch inches foot feet yard yards mile miles ounce ounces pound pounds gallon gallons litre
    litres liter liters metre metres meter meters gram grams second seconds minute minutes hour
    hours day days week weeks month months year years percent degrees euro euros eur dollar
    dollars usd cent cents pesos francs""".split()
)
#: Words that open questions and are no names, even if the benchmark has them nowhere else.
_ASKING = frozenset(
    """what which who whom whose when where why how is are was were do does did can if was wer wie wo
    wann warum welche welcher welches que qui quel quelle quels quelles comment pourquoi combien quand
    qué quién cuál cuáles cuánto cuánta cuántos cuántas cuándo cómo dónde""".split()
)
_TOKEN = re.compile(r"\d+(?:[.,:/]\d+)*|[^\W\d_]+|[.!?]")
_WORD, _NUMBER, _TITLE, _UNIT, _END = range(5)
_NUMBER_SLOT, _NAME_SLOT, _UNIT_SLOT = (np.uint64(xxhash.xxh3_64_intdigest(k)) for k in "nsu")
_SLOTS = (_NUMBER_SLOT, _NAME_SLOT, _UNIT_SLOT)
_LEAST_FIXED = 3
_STEP = 0x9E3779B97F4A7C15
_REMEMBERED = 500_000
_BLOCK_CHARS = 64_000_000


class _TokenCodes(dict):
    """For each token its kind in the lowest three bits and a hash of its lower case above."""

    def __missing__(self, token: str) -> int:
        if token[0].isdecimal():
            kind = _NUMBER
        elif token in ".!?":
            kind = _END
        elif token.lower() in UNITS:
            kind = _UNIT
        else:
            kind = _TITLE if token.istitle() else _WORD
        code = self[token] = xxhash.xxh3_64_intdigest(token.lower()) & ~7 | kind
        return code


def template(text: str, known: _TokenCodes, mask_names: bool = True) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The tokens of a text, their template codes, and the places of capitalised words that begin
    a sentence.

    Numbers, units after a number, and names get one code for each type. A name is a word with
    a capital first letter that does not begin a sentence.
    """
    if len(known) > _REMEMBERED:
        known.clear()
    tokens = _TOKEN.findall(text)
    coded = np.fromiter(map(known.__getitem__, tokens), np.uint64, len(tokens))
    kind = coded & np.uint64(7)
    words = np.flatnonzero(kind != _END)
    begins = np.ones(len(tokens), bool)
    begins[1:] = kind[:-1] == _END
    codes, kind, begins = (coded >> np.uint64(3))[words], kind[words], begins[words]
    after_number = np.zeros(len(words), bool)
    after_number[1:] = kind[:-1] == _NUMBER
    codes[kind == _NUMBER] = _NUMBER_SLOT
    codes[(kind == _UNIT) & after_number] = _UNIT_SLOT
    if mask_names:
        codes[(kind == _TITLE) & ~begins] = _NAME_SLOT
    openers = np.flatnonzero((kind == _TITLE) & begins)
    return ([tokens[k].lower() for k in words] if len(words) < len(tokens) else tokens), codes, openers


def _with_openers(codes: np.ndarray, openers: np.ndarray) -> np.ndarray:
    """The template in which capitalised words that begin a sentence are names as well."""
    masked = codes.copy()
    masked[openers] = _NAME_SLOT
    return masked


def window_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` template codes."""
    n = len(codes) - size + 1
    hashes = np.zeros(max(n, 0), np.uint64)
    for k in range(size if n > 0 else 0):
        hashes = hashes * np.uint64(_STEP) + codes[k : k + n]
    return hashes


def _filter(keys: dict) -> np.ndarray:
    """Which lowest bits occur among the hashes."""
    seen = np.zeros(1 << (64 * len(keys)).bit_length(), bool)
    seen[np.fromiter(keys, np.uint64, len(keys)) & np.uint64(len(seen) - 1)] = True
    return seen


class LeakFinder:
    """Finds the benchmark items, given as texts, that a document contains."""

    def __init__(self, items: tuple[str, ...], window: int, min_share: float) -> None:
        self.min_share, self.codes = min_share, _TokenCodes()
        self.items, self.windows, self.fixed, self.exact = [], [], [], set()
        lower = _ASKING.union(*({t for t in _TOKEN.findall(text) if t.islower()} for text in items))
        where: dict[int, dict[int, set[tuple[int, int]]]] = defaultdict(lambda: defaultdict(set))
        opened: dict[int, dict[int, set[tuple[int, int]]]] = defaultdict(lambda: defaultdict(set))
        for item, text in enumerate(items):
            tokens, masked, openers = template(text, self.codes)
            tokens = [t.lower() for t in tokens]
            plain = template(text, self.codes, mask_names=False)[1]
            size = min(window, len(tokens))
            names = {tokens[k] for k in np.flatnonzero(masked == _NAME_SLOT)}
            self.items.append((tokens, masked, set(openers.tolist()), names))
            self.fixed.append(
                [k for k in openers.tolist() if tokens[k] in lower and tokens[k] not in names]
            )
            self.windows.append(len(tokens) - size + 1)
            values = np.isin(masked, _SLOTS)
            values[:1] |= text[:1].istitle() and tokens[0] not in lower
            if np.count_nonzero(~values) < _LEAST_FIXED:
                self.exact.add(item)
            embedded = masked.copy()  # as it reads when no sentence ends before it
            embedded[:1] = template(f"a {text}", self.codes)[1][1:2]
            for codes in (masked, embedded, plain) if size else ():
                for at, key in enumerate(window_hashes(codes, size).tolist()):
                    where[size][key].add((item, at))
            if size and len(openers):
                hashes = window_hashes(_with_openers(masked, openers), size)
                for at in np.flatnonzero(hashes != window_hashes(masked, size)).tolist():
                    opened[size][int(hashes[at])].add((item, at))
        self.tables = [
            (size, dict(keys), _filter(keys), is_opened)
            for is_opened, sizes in ((False, where), (True, opened))
            for size, keys in sizes.items()
        ]

    def find(self, text: str) -> list[tuple[int, float]]:
        """Contained items with the share of their windows found, in item order."""
        tokens, codes, openers = template(text, self.codes)
        masked = _with_openers(codes, openers)
        found: dict[int, dict[int, set[int]]] = defaultdict(lambda: defaultdict(set))
        for size, places, seen, is_opened in self.tables:
            hashes = window_hashes(masked if is_opened else codes, size)
            hits = seen[hashes & np.uint64(len(seen) - 1)]
            for at in np.flatnonzero(hits).tolist():
                for item, start in places.get(int(hashes[at]), ()):
                    if item in self.exact:
                        own = self.items[item][0][start : start + size]
                        holds = own == [token.lower() for token in tokens[at : at + size]]
                    else:
                        holds = not is_opened or self._keeps_fixed(item, start, size, tokens, at)
                    if holds:
                        found[item][at - start].add(start)
        leaks = []
        for item in sorted(found):
            share = len(set().union(*found[item].values())) / self.windows[item]
            if share >= self.min_share and self._slots_agree(item, found[item], tokens):
                leaks.append((item, share))
        return leaks

    def _keeps_fixed(self, item: int, start: int, size: int, tokens: list[str], at: int) -> bool:
        """Whether words that begin a sentence of the item and are no names stand in the
        document's window as well."""
        own = self.items[item][0]
        return all(
            tokens[at + k - start].lower() == own[k]
            for k in self.fixed[item]
            if start <= k < start + size
        )

    def _slots_agree(self, item: int, shifts: dict[int, set[int]], tokens: list[str]) -> bool:
        """Whether equal values of the item stand for equal values of the document, and
        different ones for different ones. Each place of the item is read at the shift that
        most of its windows share."""
        own, codes, openers, names = self.items[item]
        aligned: dict[int, int] = {}
        size = len(own) - self.windows[item] + 1
        for shift, starts in sorted(shifts.items(), key=lambda x: (-len(x[1]), x[0])):
            for start in sorted(starts):
                for place in range(start, start + size):
                    aligned.setdefault(place, place + shift)
        slots = np.isin(codes, _SLOTS)
        pairs = [
            (own[a], value)
            for a, value in ((a, tokens[b].lower()) for a, b in aligned.items())
            if slots[a] or a in openers and (own[a] in names or own[a] != value)
        ]
        for there, here in ((0, 1), (1, 0)):
            values: dict[str, Counter] = defaultdict(Counter)
            for pair in pairs:
                values[pair[there]][pair[here]] += 1
            if sum(max(c.values()) for c in values.values()) < self.min_share * len(pairs):
                return False
        return True


def leaks_column(
    text: Column, spark: SparkSession, items: list[str], window: int, min_share: float
) -> Column:
    """``array<struct<item int, share double>>``: positions in ``items`` that a text contains."""
    shared = spark.sparkContext.broadcast(tuple(items))

    @F.pandas_udf("array<struct<item int, share double>>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        finder = keep_latest(LeakFinder, shared.value, window, min_share)
        for texts in batches:
            yield pd.Series(
                [[{"item": i, "share": s} for i, s in finder.find(t)] for t in texts], dtype=object
            )

    return find(F.coalesce(text, F.lit("")))


def benchmark_blocks(benchmark: DataFrame, block_chars: int = _BLOCK_CHARS) -> Iterator[list]:
    """The items with a text, in blocks small enough to be sent to every worker."""
    items = benchmark.where("text IS NOT NULL").select("item_id", "text").distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = ceil(chars / block_chars)
    for block in range(blocks):
        own = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block
        yield items.where(own).orderBy("item_id", "text").collect()


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, window: int = 5, min_share: float = 0.8
) -> DataFrame:
    """Every pair of a document (``doc_id, text``) and a benchmark item (``item_id, text``) that
    it contains: ``doc_id, item_id, share``.

    An item is contained when at least ``min_share`` of its template windows occur in the
    document and the values of its placeholders map consistently. Items with fewer than three words
    besides placeholders would fit almost any text, so they are searched by their exact words. Items
    shorter than a window are searched as a whole; items and documents without words match nothing.
    Repeated documents are searched one by one. Documents are read once for each block of the
    benchmark, usually one.
    """
    spark = docs.sparkSession
    id_type = benchmark.schema["item_id"].dataType
    found = None
    for rows in benchmark_blocks(benchmark):
        leaks = leaks_column(F.col("text"), spark, [r.text for r in rows], window, min_share)
        ids = F.lit([str(r.item_id) if r.item_id is not None else None for r in rows])
        pairs = docs.select("doc_id", F.inline(leaks)).select(
            "doc_id", F.get(ids, F.col("item")).cast(id_type).alias("item_id"), "share"
        )
        found = pairs if found is None else found.unionByName(pairs)
    if found is None:
        no_leak = docs.where(F.lit(False)).select("doc_id", F.lit(None).cast(id_type).alias("item_id"))
        return no_leak.withColumn("share", F.lit(0.0))
    return found


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 5, min_share: float = 0.8
) -> DataFrame:
    """``docs`` without the rows whose text contains a benchmark item; all columns are kept."""
    spark, text = docs.sparkSession, docs["text"]
    for rows in benchmark_blocks(benchmark):
        leaks = leaks_column(text, spark, [r.text for r in rows], window, min_share)
        docs = docs.where(F.size(leaks) == 0)
    return docs


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which documents contain which items of the ``benchmark`` table."""
    return find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
