"""Byte-level BPE encoding and decoding with a two-tier lookup.

A text is cut into pre-tokens by the vocabulary's split pattern. Most pre-tokens are in the
vocabulary themselves: a minimal perfect hash over its tokens resolves them in one array
operation for a whole batch. The others are merged from single bytes, held in a linked list,
with a heap that gives the lowest-ranked adjacent pair.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import struct
from collections.abc import Iterable, Iterator
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from kgspark.config import read_table
from kgspark.llm.worker_cache import keep_latest

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: The split pattern that belongs to the rank file.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_MIX = np.uint64(0x9E3779B97F4A7C15)
_REMEMBERED = 600_000
_TEXTS = 256


class PerfectHash:
    """A minimal perfect hash: ``n`` distinct keys map to the slots ``0 .. n-1``.

    Keys fall into buckets by one hash; every bucket, largest first, gets a displacement under
    which its keys land in free slots. Buckets of one key name their slot directly.
    """

    def __init__(self, keys: list[bytes]) -> None:
        n = len(keys)
        self.n, self.buckets = np.uint64(n), np.uint64(n // 2 + 1)
        hashes = self._hashes(keys)
        members: dict[int, list[int]] = {}
        for row, bucket in enumerate((hashes % self.buckets).tolist()):
            members.setdefault(bucket, []).append(row)
        self.shift = np.zeros(int(self.buckets), np.int64)
        self.row_of_slot = np.full(n, -1, np.int64)
        free = None
        for bucket, rows in sorted(members.items(), key=lambda item: -len(item[1])):
            if len(rows) == 1:
                if free is None:
                    free = iter(np.flatnonzero(self.row_of_slot < 0).tolist())
                slots = np.array([next(free)])
                self.shift[bucket] = -1 - slots[0]
            else:
                shift, slots = self._free_slots(hashes[rows])
                self.shift[bucket] = shift
            self.row_of_slot[slots] = rows

    def _free_slots(self, hashes: np.ndarray) -> tuple[int, np.ndarray]:
        """The first displacement under which the keys get free slots of their own."""
        for base in count(0, 64):
            shifts = np.arange(base, base + 64, dtype=np.uint64)
            slots = self._slots(hashes[None, :], shifts[:, None])
            fits = (self.row_of_slot[slots] < 0).all(axis=1)
            for k in np.flatnonzero(fits).tolist():
                if len(set(slots[k].tolist())) == len(hashes):
                    return base + k, slots[k]

    @staticmethod
    def _hashes(keys: list[bytes]) -> np.ndarray:
        return np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys))

    def _slots(self, hashes: np.ndarray, shift: np.ndarray) -> np.ndarray:
        mixed = (hashes ^ ((shift + np.uint64(1)) * _MIX)) * _MIX
        return ((mixed >> np.uint64(32)) % self.n).astype(np.int64)

    def rows(self, keys: list[bytes]) -> np.ndarray:
        """The only row that each key can be; the caller compares the key itself."""
        hashes = self._hashes(keys)
        shift = self.shift[(hashes % self.buckets).astype(np.int64)]
        slots = np.where(
            shift < 0, -1 - shift, self._slots(hashes, np.maximum(shift, 0).astype(np.uint64))
        )
        return self.row_of_slot[slots]


class ByteBpe:
    """Encoder and decoder for a vocabulary given as the content of a rank file."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN) -> None:
        ranks = {}
        for line in rank_file.splitlines():
            if line.strip():
                token, rank = line.split()
                ranks[base64.b64decode(token)] = int(rank)
        self.split = regex.compile(pattern).findall
        self.tokens = list(ranks)
        self.ids = np.fromiter(ranks.values(), np.int64, len(ranks))
        self.bytes_of = dict(zip(ranks.values(), ranks, strict=True))
        self.whole = PerfectHash(self.tokens)
        self.byte_ids = [ranks[bytes([b])] for b in range(256)]
        self.merged = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    self.merged[left << 32 | right] = rank
        self.known: dict[str, bytes] = {}

    def merge_bytes(self, piece: bytes) -> list[int]:
        """Merge a pre-token from its bytes, always the lowest-ranked pair first, and of equal
        pairs the leftmost."""
        merged, ids = self.merged.get, [self.byte_ids[b] for b in piece]
        n = len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        pairs = [left << 32 | right for left, right in pairwise(ids)]
        heap = [(rank, at, pairs[at]) for at, rank in enumerate(map(merged, pairs)) if rank is not None]
        heapq.heapify(heap)
        while heap:
            rank, at, pair = heapq.heappop(heap)
            second = after[at]
            if second >= n or ids[at] << 32 | ids[second] != pair:
                continue
            ids[at], ids[second] = rank, -1
            third = after[at] = after[second]
            if third < n:
                before[third] = at
                pair = rank << 32 | ids[third]
                if (new := merged(pair)) is not None:
                    heapq.heappush(heap, (new, at, pair))
            first = before[at]
            if first >= 0:
                pair = ids[first] << 32 | rank
                if (new := merged(pair)) is not None:
                    heapq.heappush(heap, (new, first, pair))
        return [token for token in ids if token >= 0]

    def _learn(self, new: list[str]) -> None:
        """Resolve pre-tokens not seen lately, whole ones by one look-up for all."""
        raw = [piece.encode("utf-8", "replace") for piece in new]
        for piece, key, row in zip(new, raw, self.whole.rows(raw).tolist(), strict=True):
            whole = self.tokens[row] == key
            ids = (self.ids[row],) if whole else self.merge_bytes(key)
            self.known[piece] = struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> np.ndarray:
        """The token ids of a whole text as little-endian unsigned 32-bit integers; no text is
        read as a special token."""
        pieces = self.split(text)
        if len(self.known) > _REMEMBERED:
            self.known.clear()
        if new := set(pieces).difference(self.known):
            self._learn(list(new))
        return np.frombuffer(b"".join(map(self.known.__getitem__, pieces)), "<u4")

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids))


def read_rank_file(folder: str | None = None, name: str = RANK_FILE) -> bytes:
    """A rank file's content, from ``folder`` or the one that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode_documents(
    docs: DataFrame, rank_file: bytes, pattern: str = SPLIT_PATTERN, with_tokens: bool = True
) -> DataFrame:
    """One row per row of ``docs`` (``doc_id, text``) with its tokens and a decoding check:
    ``doc_id, n_tokens, ids_sha256, decoded_sha256`` and, if asked for, ``tokens``.

    ``ids_sha256`` is over the ids as little-endian unsigned 32-bit integers,
    ``decoded_sha256`` over the bytes that the ids decode to. NULL text is empty text: no
    tokens, and both hashes are that of no bytes. The vocabulary is sent to each worker once.
    """
    shared = docs.sparkSession.sparkContext.broadcast(rank_file)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    schema = texts.select("doc_id").schema.add("n_tokens", "long")
    schema = schema.add("ids_sha256", "string").add("decoded_sha256", "string")
    if with_tokens:
        schema = schema.add("tokens", ArrayType(IntegerType()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = keep_latest(ByteBpe, shared.value, pattern)
        for batch in batches:
            # the tokens of a few texts are held at a time
            for at in range(0, batch.num_rows, _TEXTS):
                part, encoded, hashes = batch.slice(at, _TEXTS), [], []
                for text in part.column("text"):
                    encoded.append(ids := codec.encode(text.as_py()))
                    decoded = codec.decode(ids.tolist())
                    hashes.append([hashlib.sha256(own).hexdigest() for own in (ids.tobytes(), decoded)])
                sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
                columns = [part.column("doc_id"), pa.array(sizes), *map(pa.array, zip(*hashes, strict=True))]
                if with_tokens:
                    ends = pa.array(np.cumsum([0, *sizes]), pa.int32())
                    columns.append(pa.ListArray.from_arrays(ends, np.concatenate(encoded).astype(np.int32)))
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return texts.mapInArrow(encode, schema)


def tokenize_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token counts, token hashes and decoded hashes over the whole ``documents`` table."""
    docs = read_table(spark, root, "documents")
    return encode_documents(docs, read_rank_file(), with_tokens=False)
