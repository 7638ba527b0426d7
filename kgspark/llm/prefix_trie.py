"""The prefix trie of a conversation table, packed into double arrays.

Conversations that begin alike share nodes: a node stands for one sequence of turns, its members
are the conversations that start with it. This tells how much a prefix cache would save.

Conversations are cut into segments of limited length. Segments that continue the same prefix lie
together in a shard, and each shard is packed into a trie of its own: the child of ``node`` for a
turn is the slot ``base[node] + turn``, if ``check`` names ``node`` there. A common prefix may be
spread over many shards. Walking the arrays gives each shard's share of a node; nodes carry the
hash of their whole prefix, by which the shares are merged.

Sums over subtrees need no walk from the leaves up. A node belongs to its smallest member, and a
conversation owns all its nodes from some depth on. Above that depth it repeats turns of smaller
conversations, so it adds its repeated characters to each node on its way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kgspark.config import job_dir
from kgspark.operators.ordering import with_row_index

_SEGMENT = 64
_SEGMENTS = 1024
_SHARD_TURNS = 100_000
_FREE, _ROOT = -1, -2
_WINDOW = 256
_CHUNK_IDS = 4096
_TRIE = (
    "shard long, base array<int>, check array<int>, depth array<int>, chars array<long>, "
    "path_chars array<long>, a array<long>, b array<long>, "
    "conv_id array<long>, start array<int>, size array<int>, turn array<int>"
)
_NODE = "a long, b long, parent_a long, parent_b long, depth int, chars long, path_chars long, n_convs long, conv_id long"


def _starts_group(*columns: np.ndarray) -> np.ndarray:
    """Where sorted rows differ from the row above."""
    new = np.ones(len(columns[0]), bool)
    if len(new):
        new[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return new


class DoubleArray:
    """Tries over sequences of turns, packed level by level.

    ``starts`` and ``sizes`` cut the turns (two hash columns ``a, b``) into sequences, and ``root``
    numbers the trie of each. Every turn gets a dense id; equal turns of one level share it.
    """

    def __init__(
        self, root: np.ndarray, starts: np.ndarray, sizes: np.ndarray, a: np.ndarray, b: np.ndarray
    ) -> None:
        roots = int(root.max(initial=-1)) + 1
        self.base = np.zeros(roots, np.int64)
        self.check = np.full(roots, _ROOT, np.int64)
        self.turn = np.zeros(len(a), np.int64)
        self.low = self.top = roots
        at, numbered = root.astype(np.int64), 0
        for level in range(int(sizes.max(initial=0))):
            live = np.flatnonzero(sizes > level)
            place = starts[live] + level
            own, x, y = at[live], a[place], b[place]
            order = np.lexsort((y, x, own))
            new = _starts_group(own[order], x[order], y[order])
            child, first = np.cumsum(new) - 1, order[new]
            ids = self._turn_ids(x[first], y[first])
            slots = self._place(own[first], ids + numbered)
            self.turn[place[order]] = ids[child] + numbered
            at[live[order]] = slots[child]
            numbered += int(ids.max()) + 1
        self.base, self.check = self.base[: self.top], self.check[: self.top]

    @staticmethod
    def _turn_ids(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Dense ids in the order in which turns first appear, so that siblings are neighbours."""
        order = np.lexsort((y, x))
        new = _starts_group(x[order], y[order])
        first = np.empty(len(x), np.int64)
        first[order] = order[new][np.cumsum(new) - 1]
        return np.unique(first, return_inverse=True)[1]

    def _reserve(self, end: int) -> None:
        if end > len(self.check):
            more = max(end, 2 * len(self.check)) - len(self.check)
            self.base = np.concatenate([self.base, np.zeros(more, np.int64)])
            self.check = np.concatenate([self.check, np.full(more, _FREE, np.int64)])

    def _place(self, parents: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """Slots for the children of this level, which are grouped by parent."""
        cuts = np.flatnonzero(_starts_group(parents))
        counts = np.diff([*cuts, len(parents)])
        slots = np.empty(len(parents), np.int64)
        for k in sorted(np.flatnonzero(counts > 1).tolist(), key=lambda k: -counts[k]):
            own = slice(cuts[k], cuts[k] + counts[k])
            lowest = turns[own].min()
            away = turns[own] - lowest
            slots[own] = found = self._free_start(away) + away
            self.base[parents[cuts[k]]] = found[0] - turns[cuts[k]]
            self.check[found] = parents[own]
            self.top = max(self.top, int(found.max()) + 1)
        only = cuts[counts == 1]
        self._reserve(self.top + len(only))
        free = np.flatnonzero(self.check[self.low : self.top + len(only)] == _FREE)[: len(only)]
        slots[only] = found = free + self.low
        self.base[parents[only]] = found - turns[only]
        self.check[found] = parents[only]
        if len(found):
            self.top, self.low = max(self.top, int(found[-1]) + 1), int(found[-1]) + 1
        return slots

    def _free_start(self, away: np.ndarray) -> int:
        """A slot from which all of ``away`` are free: among the lowest or last gaps, else the end."""
        self._reserve(self.top + int(away.max()) + 1)
        if len(away) <= _WINDOW:
            while self.low < self.top and self.check[self.low] != _FREE:
                self.low += 1
            last = max(self.low, self.top - _WINDOW)
            near = np.r_[self.low : min(self.low + _WINDOW, last), last : self.top]
            gaps = near[self.check[near] == _FREE]
            fits = (self.check[gaps[:, None] + away] == _FREE).all(axis=1)
            if fits.any():
                return int(gaps[fits.argmax()])
        return self.top


def walk(
    base: np.ndarray, check: np.ndarray, start: np.ndarray, size: np.ndarray, turn: np.ndarray
) -> np.ndarray:
    """The node of every turn, from each sequence's root down."""
    nodes, at = np.empty(len(turn), np.int64), start.astype(np.int64)
    first = np.cumsum(size) - size
    for level in range(int(size.max(initial=0))):
        live = np.flatnonzero(size > level)
        place = first[live] + level
        down = base[at[live]] + turn[place]
        if (check[down] != at[live]).any():
            raise ValueError("a sequence leaves the trie it was packed into")
        nodes[place] = at[live] = down
    return nodes


def _running(values: np.ndarray, first: np.ndarray, size: np.ndarray, add: np.ufunc, take: np.ufunc) -> np.ndarray:
    """Running totals within each sequence."""
    if not len(values):
        return values
    total = add.accumulate(values)
    before = np.where(first > 0, total[np.maximum(first, 1) - 1], 0)
    return take(total, np.repeat(before, size))


def _pack(segments: pa.Table, shard: int) -> pa.RecordBatch:
    """One shard's trie with its conversations, as one row."""
    column = {name: segments.column(name).combine_chunks() for name in segments.column_names}
    size = column["xs"].value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    first = np.cumsum(size) - size
    x, y, chars = (column[k].flatten().to_numpy(zero_copy_only=False) for k in ("xs", "ys", "lengths"))
    a, b, depth, path = (
        column[k].to_numpy(zero_copy_only=False) for k in ("a", "b", "depth", "path_chars")
    )
    order = np.lexsort((b, a))
    root = np.empty(len(a), np.int64)
    root[order] = np.cumsum(_starts_group(a[order], b[order])) - 1
    trie = DoubleArray(root, first, size, x, y)
    nodes = walk(trie.base, trie.check, root, size, trie.turn)

    def label(of_root: np.ndarray, of_turn: np.ndarray) -> np.ndarray:
        found = np.zeros(len(trie.base), np.int64)
        found[root], found[nodes] = of_root, of_turn
        return found

    steps = np.arange(len(x)) - np.repeat(first, size) + 1
    arrays = [
        trie.base,
        trie.check,
        label(depth, np.repeat(depth, size) + steps),
        label(np.zeros_like(path), chars),
        label(path, np.repeat(path, size) + _running(chars, first, size, np.add, np.subtract)),
        *(
            label(own, np.repeat(own, size) ^ _running(turn, first, size, np.bitwise_xor, np.bitwise_xor))
            for own, turn in ((a, x), (b, y))
        ),
        column["conv_id"].to_numpy(zero_copy_only=False),
        root,
        size,
        trie.turn,
    ]
    kinds = [np.int32] * 3 + [np.int64] * 5 + [np.int32] * 3
    columns = [
        pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values.astype(kind)))
        for values, kind in zip(arrays, kinds, strict=True)
    ]
    names = [field.split()[0] for field in _TRIE.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([shard]), *columns], names)


def _pack_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shard, held, turns = TaskContext.get().partitionId() << 32, [], 0
    for batch in batches:
        # a row has few turns, so a slice of this many rows stays small
        for at in range(0, batch.num_rows, 1024):
            held.append(part := batch.slice(at, 1024))
            turns += part.num_rows + len(part.column("xs").flatten())
            if turns > _SHARD_TURNS:
                yield _pack(pa.Table.from_batches(held), shard)
                shard, held, turns = shard + 1, [], 0
    if held:
        yield _pack(pa.Table.from_batches(held), shard)


def _arrays(tries: pa.RecordBatch | pa.Table, row: int) -> dict[str, np.ndarray]:
    """The arrays of one trie, with the ``node`` of every turn and of every whole conversation."""
    own = {
        name: tries.column(name)[row].values.to_numpy(zero_copy_only=False)
        for name in tries.schema.names
        if name != "shard"
    }
    nodes = walk(own["base"], own["check"], own["start"], own["size"], own["turn"])
    path = np.repeat(np.arange(len(own["size"])), own["size"])
    begins = np.flatnonzero(own["depth"][own["start"]] == 0)
    # the node without turns has every conversation's first segment as a member
    own["node"] = np.concatenate([nodes, own["start"][begins]])
    own["path"] = np.concatenate([path, begins])
    return own


def _shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each shard's nodes with the members that they have there."""
    for batch in batches:
        for row in range(batch.num_rows):
            own = _arrays(batch, row)
            members = np.bincount(own["node"], minlength=len(own["base"]))
            smallest = np.full(len(members), np.iinfo(np.int64).max)
            np.minimum.at(smallest, own["node"], own["conv_id"][own["path"]])
            there = np.flatnonzero(members)
            above = own["check"][there]
            columns = [own["a"][there], own["b"][there]]
            columns += [np.where(above >= 0, own[k][above], 0) for k in ("a", "b")]
            columns += [own[k][there] for k in ("depth", "chars", "path_chars")]
            columns += [members[there], smallest[there]]
            names = [field.split()[0] for field in _NODE.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)


def _shard_sums(tries: pa.Table, shares: pa.Table) -> pa.Table:
    """What the conversations of a shard add to the subtree sums of its nodes."""
    own = _arrays(tries, 0)
    order = np.argsort(shares.column("place").to_numpy())
    owned_from, repeated, leaf = (
        shares.column(k).to_numpy()[order][own["path"]] for k in ("owned_from", "repeated", "leaf")
    )
    sums = np.zeros((2, len(own["base"])), np.int64)
    np.add.at(sums[0], own["node"], np.where(own["depth"][own["node"]] < owned_from, repeated, 0))
    np.add.at(sums[1], own["node"], leaf)
    there = np.unique(own["node"])
    columns = [own["a"][there], own["b"][there], sums[0][there], sums[1][there]]
    return pa.table([pa.array(c) for c in columns], ["a", "b", "repeated", "n_leaves"])


def _segments(turns: DataFrame) -> DataFrame:
    """Conversations in segments of ``_SEGMENT`` turns: ``conv_id, segment, xs, ys, lengths`` (two
    hashes and the length of every turn) with the segment's own totals ``x, y, n``.

    The hashes cover a turn's place, so that those of a prefix can be combined by exclusive or.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        role.alias("role"),
        F.left(text, F.lit(32)).alias("head"),
        F.xxhash64(role, text).alias("h"),
        F.xxhash64(F.lit("second"), text, role).alias("g"),
        F.length(text).cast("long").alias("chars"),
    )
    placed = with_row_index(rows, ["conv_id", "turn", "role", "head", "h", "g"], "row")
    first = placed.groupBy("conv_id").agg(F.min("row").alias("first"))
    place = F.col("row") - F.col("first")
    return (
        placed.join(first, "conv_id")
        .select(
            "conv_id",
            F.floor(place / _SEGMENT).alias("segment"),
            place.alias("place"),
            F.xxhash64("h", place).alias("x"),
            F.xxhash64("g", place).alias("y"),
            "chars",
        )
        .groupBy("conv_id", "segment")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "x", "y", "chars"))).alias("turns"),
            F.bit_xor("x").alias("x"),
            F.bit_xor("y").alias("y"),
            F.sum("chars").alias("n"),
        )
        .select(
            "conv_id",
            "segment",
            F.col("turns.x").alias("xs"),
            F.col("turns.y").alias("ys"),
            F.col("turns.chars").alias("lengths"),
            "x",
            "y",
            "n",
        )
    )


def _with_prefixes(segments: DataFrame) -> DataFrame:
    """Add each segment's ``a, b, path_chars``: the totals of all turns before it.

    Totals are carried in two steps, over the segments of a group and over the groups of a
    conversation, so that a very long conversation is not read by one task.
    """
    group = F.floor(F.col("segment") / _SEGMENTS)

    def carried(rows: DataFrame, keys: list[str], order: str, names: tuple[str, ...]) -> DataFrame:
        before = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        totals = (F.bit_xor("x"), F.bit_xor("y"), F.sum("n"))
        columns = {k: F.coalesce(t.over(before), F.lit(0)) for k, t in zip(names, totals, strict=True)}
        return rows.withColumns(columns)

    grouped = segments.withColumn("group", group)
    totals = grouped.groupBy("conv_id", "group").agg(
        F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"), F.sum("n").alias("n")
    )
    far = carried(totals, ["conv_id"], "group", ("far_a", "far_b", "far_n")).drop("x", "y", "n")
    near = carried(grouped, ["conv_id", "group"], "segment", ("near_a", "near_b", "near_n"))
    return near.join(far, ["conv_id", "group"]).select(
        "conv_id",
        (F.col("segment") * _SEGMENT).cast("long").alias("depth"),
        F.col("near_a").bitwiseXOR(F.col("far_a")).alias("a"),
        F.col("near_b").bitwiseXOR(F.col("far_b")).alias("b"),
        (F.col("near_n") + F.col("far_n")).alias("path_chars"),
        "xs",
        "ys",
        "lengths",
        "x",
        "y",
        "n",
    )


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted rows ``a, b, conv_id`` with the ids of a node joined, some thousand in each row."""
    for batch in batches:
        a, b, ids = (batch.column(k).to_numpy() for k in ("a", "b", "conv_id"))
        new = _starts_group(a, b)
        for at in range(0, len(a), _CHUNK_IDS):
            new[at] = True
        cuts = np.flatnonzero(new)
        texts = map(str, ids.tolist())
        joined = [
            ",".join(next(texts) for _ in range(count)) for count in np.diff([*cuts, len(a)]).tolist()
        ]
        columns = [pa.array(a[cuts]), pa.array(b[cuts]), pa.array(ids[cuts]), pa.array(joined, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, ["a", "b", "first", "ids"])


def _hashed_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of each node's joined ids; only one row's text is held at a time."""
    node, digest = None, None

    def done(found: list) -> pa.RecordBatch:
        a, b, texts = zip(*found, strict=True) if found else ((), (), ())
        columns = [pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(texts, pa.string())]
        return pa.RecordBatch.from_arrays(columns, ["a", "b", "ends_sha256"])

    for batch in batches:
        found = []
        for a, b, ids in zip(*(batch.column(k) for k in ("a", "b", "ids")), strict=True):
            own = (a.as_py(), b.as_py())
            if own == node:
                digest.update(b",")
            else:
                if node:
                    found.append((*node, digest.hexdigest()))
                node, digest = own, hashlib.sha256()
            digest.update(ids.as_py().encode())
        yield done(found)
    if node:
        yield done([(*node, digest.hexdigest())])


def _end_hashes(ends: DataFrame) -> DataFrame:
    """For each node where conversations end, the hash of their ids in ascending order. The ids of
    a node are joined where they lie, so that few rows of a frequent one meet in a task."""
    order = ["a", "b", "conv_id"]
    joined = (
        ends.select(order)
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(_joined_ids, "a long, b long, first long, ids string")
    )
    return (
        joined.repartition("a", "b")
        .sortWithinPartitions("a", "b", "first")
        .mapInArrow(_hashed_ids, "a long, b long, ends_sha256 string")
    )


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the prefix trie over ``turns`` (``conv_id, turn, role, text``): ``conv_id, depth,
    parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256``.

    A node is named by its smallest member and its depth; the node without turns has depth zero and
    no parent. ``n_leaves`` counts the childless nodes of its subtree, ``saved_tokens`` the
    characters there that members repeat, and ``ends_sha256`` is over the comma-joined ids of the
    conversations that end at the node.

    Turns are ordered by ``turn``, NULL first, and equal ones by role and text. A NULL role or text
    is empty. Repeated rows are turns of their own. Rows without ``conv_id`` are left out.
    ``conversations`` (``conv_id``) may name conversations without turns, which end at depth zero.
    Without any conversation the result is empty.
    """
    spark = turns.sparkSession
    folder = job_dir(spark, "prefix-trie")
    segments = _with_prefixes(_segments(turns))
    if conversations is not None:
        ids = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")).distinct()
        silent = ids.join(turns.select("conv_id"), "conv_id", "left_anti")
        none = F.array().cast("array<long>")
        zeros = {k: F.lit(0).cast("long") for k in ("depth", "a", "b", "path_chars", "x", "y", "n")}
        silent = silent.withColumns({"xs": none, "ys": none, "lengths": none} | zeros)
        segments = segments.unionByName(silent)
    segments.write.parquet(f"{folder}/segments")
    segments = spark.read.parquet(f"{folder}/segments")

    order = ["a", "b", "xs", "conv_id", "depth"]
    (
        segments.drop("x", "y", "n")
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(_pack_shards, _TRIE)
        .write.parquet(f"{folder}/tries")
    )
    tries = spark.read.parquet(f"{folder}/tries")
    same = [F.first(k).alias(k) for k in ("parent_a", "parent_b", "depth", "chars", "path_chars")]
    (
        tries.mapInArrow(_shard_nodes, _NODE)
        .groupBy("a", "b")
        .agg(*same, F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"))
        .write.parquet(f"{folder}/nodes")
    )
    nodes = spark.read.parquet(f"{folder}/nodes")
    children = (
        nodes.where("depth > 0")
        .groupBy(F.col("parent_a").alias("a"), F.col("parent_b").alias("b"))
        .agg(F.count(F.lit(1)).alias("n_children"))
    )
    nodes = nodes.join(children, ["a", "b"], "left").fillna(0, ["n_children"])

    ends = segments.groupBy("conv_id").agg(
        F.bit_xor("x").alias("a"), F.bit_xor("y").alias("b"), F.sum("n").alias("chars")
    )
    owned = nodes.groupBy("conv_id").agg(
        F.min("depth").alias("owned_from"),
        F.min_by(F.col("path_chars") - F.col("chars"), "depth").alias("repeated"),
        (F.max_by("n_children", "depth") == 0).cast("long").alias("leaf"),
    )
    shares = ends.join(owned, "conv_id", "left").select(
        "conv_id",
        F.coalesce("owned_from", F.lit(2**31 - 1)).alias("owned_from"),
        F.coalesce("repeated", "chars").alias("repeated"),
        F.coalesce("leaf", F.lit(0)).alias("leaf"),
    )
    # read anew, so that the two sides of the cogroup are told apart
    members = spark.read.parquet(f"{folder}/tries").select(
        "shard", F.posexplode("conv_id").alias("place", "conv_id")
    )
    sums = (
        tries.groupBy("shard")
        .cogroup(members.join(shares, "conv_id").groupBy("shard"))
        .applyInArrow(_shard_sums, "a long, b long, repeated long, n_leaves long")
        .groupBy("a", "b")
        .agg(F.sum("repeated").alias("repeated"), F.sum("n_leaves").alias("n_leaves"))
    )
    parents = nodes.select(
        F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id")
    )
    saved = F.col("repeated") - (F.col("n_convs") - 1) * (F.col("path_chars") - F.col("chars"))
    return (
        nodes.join(sums, ["a", "b"])
        .join(_end_hashes(ends), ["a", "b"], "left")
        .join(parents, ["parent_a", "parent_b"])
        .select(
            "conv_id",
            F.col("depth").cast("long").alias("depth"),
            F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"),
            "n_convs",
            "n_children",
            "n_leaves",
            saved.alias("saved_tokens"),
            F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
        )
    )
