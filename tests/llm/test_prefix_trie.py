import hashlib
import random

import numpy as np
import pytest

from kgspark.llm import prefix_trie
from kgspark.llm.prefix_trie import DoubleArray, prefix_nodes, walk

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def of(*ids):
    return hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()


def nodes(df):
    return {(r.conv_id, r.depth): tuple(r)[2:] for r in df.collect()}


# the conversations in these tests are made up
def test_nodes_of_a_small_table(spark):
    rows = [(4, 0, "u", "hi"), (4, 1, "a", "you"), (2, 0, "u", "hi"), (2, 1, "a", "me"), (9, 5, "u", "hi"),
            (3, None, None, None), (3, 1, "u", "é"), (None, 1, "u", "lost")]
    turns = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    silent = spark.createDataFrame([(7,), (7,), (4,), (None,)], "conv_id long")
    assert nodes(prefix_nodes(turns, silent)) == {
        (2, 0): (None, 5, 2, 3, 4, of(7)),
        (2, 1): (2, 3, 2, 2, 4, of(9)),
        (2, 2): (2, 1, 0, 1, 0, of(2)),
        (4, 2): (2, 1, 0, 1, 0, of(4)),
        (3, 1): (2, 1, 1, 1, 0, hashlib.sha256(b"").hexdigest()),
        (3, 2): (3, 1, 0, 1, 0, of(3)),
    }
    assert prefix_nodes(turns.where("false")).isEmpty()


@pytest.mark.parametrize("shard_turns", [7, 100_000])
def test_long_copies_across_segments_and_shards(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(prefix_trie, "_SHARD_TURNS", shard_turns)
    long = [("u", f"t{k}") for k in range(150)]
    texts = {1: long[:70], 2: long, 3: long, 5: [*long[:130], ("u", "other")], 6: [("a", "t0")]}
    rows = [(c, k, role, text, "x") for c, own in texts.items() for k, (role, text) in enumerate(own)]
    random.Random(5).shuffle(rows)
    found = nodes(prefix_nodes(spark.createDataFrame(rows, SCHEMA).repartition(3)))
    chars = [len(t) for _, t in long]
    repeated = 3 * sum(chars[:70]) + 2 * sum(chars[70:130]) + sum(chars[130:])
    assert found[1, 0] == (None, 5, 2, 3, repeated, hashlib.sha256(b"").hexdigest())
    assert found[1, 70] == (1, 4, 1, 2, 3 * chars[69] + 2 * sum(chars[70:130]) + sum(chars[130:]), of(1))
    assert found[2, 71][:4] == (1, 3, 1, 2)
    assert found[2, 150] == (2, 2, 0, 1, chars[149], of(2, 3))
    assert found[5, 131] == (2, 1, 0, 1, 0, of(5))
    assert len(found) == 1 + 150 + 1 + 1


def test_double_array_keeps_every_sequence_apart():
    rng = np.random.default_rng(2)
    size = rng.integers(0, 9, 3000)
    first = np.cumsum(size) - size
    turn = rng.integers(0, rng.integers(2, 400, size.sum()), size.sum())
    root = rng.integers(0, 4, len(size))
    root[:4] = range(4)
    trie = DoubleArray(root, first, size, turn, -turn)
    slots = walk(trie.base, trie.check, root, size, trie.turn)
    node_of = {}
    for path, (start, length) in enumerate(zip(first, size, strict=True)):
        for depth in range(length):
            prefix = (root[path], *turn[start : start + depth + 1])
            assert node_of.setdefault(prefix, slots[start + depth]) == slots[start + depth]
    assert len(set(node_of.values())) == len(node_of)
    assert len(trie.check) < 5 * len(node_of)
