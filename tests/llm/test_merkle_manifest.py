"""Merkle proofs against a plain-Python tree."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from hedonic.llm import merkle_manifest


def _hash(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _levels(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_hash(*levels[-1][i : i + 3]) for i in range(0, len(levels[-1]), 3)])
    return levels


def _way(levels, i):
    way = []
    for level in levels[:-1]:
        start = i - i % 3
        way.append((level[start:i], level[i + 1 : start + 3]))
        i //= 3
    return way


def _plain(rows):
    sources = sorted({r[0] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = [sorted((r for r in rows if r[0] == s), key=lambda r: (r[1] is not None, r[1] or 0, r[2])) for s in sources]
    levels = [_levels([r[2] for r in tree]) for tree in trees]
    over = _levels([own[-1][0] for own in levels])
    root, found = over[-1][0], []
    for number, tree in enumerate(trees):
        for i, (_, key, leaf, received) in enumerate(tree):
            way = _way(levels[number], i) + _way(over, number)
            folded = received
            for left, right in way:
                folded = _hash(*left, folded, *right)
            proof = _hash(*(d for left, right in way for d in left + right))
            found.append((key, leaf, levels[number][-1][0], root, proof, folded, folded == root))
    return found


@pytest.mark.parametrize("levels", [1, 2, 8])
def test_proofs_equal_a_plain_tree(spark, monkeypatch, levels):
    """Few levels in a partition make ways through several partitions; one source has most rows."""
    monkeypatch.setattr(merkle_manifest, "SUBTREE_LEVELS", levels)
    monkeypatch.setattr(merkle_manifest, "SUBTREE", 3**levels)
    rng = random.Random(levels)
    sizes = {"big": 250, "é": 28, "z": 27, "Z": 9, "": 4, None: 3, "one": 1, "two": 2}
    rows = []
    for source, size in sizes.items():
        for i in range(size):
            leaf = _hash(str(source), str(i))
            rows.append((source, i if i else None, leaf, _hash("changed") if rng.random() < 0.2 else leaf))
    rows += [rows[5]] * 3
    rng.shuffle(rows)
    frame = spark.createDataFrame([(*r, "x") for r in rows], "source string, key long, leaf string, received string, tree string")
    got = [tuple(r) for r in merkle_manifest.prove_rows(frame.repartition(6)).collect()]
    assert sorted(got, key=repr) == sorted(_plain(rows), key=repr)


def test_one_row_and_none(spark):
    schema = "source string, key long, leaf string, received string"
    assert merkle_manifest.prove_rows(spark.createDataFrame([], schema)).count() == 0
    row = merkle_manifest.prove_rows(spark.createDataFrame([(None, 1, "a", "a")], schema)).first()
    assert tuple(row) == (1, "a", "a", "a", _hash(""), "a", True)


def test_leaf_digests(spark):
    rows = spark.createDataFrame([(12, None, "é\n"), (None, "", None)], "a long, b string, c string")
    got = [r[0] for r in rows.select(merkle_manifest.leaf_digest(*(rows[c] for c in "abc"))).collect()]
    assert got == [_hash("2:12", "-", "3:é\n"), _hash("-", "0:", "-")]
