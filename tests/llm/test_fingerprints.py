"""Fingerprint groups against plain versions that compare all pairs."""

import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from recspark.llm import fingerprints
from recspark.llm.fingerprints import near_fingerprints, smallest_reached
from recspark.llm.near_duplicates import label_components


def reached(ids, prints, most=4):
    """The smallest id that each id reaches, over all pairs."""
    label = {k: k for k in ids}
    for a in ids:
        for b in ids:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= most and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {k: low if x == high else x for k, x in label.items()}
    return label


@pytest.mark.parametrize("sizes", [{}, {"shard_points": 60, "block_rows": 150}])
def test_trees_lose_no_link(spark, monkeypatch, sizes):
    """Chains, a dense group and strangers, in one shard or many, in one block or several."""
    monkeypatch.setattr(fingerprints, "LEAF_POINTS", 8)
    made = np.random.default_rng(5)
    points = list(map(int, made.integers(0, 1 << 64, 400, np.uint64)))
    for start in points[:40]:
        for _ in range(6):
            start ^= sum(1 << int(bit) for bit in made.choice(64, 4, replace=False))
            points.append(start)
    points += [points[50] ^ (1 << a) ^ (1 << b) for a in range(20) for b in range(a)] + [0, (1 << 64) - 1]
    points = sorted(set(points))
    frame = spark.createDataFrame([(int(np.uint64(p).view(np.int64)),) for p in points], "fingerprint long")
    links = near_fingerprints(frame, **sizes)
    assert links.count() <= 6 * 4 * len(points)
    labels = label_components(frame.select(F.col("fingerprint").alias("node")), links).collect()
    groups = {}
    for row in labels:
        groups.setdefault(row.label, set()).add(row.node % (1 << 64))
    want, apart = {}, np.bitwise_count(np.array(points, np.uint64)[:, None] ^ np.array(points, np.uint64))
    for k, label in enumerate(smallest_reached(len(points), np.stack(np.nonzero(apart <= 4)))):
        want.setdefault(label, set()).add(points[k])
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, want.values()))


def test_smallest_reached():
    links = np.array([[5, 4, 9, 7], [4, 3, 8, 7]])
    assert smallest_reached(10, links).tolist() == [0, 1, 2, 3, 3, 3, 6, 7, 8, 8]
