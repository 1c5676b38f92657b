"""Near duplicates by fingerprint: texts whose 64-bit fingerprints differ in a few bits, found in vantage-point trees.

Equal fingerprints are one point. Two points that differ in at most 4 bits
differ in at most one bit within some quarter of the fingerprint, so there is a
tree for each quarter, whose distance is the number of differing bits there:

* A node of a tree has a vantage point and a radius. Points within the radius
  go to one side, the others to the other side.
* A search visits a side unless the triangle inequality rules it out: a point
  further from the vantage point than the radius plus one has no neighbour inside.
* The upper levels are fitted on a sample and cut the points into shards. Each
  point lies in one shard of a quarter and is sent to the others that a search
  for it must visit. Every shard then grows the rest of the tree over its own
  points, and its leaves compare whole fingerprints.

A shard returns no pairs but what connects its points, one link for each at
most, so a large group of near copies yields no more than its size. The work
for n distinct points still grows faster than n, with about a tenth of a
thousandth of all pairs compared at least.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recspark.llm.near_duplicates import label_components

#: Seed of the hash of shingles.
SEED = 42
#: Parts of a fingerprint that have a tree each.
PARTS = 4
#: Points that a leaf compares with all that reach it, and searches taken at once there.
LEAF_POINTS, SEARCHES_AT_ONCE = 64, 8_192
#: Shingles whose bits are counted at once.
SHINGLES_AT_ONCE = 100_000


def fingerprint(text: bytes, width: int) -> int:
    """The majority, bit by bit, over the hashes of a text's runs of ``width`` words; repeats count."""
    words = text.lower().split()  # of bytes: A-Z only, and white space of ASCII only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])
    width = min(width, len(words))
    n, ones = len(words) - width + 1, np.zeros(64, np.int64)
    spans = zip(starts[:n].tolist(), (ends[width - 1 :] - 1).tolist())
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[start:end], SEED) for start, end in spans), np.uint64, n)
    for first in range(0, n, SHINGLES_AT_ONCE):
        part = hashes[first : first + SHINGLES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def _fingerprints(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").cast(pa.large_binary())
        found = np.fromiter((fingerprint(text.as_py() or b"", width) for text in texts), np.uint64, len(batch))
        yield pa.record_batch([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])


class Node(NamedTuple):
    """A vantage point and its radius, with what lies within and beyond: nodes, or numbers of shards."""

    point: np.uint64
    radius: int
    inside: Node | int
    outside: Node | int


def _mask(part: int) -> np.uint64:
    width = 64 // PARTS
    return np.uint64(((1 << width) - 1) << (part * width))


def _apart(points: np.ndarray, point: np.uint64, mask: np.uint64) -> np.ndarray:
    return np.bitwise_count((points ^ point) & mask).astype(np.int64)


def _radius(apart: np.ndarray) -> int | None:
    """The radius that halves the points best, or None if all are equally far away."""
    radius = min(int(np.median(apart)), int(apart.max()) - 1)
    return radius if radius >= apart.min() else None


def plant(sample: np.ndarray, part: int, depth: int) -> Node | int:
    """The upper levels of a part's tree, down to ``depth``; shards are numbered from 0."""
    numbers = iter(range(2**depth))

    def grow(points: np.ndarray, depth: int) -> Node | int:
        apart = _apart(points, points[0], _mask(part)) if depth and len(points) > 1 else None
        radius = None if apart is None else _radius(apart)
        if radius is None:
            return next(numbers)
        return Node(points[0], radius, grow(points[apart <= radius], depth - 1), grow(points[apart > radius], depth - 1))

    return grow(sample, depth)


def visits(tree: Node | int, points: np.ndarray, part: int, reach: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each shard with the numbers of the points that come within ``reach`` of it; with reach 0, those that lie in it."""
    stack = [(tree, np.arange(len(points)))]
    while stack:
        node, own = stack.pop()
        if not isinstance(node, Node):
            yield node, own
        elif len(own):
            apart = _apart(points[own], node.point, _mask(part))
            stack += [(node.inside, own[apart <= node.radius + reach]), (node.outside, own[apart > node.radius - reach])]


def _deal(batches: Iterator[pa.RecordBatch], trees: list[Node | int], reach: int) -> Iterator[pa.RecordBatch]:
    """Each point with the shard it lies in, and those of lower number that a search for it visits.

    Of two near points in different shards, the one in the higher shard visits the other.
    """
    for batch in batches:
        points = np.asarray(batch.column("fingerprint")).view(np.uint64)
        for part, tree in enumerate(trees):
            home = np.zeros(len(points), np.int64)
            for shard, own in visits(tree, points, part, 0):
                home[own] = shard
            for shard, own in visits(tree, points, part, reach):
                own = own[home[own] >= shard]
                columns = [np.full(len(own), part), np.full(len(own), shard), home[own] == shard, points[own].view(np.int64)]
                yield pa.record_batch(list(map(pa.array, columns)), ["part", "shard", "home", "fingerprint"])


def _leaf_links(points: np.ndarray, members: np.ndarray, searches: np.ndarray, most: int) -> Iterator[np.ndarray]:
    """Links (two rows of numbers) that connect what lies within ``most`` bits, without every pair of a group."""
    for first in range(0, len(searches), SEARCHES_AT_ONCE):
        own = searches[first : first + SEARCHES_AT_ONCE]
        near = np.bitwise_count(points[own][:, None] ^ points[members]) <= most
        row, column = np.nonzero(near)
        if len(row):
            # All that one search finds is connected through its first find.
            first_find = near.argmax(axis=1)
            joined = np.unique(first_find[row] * len(members) + column)
            found = np.flatnonzero(near.any(axis=1))
            yield np.stack([own[found], members[first_find[found]]])
            yield np.stack([members[joined // len(members)], members[joined % len(members)]])


def near_links(points: np.ndarray, members: np.ndarray, searches: np.ndarray, part: int, reach: int, most: int) -> np.ndarray:
    """Links between ``searches`` and ``members`` (numbers of points), by a tree over the members."""
    stack, found = [(members, searches)], [np.zeros((2, 0), np.int64)]
    while stack:
        members, searches = stack.pop()
        if not len(members) or not len(searches):
            continue
        apart = _apart(points[members], points[members[0]], _mask(part)) if len(members) > LEAF_POINTS else None
        radius = None if apart is None else _radius(apart)
        if radius is None:
            found += _leaf_links(points, members, searches, most)
        else:
            sought = _apart(points[searches], points[members[0]], _mask(part))
            stack.append((members[apart <= radius], searches[sought <= radius + reach]))
            stack.append((members[apart > radius], searches[sought > radius - reach]))
    return np.concatenate(found, axis=1)


def smallest_reached(n: int, links: np.ndarray) -> np.ndarray:
    """For each of n numbers, the smallest that it reaches by links."""
    label = np.arange(n)
    while True:
        a, b = label[links]
        if (a == b).all():
            return label
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (label[label] != label).any():
            label = label[label]


def _connect(key: tuple, shard: pa.Table, reach: int, most: int) -> pa.Table:
    """What connects the points of two blocks of a shard, or of one."""
    part, _, low, high = (value.as_py() for value in key)
    points = np.asarray(shard.column("fingerprint")).view(np.uint64)
    home, block = np.asarray(shard.column("home")), np.asarray(shard.column("block"))
    sides = {(low, high), (high, low)}
    links = [near_links(points, np.flatnonzero(home & (block == a)), np.flatnonzero(block == b), part, reach, most) for a, b in sides]
    label = smallest_reached(len(points), np.concatenate(links, axis=1))
    linked = np.flatnonzero(label != np.arange(len(points)))
    return pa.table({"a": points[linked].view(np.int64), "b": points[label[linked]].view(np.int64)})


def near_fingerprints(distinct: DataFrame, most: int = 4, shard_points: int = 10_000, most_shards: int = 4_096, block_rows: int = 100_000) -> DataFrame:
    """Links (a, b) that connect all fingerprints of a table within ``most`` bits of each other.

    ``distinct`` has one column, ``fingerprint``, without repeats. The trees are
    fitted on a sample of 16 points a shard. Shards of more than ``block_rows``
    rows are worked on in blocks, each two in one task.
    """
    n, reach = distinct.count(), most // PARTS
    depth = min(-(-n // shard_points), most_shards).bit_length() if n > shard_points else 0
    sample = distinct.orderBy(F.xxhash64("fingerprint"), "fingerprint").limit(16 * 2**depth).collect()
    points = np.array([row.fingerprint for row in sample], np.int64).view(np.uint64)
    trees = [plant(points, part, depth) if len(points) else 0 for part in range(PARTS)]
    dealt = distinct.mapInArrow(partial(_deal, trees=trees, reach=reach), "part long, shard long, home boolean, fingerprint long")
    dealt = dealt.checkpoint()
    # One row for each shard: at most PARTS * most_shards * 2.
    sizes = dealt.groupBy("part", "shard").agg(F.ceil(F.count(F.lit(1)) / block_rows).alias("blocks"))
    cut = dealt.join(F.broadcast(sizes), ["part", "shard"]).withColumn("block", F.pmod(F.xxhash64("fingerprint"), "blocks"))
    sent = cut.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    sent = sent.select("part", "shard", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "home", "block", "fingerprint")
    return sent.groupBy("part", "shard", "low", "high").applyInArrow(lambda key, shard: _connect(key, shard, reach, most), "a long, b long")


def fingerprint_groups(documents: DataFrame, width: int = 4, most: int = 4) -> DataFrame:
    """Per document: doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id it reaches by links.

    Words are runs of non-space characters with A-Z lower-cased. A text with
    fewer than ``width`` words has them all as one shingle; a null or wordless
    one has fingerprint zero, which links like any other. Two documents link
    where their fingerprints differ in ``most`` bits or fewer. Only ``doc_id``
    (integer) and ``text`` are read; rows without a doc_id are left out, and
    repeated rows come back as often as they are there. An empty table gives an
    empty result.
    """
    texts = documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    described = texts.mapInArrow(partial(_fingerprints, width=width), "doc_id long, fingerprint long").checkpoint()
    firsts = described.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    links = near_fingerprints(firsts.select("fingerprint"), most)
    labels = label_components(firsts.select(F.col("fingerprint").alias("node")), links)
    labelled = firsts.join(labels, firsts.fingerprint == labels.node).select("fingerprint", "label", "first_id")
    smallest = labelled.groupBy("label").agg(F.min("first_id").alias("component_id"))
    components = labelled.join(smallest, "label").select("fingerprint", "component_id")
    return described.join(components, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
