"""Similarity join on word shingles, and the groups its links make.

Two texts link when the Jaccard similarity of their sets of word shingles
reaches a threshold. Signatures find the linked pairs without comparing all:

* Sets are put in bands of size such that linked sets lie in one band or in
  neighbours. In a band, linked sets differ in at most k shingles.
* The domain of shingles is cut at random into k // 2 + 1 parts, so that linked
  sets differ in two shingles a part on average, and in at most one within some
  part. Each part is cut in three; where at most one shingle differs, two of the
  three agree. Each choice of two gives one signature: the hash of the set's
  shingles there.
* Every set, short or long, is signed in the same number of parts: a short one
  under several ways of cutting, a long one in some of its parts. Signatures of
  very few shingles, which unrelated texts share, are left out. Linked sets
  share a signature in any one part with a chance of a half or more, so all of
  them fail for fewer than one in a thousand million of the least similar links.

Sets that share a signature are compared in two steps. Sketches, a bit or two
for each shingle, show how much two sets differ at least, which rules out nearly
all pairs that don't link. Only what passes is compared exactly.

Comparisons go in rounds. In a round each set is compared with the leader of one
of its signatures, if that lies in another group. Once a round finds few links, all that still share a signature across groups are compared. So a large
group of copies costs about one comparison per member, and no link between
different groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recspark.llm.arrow_text import WHITE_SPACE, mix, shingle_hashes, slices, word_hashes, word_spans

#: Rounds with leaders, and those with the closest sets, go on while they find a link for this many sets, or more often.
SETS_PER_LINK = {"leaders": 10, "closest": 200}
#: Parts of the domain in which each set is signed, and shingles that a signature has at least.
SIGNED_PARTS, LEAST_SIGNED = 32, 3
#: Below this similarity, short linked sets may share no signature.
LEAST_SIMILARITY = Fraction(7, 10)
#: Signatures of a set that one round looks at.
SIGNATURES_A_ROUND = 8
#: Sets that share a signature are compared in blocks of about so many.
BLOCK_SETS = 1_000
#: Rows of ids that a task takes, so that a few links don't spread over as many tasks and files as all texts do.
ROWS_PER_TASK = 100_000


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _sets(text: tuple[np.ndarray, np.ndarray], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles, their rows, the set size of each row and a hash of each row's whole set (0: empty)."""
    data, offsets = text
    starts, ends, rows = word_spans(data, offsets, WHITE_SPACE)
    hashes, owner = shingle_hashes(word_hashes(data, starts, ends), rows, len(offsets) - 1, width)
    sizes = np.bincount(owner, minlength=len(offsets) - 1)
    keys = np.zeros(len(sizes), np.uint64)
    np.add.at(keys, owner, mix(hashes))
    return hashes, owner, sizes, np.where(sizes > 0, mix(keys + sizes.astype(np.uint64)), np.uint64(0))


def _describe(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for rows, *text in slices(batches, "text"):
        _, _, sizes, keys = _sets(text, width)
        yield pa.record_batch([rows.column("doc_id"), pa.array(sizes.astype(np.int64)), _signed(keys)], ["doc_id", "n_shingles", "set_key"])


def size_bands(largest: int, similarity: Fraction) -> np.ndarray:
    """Upper ends of the bands: a set and any larger one it can link with lie in one band or two neighbours."""
    ends = [0]
    while ends[-1] < largest:
        ends.append(int((ends[-1] + 1) / similarity))
    return np.array(ends[1:] + [int((ends[-1] + 1) / similarity)])


def signatures(hashes: np.ndarray, owner: np.ndarray, sizes: np.ndarray, similarity: Fraction) -> tuple[np.ndarray, np.ndarray]:
    """Every signature of every row's set, and its row."""
    ends = size_bands(int(sizes.max(initial=1)), similarity)
    differ = np.array([int(2 * int(end) * (1 - similarity) / (1 + similarity)) for end in ends])
    found, rows = [], []
    for step in (0, 1):
        band = np.searchsorted(ends, sizes) + step
        # Sets that link only when equal have no signatures: equal sets are one already.
        parts = np.where((sizes > 0) & (differ[band] > 0), differ[band] // 2 + 1, SIGNED_PARTS)
        parts_of, cells = parts[owner], len(sizes) * SIGNED_PARTS * 3
        sums, counts = np.zeros(cells, np.uint64), np.zeros(cells, np.int64)
        left = differ[band][owner] > 0
        for cut in range(SIGNED_PARTS):
            left = left & (cut * parts_of < SIGNED_PARTS)
            if not left.any():
                break
            spread = mix(hashes[left] + np.uint64(2 * cut + 1))
            part = cut * parts_of[left] + ((spread >> np.uint64(2)) % parts_of[left].astype(np.uint64)).astype(np.int64)
            inside = part < SIGNED_PARTS
            spread, part = spread[inside], part[inside]
            third = (mix(spread) % np.uint64(3)).astype(np.int64)
            cell = (owner[left][inside] * SIGNED_PARTS + part) * 3 + third
            np.add.at(sums, cell, spread)
            counts += np.bincount(cell, minlength=cells)
        sums, counts = sums.reshape(-1, 3), counts.reshape(-1, 3)
        place = np.arange(len(sums)) % SIGNED_PARTS
        row = np.arange(len(sums)) // SIGNED_PARTS
        place = mix(place.astype(np.uint64) + (band[row].astype(np.uint64) << np.uint64(32)))
        for left_out in range(3):
            enough = counts.sum(axis=1) - counts[:, left_out] >= LEAST_SIGNED
            total = sums[enough].sum(axis=1, dtype=np.uint64) - sums[enough, left_out]
            found.append(mix(total + place[enough] * np.uint64(2 * left_out + 3)))
            rows.append(row[enough])
    return np.concatenate(found), np.concatenate(rows)


def _sign(batches: Iterator[pa.RecordBatch], width: int, similarity: Fraction) -> Iterator[pa.RecordBatch]:
    for _, *text in slices(batches, "text"):
        hashes, owner, sizes, keys = _sets(text, width)
        _, first = np.unique(keys, return_index=True)  # equal sets have equal signatures
        once = np.isin(np.arange(len(keys)), first)
        chosen = once[owner]
        found, rows = signatures(hashes[chosen], owner[chosen], np.where(once, sizes, 0), similarity)
        yield pa.record_batch([_signed(found), _signed(keys[rows])], ["signature", "set_key"])


def sketches(hashes: np.ndarray, owner: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sketches of all rows' sets, end to end in 64-bit words, and the words of each.

    A shingle flips one bit. Two sets differ in at least as many shingles as
    their sketches do in bits. A sketch has two to four bits a shingle, 128 at least.
    """
    words = np.left_shift(2, np.ceil(np.log2(np.maximum(sizes, 64) / 64)).astype(np.int64))
    first = np.cumsum(words) - words
    bit = (first[owner] * 64 + (mix(hashes) % (words[owner] * 64).astype(np.uint64)).astype(np.int64))
    odd = np.bincount(bit, minlength=int(words.sum()) * 64) % 2 == 1
    return np.packbits(odd, bitorder="little").view(np.int64), words


def _sketch(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for _, *text in slices(batches, "text"):
        hashes, owner, sizes, keys = _sets(text, width)
        bits, words = sketches(hashes, owner, sizes)
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(words)]).astype(np.int32)), pa.array(bits))
        yield pa.record_batch([_signed(keys), pa.array(sizes.astype(np.int64)), lists], ["set_key", "n", "bits"])


def _list_sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for _, *text in slices(batches, "text"):
        hashes, _, sizes, keys = _sets(text, width)
        offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        yield pa.record_batch([_signed(keys), pa.ListArray.from_arrays(pa.array(offsets), _signed(hashes))], ["set_key", "shingles"])


def _settle(frame: DataFrame) -> DataFrame:
    """The frame checkpointed, to be read by as many tasks as its rows need."""
    frame = frame.checkpoint()
    return frame.coalesce(1 + frame.count() // ROWS_PER_TASK)


def label_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """(node, label): the smallest node that each node reaches by links.

    Each pass hangs every node's neighbours on the smallest of them, so paths
    shorten by half or better; passes go on until nothing changes. ``links``
    has columns a and b. Passes are checkpointed.
    """
    links = _settle(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        tasks = links.rdd.getNumPartitions()
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).coalesce(tasks)
        # Larger neighbours of each node hang on its smallest neighbour, or on itself if it is smaller.
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")).coalesce(tasks)
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).coalesce(tasks)
        # Then smaller neighbours, and the node itself, hang on the smallest of them.
        down = large.where("a != b").distinct().coalesce(tasks)
        floor = down.groupBy("a").agg(F.min("b").alias("least")).coalesce(tasks)
        joined = down.join(floor, "a").coalesce(tasks)
        hung = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(floor.select("a", F.col("least").alias("b")))
        links = _settle(hung.where("a != b").distinct())
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return nodes.join(links, nodes.node == links.a, "left").select("node", F.coalesce("b", "node").alias("label"))


def _bits_apart(a: Column, b: Column) -> Column:
    """Bits in which two sketches differ; the longer is folded if it has twice the length."""
    xor = lambda x, y: x.bitwiseXOR(y)
    half = lambda x: (F.size(x) / 2).cast("int")
    fold = lambda x: F.zip_with(F.slice(x, 1, half(x)), F.slice(x, half(x) + 1, half(x)), xor)
    a, b = F.when(F.size(a) > F.size(b), fold(a)).otherwise(a), F.when(F.size(b) > F.size(a), fold(b)).otherwise(b)
    return F.aggregate(F.zip_with(a, b, xor), F.lit(0), lambda total, word: total + F.bit_count(word))


def _some_signatures(placed: DataFrame, turn: int) -> DataFrame:
    """A few signatures of each set. Near copies share most of theirs, so those of least hash are mostly the same."""
    own = F.array_sort(F.collect_list(F.struct(F.xxhash64("signature", F.lit(turn)).alias("hash"), "signature")))
    chosen = placed.groupBy("set_key", "label").agg(F.slice(own, 1, SIGNATURES_A_ROUND)["signature"].alias("own"))
    return chosen.select(F.explode("own").alias("signature"), "set_key", "label")


def _closest_leaders(placed: DataFrame, sketched: DataFrame, similarity: Fraction, turn: int) -> DataFrame:
    """Pairs (a, b): each set with the closest leader of some of its signatures, if they may link."""
    leader = F.min_by(F.struct("set_key", "label"), F.xxhash64("set_key", F.lit(turn))).alias("leader")
    leaders = placed.groupBy("signature").agg(leader).select("signature", "leader.*").toDF("signature", "b", "b_label")
    pairs = _some_signatures(placed, turn).join(leaders, "signature").where("label != b_label").select(F.col("set_key").alias("a"), "b").distinct()
    for k in "ab":
        pairs = pairs.join(sketched.toDF(k, f"{k}_n", f"{k}_bits"), k)
    pairs = pairs.where(F.least("a_n", "b_n") * similarity.denominator >= F.greatest("a_n", "b_n") * similarity.numerator)
    pairs = pairs.withColumn("apart", _bits_apart(F.col("a_bits"), F.col("b_bits")))
    most = (F.col("a_n") + F.col("b_n")) * (similarity.denominator - similarity.numerator)
    pairs = pairs.where(F.col("apart") * (similarity.denominator + similarity.numerator) <= most)
    return pairs.groupBy("a").agg(F.min_by("b", F.struct("apart", "b")).alias("b"))


def _near_in_blocks(batches: Iterator[pa.RecordBatch], similarity: Fraction, closest: bool) -> Iterator[pa.RecordBatch]:
    """Pairs of sets, one of each block, that lie in different groups and whose sketches allow a link.

    With ``closest``, each set comes with the closest one only.
    """
    less, more = similarity.denominator - similarity.numerator, similarity.denominator + similarity.numerator
    for batch in batches:
        a_keys, b_keys = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for row in range(len(batch)):
            sets = batch.column("sets")[row].values
            key, label, n, block = (np.asarray(sets.field(name)) for name in ("set_key", "label", "n", "block"))
            lists = sets.field("bits")
            lengths, words = np.diff(np.asarray(lists.offsets)), np.asarray(lists.flatten()).view(np.uint64)
            bits = np.zeros((len(key), lengths.min()), np.uint64)  # of a signed number, those of its absolute value would count
            for length in np.unique(lengths):
                own = words[np.repeat(lengths == length, lengths)].reshape(-1, length // bits.shape[1], bits.shape[1])
                bits[lengths == length] = np.bitwise_xor.reduce(own, axis=1)
            low, high = batch.column("low")[row].as_py(), batch.column("high")[row].as_py()
            right = np.flatnonzero(block == high)
            for k in np.flatnonzero(block == low).tolist():
                other = right[(label[right] != label[k]) & ((right > k) | (low != high) | closest)]
                apart = np.bitwise_count(bits[other] ^ bits[k]).sum(axis=1, dtype=np.int64)
                sizes = n[other] + n[k]
                near = (apart * more <= sizes * less) & (np.abs(n[other] - n[k]) * more <= sizes * less)
                other, apart = other[near], apart[near]
                if closest and len(other):
                    other = other[[apart.argmin()]]
                a_keys.append(np.full(len(other), key[k]))
                b_keys.append(key[other])
        yield pa.record_batch([pa.array(np.concatenate(a_keys)), pa.array(np.concatenate(b_keys))], ["a", "b"])


def _near(placed: DataFrame, sketched: DataFrame, similarity: Fraction, closest: bool = False) -> DataFrame:
    """Pairs (a, b) of sets that share a signature, lie in different groups and may link.

    The sets of a signature are cut into blocks; each two blocks, and each with
    itself, are compared in one place. With ``closest``, blocks are only compared
    with themselves, and each set comes with the closest one there.
    """
    sizes = placed.groupBy("signature").agg(F.ceil(F.count(F.lit(1)) / BLOCK_SETS).alias("blocks"))
    cut = placed.join(sizes, "signature").withColumn("block", F.pmod(F.xxhash64("set_key"), "blocks")).join(sketched, "set_key")
    others = F.array("block") if closest else F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    sent = cut.withColumn("other", F.explode(others))
    sent = sent.groupBy("signature", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    sent = sent.agg(F.collect_list(F.struct("set_key", "label", "n", "block", "bits")).alias("sets"))
    near = sent.select("low", "high", "sets").mapInArrow(partial(_near_in_blocks, similarity=similarity, closest=closest), "a long, b long")
    return near.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _linked(pairs: DataFrame, sets: DataFrame, similarity: Fraction) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough."""
    left, right = (sets.select(F.col("set_key").alias(k), F.col("shingles").alias(f"{k}_set")) for k in "ab")
    both = F.size(F.array_intersect("a_set", "b_set"))
    union = F.size("a_set") + F.size("b_set") - both
    return pairs.join(left, "a").join(right, "b").where(both * similarity.denominator >= union * similarity.numerator).select("a", "b")


def similar_groups(documents: DataFrame, width: int = 5, similarity: Fraction = Fraction(4, 5), most_broadcast: int = 1_000_000) -> DataFrame:
    """Per document: doc_id, n_shingles and component_id, the smallest doc_id it reaches by links.

    Words are runs of non-space characters with A-Z lower-cased; a text with
    fewer words than ``width`` has its whole sequence as one shingle. A null
    or wordless text has no shingles and stays alone. Only ``doc_id`` (integer,
    unique) and ``text`` are read; other columns are ignored. Rows without a
    doc_id are left out. An empty table gives an empty result. The ids of
    texts to compare are broadcast up to ``most_broadcast``, else joined by shuffle.
    ``similarity`` is at least 0.7, since signatures are sure to find links from there on only.
    """
    if not LEAST_SIMILARITY <= similarity <= 1:
        raise ValueError(f"similarity must lie between {LEAST_SIMILARITY} and 1, got {similarity}")
    texts = documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    described = texts.mapInArrow(partial(_describe, width=width), "doc_id long, n_shingles long, set_key long").checkpoint()
    firsts = described.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("doc_id"))

    # A text has many signatures, so no signature holds more than a small share of the rows, and one
    # exchange on it serves both the search for repeated signatures and the list of their members.
    signed = (
        texts.select("text")
        .mapInArrow(partial(_sign, width=width, similarity=similarity), "signature long, set_key long")
        .repartition("signature")
    )
    # Near copies share dozens of signatures. Signatures with the same extremes, by value and by hash, have the
    # same members, or nearly; they are taken as one. Joining two that differ only adds comparisons.
    extremes = [f(column) for column in ("set_key", F.xxhash64("set_key")) for f in (F.min, F.max)]
    repeated = signed.groupBy("signature").agg(F.min("set_key").alias("low"), F.max("set_key").alias("high"), F.xxhash64(*extremes).alias("bucket"))
    members = _settle(signed.join(repeated.where("low < high"), "signature").select(F.col("bucket").alias("signature"), "set_key").distinct())
    nodes = _settle(members.select(F.col("set_key").alias("node")).distinct())

    def texts_of(keys: DataFrame) -> DataFrame:
        """One text for each set."""
        wanted = _settle(firsts.join(keys, "set_key", "left_semi").select("doc_id"))
        return texts.join(F.broadcast(wanted) if wanted.count() <= most_broadcast else wanted, "doc_id").select("text")

    sketched = texts_of(nodes.toDF("set_key")).mapInArrow(partial(_sketch, width=width), "set_key long, n long, bits array<long>").checkpoint()

    links, labels, turn, step = None, nodes.select("node", F.col("node").alias("label")), 0, "leaders"
    while step != "done":
        placed = members.join(labels, members.set_key == labels.node).select("signature", "set_key", "label")
        mixed = placed.groupBy("signature").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
        placed = _settle(placed.join(mixed.select("signature"), "signature"))
        n_sets = placed.select("set_key").distinct().count()
        if not n_sets:
            break
        members = placed.select("signature", "set_key")  # what is settled stays so
        if turn > 0 and found.count() * SETS_PER_LINK[step] < n_sets:
            step = "closest" if step == "leaders" else "all"
        if step == "leaders":
            near = _closest_leaders(placed, sketched, similarity, turn)
        elif step == "closest":
            near = _near(_some_signatures(placed, turn), sketched, similarity, closest=True)
        else:
            near, step = _near(placed, sketched, similarity), "done"
        near = _settle(near)
        keys = near.select(F.explode(F.array("a", "b")).alias("set_key")).distinct()
        sets = texts_of(keys).mapInArrow(partial(_list_sets, width=width), "set_key long, shingles array<long>")
        found = _settle(_linked(near, sets, similarity))
        links = found if links is None else links.unionByName(found)
        labels = _settle(label_components(nodes, links))
        turn += 1

    grouped = firsts.join(labels, firsts.set_key == labels.node).select("set_key", "label", "doc_id")
    smallest = grouped.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    reached = grouped.join(smallest, "label").select("set_key", "component_id")
    components = firsts.join(reached, "set_key", "left").select("set_key", F.coalesce("component_id", "doc_id").alias("component_id"))
    held = described.withColumn("set_key", F.when(F.col("n_shingles") > 0, F.col("set_key")))
    return held.join(components, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
