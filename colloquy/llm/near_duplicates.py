"""Near-duplicate documents by SimHash, found with vantage-point trees.

A vantage point splits fingerprints into those nearer than the median distance and those
farther away; by the triangle inequality, a search of radius r enters a side only if its
own distance to the vantage point reaches within r of the border.  Distances between
64-bit fingerprints lie too close together for a radius of 3 to rule much out, so each
half of the fingerprint gets its own tree: of two fingerprints within 3 bits, one half
differs in at most 1 bit, and with radius 1 few searches cross a border.

The upper levels of a tree are fitted to a bounded sample and deal all distinct
fingerprints into shards.  Each is stored in one shard and also queried in the shards
whose border it is close to, so no pair is lost.  Within a shard the tree goes on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colloquy.functions.chains import connected_components
from colloquy.llm.columns import portions
from colloquy.session import checkpoint_dir

#: Distinct fingerprints in a shard, and in the last leaf of a tree, about.
SHARD, LEAF = 1 << 14, 256
#: Levels by which a tree deals fingerprints into shards, at most, and the sample for each shard.
LEVELS, SAMPLE = 12, 32
#: Shingles hashed at a time within one text.
BLOCK = 1 << 16

Tree = list[tuple[np.uint32, int]]


def simhash(text: str | None, words: int = 3, seed: int = 42) -> int:
    """The 64-bit SimHash of a text over its word shingles, repeats included.

    A-Z are lower-cased, words end at ASCII white space, and a text of fewer words is one
    shingle.  A text without words has fingerprint 0.
    """
    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return 0
    shingles = max(1, len(found) - words + 1)
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for low in range(0, shingles, BLOCK):
        columns = [found[low + i : min(low + BLOCK, shingles) + i] for i in range(min(words, len(found)))]
        hashes = np.fromiter((digest(s, seed) for s in map(b" ".join, zip(*columns))), "<u8", len(columns[0]))
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > shingles, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """(doc_id, fingerprint) of every row, the fingerprint as a signed 64-bit integer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in portions(batches, "text"):
            marks = np.array([simhash(t.as_py(), words) for t in part["text"]], np.uint64)
            yield pa.record_batch([part["doc_id"], pa.array(marks.view(np.int64))], names=["doc_id", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, fingerprint long")


def plant(halves: np.ndarray, levels: int) -> Tree:
    """A complete tree of (vantage point, border distance), level by level, fitted to a sample."""
    tree, groups = [], [halves]
    for _ in range(levels):
        below = []
        for group in groups:
            point = group[0] if len(group) else np.uint32(0)
            distance = np.bitwise_count(group ^ point)
            border = int(np.median(distance)) if len(group) else 16
            tree.append((point, border))
            below += [group[distance <= border], group[distance > border]]
        groups = below
    return tree


def search(tree: Tree, halves: np.ndarray, home: np.ndarray, radius: int = 1) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The leaves that each search enters: (leaf, positions, whether the leaf is their home).

    `home` says which fingerprints are stored here; the others only search.
    """
    todo = [(0, np.arange(len(halves)), home)]
    while todo:
        node, at, own = todo.pop()
        if node >= len(tree):
            yield node - len(tree), at, own
        elif len(at):
            point, border = tree[node]
            distance = np.bitwise_count(halves[at] ^ point).astype(np.int64)
            for child, inside, near in (
                (2 * node + 1, distance <= border, distance - radius <= border),
                (2 * node + 2, distance > border, distance + radius > border),
            ):
                todo.append((child, at[near], own[near] & inside[near]))


def _forest(marks: np.ndarray, home: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints of a leaf that are connected within `bits`: each
    linked one and the smallest position it reaches.  Pairs are compared block by block."""
    label = np.arange(len(marks))
    stored, changed = np.flatnonzero(home), True
    while changed:
        before = label.copy()
        for low in range(0, len(stored), LEAF):
            block = stored[low : low + LEAF]
            one, other = np.nonzero(np.bitwise_count(marks[block][:, None] ^ marks[None, :]) <= bits)
            least = np.minimum(label[block[one]], label[other])
            np.minimum.at(label, block[one], least)
            np.minimum.at(label, other, least)
        label = label[label]
        changed = bool((label != before).any())
    linked = np.flatnonzero(label != np.arange(len(marks)))
    return linked, label[linked]


def _halves(marks: np.ndarray, tree: int) -> np.ndarray:
    return (marks >> np.uint64(32 * tree)).astype(np.uint32)


def links(marks: DataFrame, bits: int = 3) -> DataFrame:
    """(src, dst) links between distinct fingerprints, enough to connect all that lie within
    `bits` (3 at most) of each other.  `marks` has one column, `fingerprint`."""
    if not 0 <= bits <= 3:
        raise ValueError("bits must be 0 to 3")
    spark = marks.sparkSession
    levels = min(LEVELS, max(0, int(marks.count() / SHARD).bit_length()))
    sample = marks.orderBy(F.xxhash64("fingerprint"), "fingerprint").limit(SAMPLE << levels).toPandas()
    sample = sample["fingerprint"].to_numpy(np.int64).view(np.uint64)
    trees = [plant(_halves(sample, t), levels) for t in (0, 1)]
    sent = spark.sparkContext.broadcast(trees)  # 2 ** LEVELS points each at most

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch["fingerprint"].to_numpy().view(np.uint64)
            for t, tree in enumerate(sent.value):
                for leaf, at, own in search(tree, _halves(found, t), np.ones(len(found), bool)):
                    yield pa.record_batch([
                        pa.array(np.full(len(at), 2 * leaf + t)), pa.array(found[at].view(np.int64)), pa.array(own),
                    ], names=["shard", "fingerprint", "home"])

    def connect(table: pa.Table) -> pa.Table:
        found, home = table["fingerprint"].to_numpy().view(np.uint64), table["home"].to_numpy()
        halves = _halves(found, table["shard"][0].as_py() % 2)
        below = plant(halves[home], max(0, int(home.sum() / LEAF).bit_length()))
        src, dst = [found[:0]], [found[:0]]
        for _, at, own in search(below, halves, home):
            one, other = _forest(found[at], own, bits)
            src.append(found[at[one]])
            dst.append(found[at[other]])
        pairs = np.unique(np.stack([np.concatenate(src), np.concatenate(dst)]), axis=1).view(np.int64)
        return pa.table([pa.array(pairs[0]), pa.array(pairs[1])], names=["src", "dst"])

    dealt = marks.mapInArrow(deal, "shard long, fingerprint long, home boolean")
    return dealt.groupBy("shard").applyInArrow(connect, "src long, dst long")


def near_duplicate_groups(docs: DataFrame, words: int = 3, bits: int = 3) -> DataFrame:
    """Group documents whose SimHash fingerprints are connected by steps of `bits` or fewer.

    Returns (doc_id, fingerprint, component_id), one row per input row: the fingerprint as
    16 hexadecimal digits and the smallest doc_id of the group.  Exact copies share a
    fingerprint and enter the search once.  Null and empty texts have fingerprint 0 and
    link like any other; a group without ids has a null component_id; other columns are
    ignored; an empty table gives an empty result.
    """
    checkpoint_dir(docs.sparkSession)
    marked = fingerprints(docs, words).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(links(distinct.select("fingerprint"), bits))
    member = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    named = member.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return marked.join(member.join(named, "component").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )
