"""Drawing documents that resemble a target, by importance weights over hashed words.

Every feature (a run of a few words) falls into one of a fixed number of buckets.  A
bucket gains weight where the target uses it more often than the documents do, and a
document's weight is the sum of the gains of all its features.  Adding Gumbel noise and
keeping the highest scores draws documents without replacement, in proportion to their
weights.

The sums are exact and bit-sliced: a document's counts become planes of one bit per
bucket, the gains become planes by sign and power of two, and the weight is the number of
common bits of each pair of planes times their powers.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colloquy.functions.numbering import number_rows
from colloquy.llm.columns import portions, text_buffer
from colloquy.llm.fingerprints import ALPHANUMERIC, LOWER
from colloquy.session import checkpoint_dir, scratch_path

BUCKETS = 10_000
#: Counts of documents times buckets that are unpacked at a time.
CELLS = 1 << 22

#: Lower-cases A-Z and turns every byte outside words into a space.
_WORDS = bytes(np.where(ALPHANUMERIC, LOWER, 0x20).astype(np.uint8))

FEATURES = "doc_id long, n_words long, n_features long, buckets binary"


def text_features(text: bytes, max_words: int) -> tuple[int, list[bytes]]:
    """The number of words of a text, and its runs of 1 to `max_words` words."""
    words = text.translate(_WORDS).split()
    runs = list(words)
    for size in range(2, max_words + 1):
        runs.extend(b" ".join(words[i : i + size]) for i in range(len(words) - size + 1))
    return len(words), runs


def hash_features(docs: DataFrame, max_words: int = 1, buckets: int = BUCKETS) -> DataFrame:
    """(doc_id, n_words, n_features, buckets): the bucket of each feature, as 16-bit integers."""
    if not 0 < buckets <= 1 << 16:
        raise ValueError("the number of buckets must be from 1 to 65536")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in portions(batches, "text"):
            data, offsets = text_buffer(part["text"])
            sizes, totals, found = [], [], []
            for begin, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                n, runs = text_features(data[begin:end].tobytes(), max_words)
                hashes = np.fromiter(map(crc32, runs), np.uint32, len(runs))
                sizes.append(n)
                totals.append(len(runs))
                found.append((hashes % np.uint32(buckets)).astype("<u2").tobytes())
            yield pa.record_batch(
                [part["doc_id"], pa.array(sizes, pa.int64()), pa.array(totals, pa.int64()), pa.array(found, pa.binary())],
                names=["doc_id", "n_words", "n_features", "buckets"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, FEATURES)


def bucket_totals(features: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features fall into each bucket.  Every task sends one row per bucket at most,
    and the driver gets one row per bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for row in batch["buckets"]:
                total += np.bincount(np.frombuffer(row.as_buffer(), "<u2"), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used, pa.int32()), pa.array(total[used], pa.int64())], names=["bucket", "n"])

    sums = features.select("buckets").mapInArrow(run, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(buckets, np.int64)
    for row in sums.collect():
        out[row.bucket] = row.n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much likelier a feature of each bucket is in the
    target than in the corpus, rounded down.  Every bucket starts with one feature in both."""
    corpus, target = corpus.astype(np.float64), target.astype(np.float64)
    buckets = len(corpus)
    ratio = (target + 1) * (corpus.sum() + buckets) / ((corpus + 1) * (target.sum() + buckets))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Rows of non-negative integers as planes of bits: (rows, planes, 64-bit words)."""
    n, width = values.shape
    planes = max(int(values.max(initial=0)).bit_length(), 1)
    out = np.zeros((n, planes, -(-width // 64) * 8), np.uint8)
    for i in range(planes):
        out[:, i, : -(-width // 8)] = np.packbits((values >> i & 1).astype(bool), axis=1)
    return out.view(np.uint64)


class GainPlanes:
    """The gains as planes of bits, one for each sign and power of two."""

    def __init__(self, gains: np.ndarray):
        self.buckets = len(gains)
        signed = [(sign, bit_planes(np.maximum(sign * gains, 0)[None])[0]) for sign in (1, -1)]
        self.planes = np.concatenate([planes for _, planes in signed])
        self.values = np.concatenate([sign << np.arange(len(planes), dtype=np.int64) for sign, planes in signed])

    def weigh(self, counts: np.ndarray) -> np.ndarray:
        """The sum of counts times gains of each row of counts."""
        total = np.zeros(len(counts), np.int64)
        for i, plane in enumerate(np.moveaxis(bit_planes(counts), 1, 0)):
            for gain, value in zip(self.planes, self.values):
                total += np.bitwise_count(plane & gain).sum(axis=1, dtype=np.int64) * (value << i)
        return total


def weigh_features(features: DataFrame, gains: np.ndarray) -> DataFrame:
    """(doc_id, n_words, n_features, weight) of documents whose features were hashed."""
    sent = features.sparkSession.sparkContext.broadcast(gains)  # one integer per bucket

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by = GainPlanes(sent.value)
        step = max(CELLS // by.buckets, 1)
        for batch in batches:
            weights = []
            for first in range(0, batch.num_rows, step):
                lists = [np.frombuffer(b, "<u2") for b in batch["buckets"][first : first + step].to_pylist()]
                row = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
                cells = np.bincount(row * by.buckets + np.concatenate(lists), minlength=len(lists) * by.buckets)
                weights.append(by.weigh(cells.reshape(len(lists), by.buckets)))
            yield pa.record_batch(
                [batch["doc_id"], batch["n_words"], batch["n_features"], pa.array(np.concatenate([*weights, np.zeros(0, np.int64)]))],
                names=["doc_id", "n_words", "n_features", "weight"],
            )

    return features.mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")


def draw(weighed: DataFrame, percent: int = 10, min_words: int = 20, seed: int = 2024) -> DataFrame:
    """Add `score` and the `rank` of the drawn documents; the others have no rank.

    The draw takes `percent` of the documents with at least `min_words` words.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(uniform))).cast("long")
    scored = weighed.withColumn("score", F.col("weight") + noise).withColumn("_short", F.col("n_words") < min_words)
    scored = scored.withColumn("_down", -F.col("score"))
    checkpoint_dir(weighed.sparkSession)
    scored = scored.checkpoint()  # numbers only; ranking reads them more than once
    placed = number_rows(scored, ["_short", "_down", "doc_id", "n_features"], "_place")
    drawn = placed.where(~F.col("_short")).count() * percent // 100
    rank = F.when(~F.col("_short") & (F.col("_place") <= drawn), F.col("_place"))
    return placed.select("doc_id", "n_words", "n_features", "weight", "score", rank.alias("rank"))


def resample(docs: DataFrame, target: DataFrame, max_words: int = 1, buckets: int = BUCKETS, percent: int = 10,
             min_words: int = 20, seed: int = 2024) -> DataFrame:
    """Weigh every document by its likeness to the texts of `target`, and draw a share.

    Returns (doc_id, n_words, n_features, weight, score, rank), one row per input row; drawn
    documents are ranked from 1.  A null or empty text has no features and the weight 0;
    repeated rows each take part; of equal scores the smaller doc_id goes first, and a null
    one before all; other columns are ignored; an empty table gives an empty result.

    Texts are read once: their bucket numbers, two bytes a feature, are kept in the shared
    checkpoint folder for the two passes that follow.
    """
    path = scratch_path(docs.sparkSession, "features")
    hash_features(docs, max_words, buckets).write.parquet(path)
    features = docs.sparkSession.read.schema(FEATURES).parquet(path)
    wanted = target.select(F.lit(None).cast("long").alias("doc_id"), "text")
    gains = bucket_gains(bucket_totals(features, buckets), bucket_totals(hash_features(wanted, max_words, buckets), buckets))
    return draw(weigh_features(features, gains), percent, min_words, seed)
