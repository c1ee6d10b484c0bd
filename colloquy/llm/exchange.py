"""Asking, shard by shard, which fingerprints occur elsewhere in the corpus.

Documents are dealt by id into shards of a bounded number of bytes.  A shard sends each
fingerprint once, packed into one row per destination bucket; the bucket sees all
shards that hold a fingerprint and sends one flag back for each.  A value that a third
of all documents share therefore costs one entry per shard, not one per document, and
no row of the shuffle stands for a single fingerprint.  The texts are shuffled once:
every round of a plan reads the same exchange.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text in a shard.  A task holds one shard, and fingerprints of part of it.
SHARD_BYTES = 8 << 20

ASK = "bucket int, shard int, round int, keys binary, extra binary, ids binary"
ANSWER = "shard int, bucket int, round int, flags binary"
ANSWER_ARROW = pa.schema([("shard", pa.int32()), ("bucket", pa.int32()), ("round", pa.int32()), ("flags", pa.binary())])
ASK_ARROW = pa.schema([
    ("bucket", pa.int32()), ("shard", pa.int32()), ("round", pa.int32()),
    ("keys", pa.binary()), ("extra", pa.binary()), ("ids", pa.binary()),
])


def sharded(docs: DataFrame, carried: list[str] | None = None) -> tuple[DataFrame, int]:
    """The documents' (shard, doc_id, text), dealt by document, and the number of shards.
    Columns in `carried` travel along in the struct `rest`.

    The number follows the bytes of text, and is at least the session's number of
    shuffle partitions.  Documents without an id are dealt by their text.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // SHARD_BYTES))
    key = F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text")))
    rest = [F.struct(*carried).alias("rest")] if carried else []
    dealt = docs.select(F.pmod(key, F.lit(shards)).cast("int").alias("shard"), F.col("doc_id").cast("long"), F.col("text").cast("string"), *rest)
    return dealt.repartition(shards, "shard"), shards


def _bucket_starts(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket begins among sorted 64-bit keys; buckets divide the key space evenly."""
    bucket = ((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    return np.searchsorted(bucket, np.arange(buckets + 1, dtype=np.uint64))


def ask(shard: int, round_: int, buckets: int, keys: np.ndarray, extra: np.ndarray | None = None,
        ids: np.ndarray | None = None, short: bool = False) -> pa.Table:
    """Rows that carry a shard's sorted keys to their buckets.

    `extra` and `ids` travel beside the keys.  With `short`, only the low half of each
    key travels, which is enough where a rare false match costs time and no more.
    """
    at = _bucket_starts(keys, buckets)
    sent = keys.astype("<u4") if short else keys
    full = np.flatnonzero(np.diff(at))
    pick = lambda values: [None if values is None else values[at[b] : at[b + 1]].tobytes() for b in full]
    return pa.table([
        pa.array(full, pa.int32()), pa.array(np.full(len(full), shard), pa.int32()),
        pa.array(np.full(len(full), round_), pa.int32()),
        pa.array(pick(sent), pa.binary()), pa.array(pick(extra), pa.binary()), pa.array(pick(ids), pa.binary()),
    ], schema=ASK_ARROW)


def answers(asked: DataFrame, decide: Callable) -> DataFrame:
    """Send each bucket's entries through `decide`, and its flags back to the shards.

    `decide(table, sizes)` gets a bucket's rows of one round and the entries of
    each, and returns one unsigned byte per entry.
    """

    def bucket(table: pa.Table) -> pa.Table:
        short = 4 if table["round"][0].as_py() == 1 else 8
        sizes = np.array([len(k) // short for k in table["keys"].to_pylist()])
        flags = decide(table, sizes).astype(np.uint8)
        ends = np.cumsum(sizes)
        parts = [flags[e - n : e].tobytes() for e, n in zip(ends, sizes)]
        return pa.table([table["shard"], table["bucket"], table["round"], pa.array(parts, pa.binary())], schema=ANSWER_ARROW)

    return asked.groupBy("bucket", "round").applyInArrow(bucket, ANSWER)


def joined(table: pa.Table, column: str, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(table[column].to_pylist()), kind)


def occurs_twice(table: pa.Table, sizes: np.ndarray) -> np.ndarray:
    """Flag keys that several shards hold, or one shard more than once (`extra` is 1)."""
    keys = joined(table, "keys", "<u4" if table["round"][0].as_py() == 1 else "<u8")
    more = joined(table, "extra", "u1")
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    several = counts > 1
    several[inverse[more > 0]] = True
    return several[inverse]


def flags_of(answer: pa.Table, round_: int) -> np.ndarray:
    """The flags for a shard's sorted keys of one round, in the order of the keys."""
    rows = [(b, f) for r, b, f in zip(*(answer[c].to_pylist() for c in ("round", "bucket", "flags"))) if r == round_]
    return np.frombuffer(b"".join(f for _, f in sorted(rows)), np.uint8)
