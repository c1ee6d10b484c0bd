"""Token files: frequency-ranked ids in byte-aligned variable-length code.

Ids are replaced by their rank in the corpus, so the commonest 256 take one byte, the
next 65,280 two, and so on up to four.  The lengths stand apart from the data, in control
bytes of four 2-bit codes each, which lets numpy decode a whole block by table lookup.

A token file is a folder written by Spark: `blocks/part=<n>/` holds blocks of whole
documents in ascending order of doc_id, `ranks/` the id of every rank.  Spark commits its
files task by task, so a lost executor repeats its part and leaves nothing half-written.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colloquy.llm import bpe
from colloquy.llm.columns import portions
from colloquy.session import scratch_path

#: Bytes of text in a part of the file, which one task encodes, and in a block of it.
PART_BYTES, BLOCK_BYTES = 12 << 20, 1 << 20

STAGED = "part int, before long, doc_ids array<long>, counts array<long>, ids binary"
BLOCKS = "part int, start long, doc_ids array<long>, counts array<long>, control binary, data binary"
DOCUMENTS = "doc_id long, start long, n_tokens long, token_ids binary"

#: Bytes of each of the four values that a control byte describes.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def pack(values: np.ndarray) -> tuple[bytes, bytes]:
    """Unsigned 32-bit values as (control bytes, data bytes)."""
    values = values.astype("<u4")
    codes = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    codes[: len(values)] = (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    used = np.arange(4) <= codes[: len(values), None]
    return control.tobytes(), values.view(np.uint8).reshape(-1, 4)[used].tobytes()


def unpack(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The n values that `pack` was given."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:n]
    out = np.zeros((n, 4), np.uint8)
    out[np.arange(4) < lengths[:, None]] = np.frombuffer(data, np.uint8)
    return out.view("<u4").ravel()


def _stage(ordered: DataFrame, vocabulary: str, end_id: int) -> DataFrame:
    """Blocks of encoded documents, with the number of ids before each in its partition."""
    sent = ordered.sparkSession.sparkContext.broadcast(vocabulary)  # one vocabulary file
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for docs in portions(batches, "text", BLOCK_BYTES):
            ids = [x + end for x in bpe.encode_texts(docs["text"], sent.value)]
            counts = [len(x) // 4 for x in ids]
            yield pa.RecordBatch.from_pylist([{
                "part": part, "before": before, "doc_ids": docs["doc_id"].to_pylist(), "counts": counts, "ids": b"".join(ids),
            }], pa.schema([("part", pa.int32()), ("before", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64())), ("ids", pa.binary())]))
            before += sum(counts)

    return ordered.mapInArrow(run, STAGED)


def _ranked_ids(staged: DataFrame) -> DataFrame:
    """(rank, id, n) of every id in the corpus, the commonest first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch["ids"].to_pylist():
                found = np.bincount(np.frombuffer(ids, "<u4"), minlength=len(total))
                found[: len(total)] += total
                total = found
        seen = np.flatnonzero(total)
        yield pa.record_batch([pa.array(seen, pa.int64()), pa.array(total[seen], pa.int64())], names=["id", "n"])

    counts = staged.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    ranks = counts.orderBy(F.desc("n"), "id").collect()  # no more rows than the vocabulary has ids
    return staged.sparkSession.createDataFrame([(r, x.id, x.n) for r, x in enumerate(ranks)], "rank long, id long, n long")


def _rank_array(ranks: DataFrame) -> np.ndarray:
    rows = ranks.select("rank", "id").collect()  # no more rows than the vocabulary has ids
    ids = np.zeros(len(rows), "<u4")
    for rank, token in rows:
        ids[rank] = token
    return ids


def write_token_file(docs: DataFrame, path: str, vocabulary: str, end_id: int = 0) -> None:
    """Encode every text, append `end_id` to each, and write them in ascending doc_id order.

    Rows with equal doc_id are ordered by a hash of their text; null ids come first.  Null
    or empty texts hold the end id alone.  Other columns are ignored.  An empty table
    gives an empty file.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    tie = F.xxhash64("text")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // PART_BYTES))
    ordered = rows.repartitionByRange(parts, "doc_id", tie).sortWithinPartitions("doc_id", tie)
    staged_path = scratch_path(spark, "encoded")
    _stage(ordered, vocabulary, end_id).write.parquet(staged_path)
    staged = spark.read.schema(STAGED).parquet(staged_path)

    ranks = _ranked_ids(staged)
    ranks.coalesce(1).write.parquet(f"{path}/ranks")
    ids = _rank_array(ranks)
    rank_of = np.zeros(int(ids.max(initial=0)) + 1, "<u4")
    rank_of[ids] = np.arange(len(ids))

    # One total per partition tells where each begins in the file.
    totals = staged.select("part", F.aggregate("counts", F.lit(0).cast("long"), lambda a, x: a + x).alias("n"))
    totals = sorted(totals.groupBy("part").agg(F.sum("n")).collect())
    begins = dict(zip((p for p, _ in totals), np.cumsum([0, *(n for _, n in totals)]).tolist()))

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                part = row["part"][0].as_py()
                control, data = pack(rank_of[np.frombuffer(row["ids"][0].as_buffer(), "<u4")])
                yield pa.record_batch([
                    row["part"], pa.array([begins[part] + row["before"][0].as_py()], pa.int64()), row["doc_ids"], row["counts"],
                    pa.array([control]), pa.array([data]),
                ], names=["part", "start", "doc_ids", "counts", "control", "data"])

    staged.mapInArrow(compress, BLOCKS).write.partitionBy("part").parquet(f"{path}/blocks")


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, token_ids) of every document in a token file.

    `start` is the number of ids of all documents before it; the ids are little-endian
    unsigned 32-bit integers and include the end id.
    """
    ids = _rank_array(spark.read.parquet(f"{path}/ranks"))

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(i, 1) for i in range(batch.num_rows)):
                counts = row["counts"][0].values.to_numpy()
                ends = np.cumsum(counts)
                tokens = ids[unpack(row["control"][0].as_py(), row["data"][0].as_py(), int(ends[-1]))]
                starts = ends - counts
                yield pa.record_batch([
                    row["doc_ids"][0].values, pa.array(starts + row["start"][0].as_py(), pa.int64()), pa.array(counts, pa.int64()),
                    pa.array([tokens[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
                ], names=["doc_id", "start", "n_tokens", "token_ids"])

    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    return blocks.select("start", "doc_ids", "counts", "control", "data").mapInArrow(expand, DOCUMENTS)


def token_file_digests(docs: DataFrame, vocabulary: str, path: str | None = None) -> DataFrame:
    """Write a token file, read it back and return each document's place, length and CRC-32."""
    path = path or scratch_path(docs.sparkSession, "tokens")
    write_token_file(docs, path, vocabulary)
    return read_token_file(docs.sparkSession, path).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )
