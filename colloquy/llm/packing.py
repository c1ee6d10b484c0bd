"""Packing tokenized documents into training sequences of a fixed length.

Documents are put whole into as few sequences as possible; only those longer than a
sequence are cut.  A sequence has three capacities: tokens, documents, and attention cost
(the sum of squared lengths).  Each piece goes, longest first, into the open sequence that
fits it best under all three.

Pieces of one length are alike, so the choice is made for lengths and numbers of pieces,
not for single pieces.  This plan has at most one row per length to start from, however
many documents there are.  Spark numbers the pieces of each length and looks up the place
of each number in the plan.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from colloquy.llm.columns import portions
from colloquy.llm.word_tokens import word_encoder
from colloquy.session import scratch_path

#: The token 0, which ends every document.
END = bytes(4)

PIECES = ("doc_id long, piece int, start long, length long, ids_crc32 long, token_ids binary, "
          "task int, nth long")
PIECES_ARROW = pa.schema([
    ("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
    ("ids_crc32", pa.int64()), ("token_ids", pa.binary()), ("task", pa.int32()), ("nth", pa.int64()),
])


@dataclass(frozen=True)
class Limits:
    """What a sequence may hold, and how the three capacities count in the choice of one.

    By "norm", a piece goes where the least capacity remains; by "dot", where its needs
    and the remaining capacity agree most.
    """

    tokens: int = 2048
    documents: int = 2048
    attention: int = 2048 * 2048
    weights: tuple[float, float, float] = (1.0, 0.0, 0.0)
    rule: str = "norm"

    def __post_init__(self):
        if self.rule not in ("norm", "dot"):
            raise ValueError(f"unknown rule {self.rule!r}")
        if self.tokens < 1 or self.documents < 1 or self.attention < self.tokens**2:
            raise ValueError("a sequence must be able to hold one piece of full length")


@dataclass
class _Open:
    """Groups of consecutive sequences that have the same capacity left."""

    first: list[int] = field(default_factory=list)
    size: list[int] = field(default_factory=list)
    left: list[tuple[int, int, int]] = field(default_factory=list)

    def add(self, first: int, size: int, left: tuple[int, int, int]) -> None:
        if size and left[0] and left[1] and left[2]:
            self.first.append(first)
            self.size.append(size)
            self.left.append(left)

    def take(self, i: int) -> tuple[int, int, tuple[int, int, int]]:
        return self.first.pop(i), self.size.pop(i), self.left.pop(i)


def _best(groups: _Open, need: np.ndarray, limits: Limits) -> int | None:
    """The group whose sequences suit a piece best, or None if it fits into none."""
    if not groups.left:
        return None
    left = np.array(groups.left)
    fits = (left >= need).all(axis=1)
    if not fits.any():
        return None
    capacity = np.array([limits.tokens, limits.documents, limits.attention], float)
    if limits.rule == "norm":
        score = (np.array(limits.weights) * ((left - need) / capacity) ** 2).sum(axis=1)
    else:
        score = -(np.array(limits.weights) * (left / capacity) * (need / capacity)).sum(axis=1)
    return int(np.argmin(np.where(fits, score, np.inf)))


def plan_sequences(lengths: dict[int, int], limits: Limits = Limits()) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go, given how many there are.

    Returns rows (length, low, high, sequence, each, offset): the pieces numbered low to
    high - 1 fill the sequences from `sequence` on, `each` of them to a sequence, beginning
    at `offset`.
    """
    plan, groups, opened = [], _Open(), 0
    for length in sorted(lengths, reverse=True):
        need, count, low = np.array([length, 1, length * length]), lengths[length], 0
        while low < count:
            at = _best(groups, need, limits)
            if at is None:
                first, size, left = opened, count - low, (limits.tokens, limits.documents, limits.attention)
            else:
                first, size, left = groups.take(at)
            # By "norm" the sequence just used stays the best one for the next piece, as long as
            # one more fits; by "dot" the next sequence of the group is better.  A new sequence
            # is opened only when no other has room.
            each = 1 if limits.rule == "dot" and at is not None else int((np.array(left) // need).min())
            each = min(each, count - low)
            full = min(size, (count - low) // each)
            offset, rest = limits.tokens - left[0], 0
            after = lambda n: tuple(int(x) for x in np.array(left) - n * need)
            plan.append((length, low, low + full * each, first, each, offset))
            low += full * each
            groups.add(first, full, after(each))
            if full < size and low < count:
                rest = count - low
                plan.append((length, low, count, first + full, rest, offset))
                low = count
                groups.add(first + full, 1, after(rest))
            used = full + (rest > 0)
            if at is None:
                opened += used
            else:
                groups.add(first + used, size - used, left)
    return plan


def read_tokenizer(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The text of a tokenizer file; the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def cut_pieces(docs: DataFrame, spec: str, tokens: int) -> DataFrame:
    """Every document's token ids in pieces of at most `tokens`, each with its number among
    the pieces of the same length in the same task (`task`, `nth`)."""
    sent = docs.sparkSession.sparkContext.broadcast(spec)  # one tokenizer file

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by = word_encoder(sent.value)  # once a task: finding it compares the whole file
        task, seen = TaskContext.get().partitionId(), np.zeros(tokens + 1, np.int64)
        for part in portions(batches, "text"):
            rows = []
            for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist()):
                ids = np.frombuffer(by.encode(text or "") + END, "<u4")
                for i, start in enumerate(range(0, len(ids), tokens)):
                    piece = ids[start : start + tokens]
                    data = piece.tobytes()
                    rows.append((doc_id, i, start, len(piece), crc32(data), data, task, int(seen[len(piece)])))
                    seen[len(piece)] += 1
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), PIECES_ARROW.types)], schema=PIECES_ARROW)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, PIECES)


def pack(docs: DataFrame, spec: str, limits: Limits = Limits()) -> DataFrame:
    """Put every document into a sequence: one row per piece.

    Returns (doc_id, piece, start, length, ids_crc32, token_ids, sequence_id, offset).
    `start` counts the document's tokens before the piece, `offset` those of the sequence.
    Every document ends with the token 0, so a null or empty text is a piece of one token.
    Repeated rows and null ids are packed like any other; other columns are ignored; an
    empty table gives an empty result.

    Token ids are written once to the shared checkpoint folder.  Only lengths are shuffled.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "pieces")
    cut_pieces(docs, spec, limits.tokens).write.parquet(path)
    pieces = spark.read.schema(PIECES).parquet(path)
    per_task = pieces.groupBy("task", "length").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = per_task.select("task", "length", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    lengths = {r.length: r.n for r in per_task.groupBy("length").agg(F.sum("_n").alias("n")).collect()}  # one row a length
    plan = spark.createDataFrame(
        plan_sequences(lengths, limits), "length long, _low long, _high long, _sequence long, _each long, _offset long"
    )
    nth = F.col("_before") + F.col("nth")
    placed = pieces.join(before, ["task", "length"]).withColumn("_nth", nth)
    # The plan depends on the lengths that occur, not on the number of documents.
    placed = placed.join(F.broadcast(plan), "length").where("_nth >= _low AND _nth < _high")
    within = F.col("_nth") - F.col("_low")
    return placed.select(
        "doc_id", "piece", "start", "length", "ids_crc32", "token_ids",
        (F.col("_sequence") + F.floor(within / F.col("_each"))).cast("long").alias("sequence_id"),
        (F.col("_offset") + within % F.col("_each") * F.col("length")).alias("offset"),
    )
