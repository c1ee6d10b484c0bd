"""Finding benchmark passages in training documents with a positional inverted index.

The index holds, for every segment of documents and every term, the places where the
term stands.  A phrase is looked up by taking the places of its rarest term in a segment,
shifting them by the term's offset in the phrase, and intersecting them with the lists of
the other terms in order of rarity.  With `slop`, each term may stand that many words
from its place, which finds reworded passages.

A segment is a few megabytes of whole documents, so no posting list grows with the
corpus, however common its term, and a phrase never has to look beyond a segment.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colloquy.llm import fingerprints as fp
from colloquy.llm.columns import portions, text_buffer
from colloquy.session import scratch_path

#: Bytes of text in a segment of the index.
SEGMENT_BYTES = 8 << 20
#: Bytes of benchmark text that are looked up, and sent to the executors, at a time.
QUERY_BYTES = 4 << 20

#: Distinct benchmark terms up to which they are broadcast to filter the index; more are joined by shuffle.
BROADCAST_TERMS = 1_000_000

#: A row without a term describes the segment's documents: their ids and where each begins.
INDEX = "segment long, term long, places binary, doc_ids array<long>, first_words array<long>"
MATCHES = "doc_id long, n_words long, n_hit long, items array<long>"


def _terms(texts) -> tuple[np.ndarray, np.ndarray]:
    """The fingerprint of every lower-cased word, and each text's first word."""
    run, offsets = text_buffer(texts)
    starts, ends, first_word = fp.word_bounds(run, offsets, fp.ALPHANUMERIC)
    return fp.word_fingerprints(run, starts, ends, lower=True), first_word


def index_postings(docs: DataFrame) -> DataFrame:
    """The positional index of the documents, to be stored as a table and searched often.

    Words are runs of ASCII letters and digits and of characters beyond ASCII; A-Z are
    lower-cased.  A null text has no words.  Null and repeated ids are kept as they are.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["segment", "term", "places", "doc_ids", "first_words"]
        lists = pa.list_(pa.int64())
        for i, part in enumerate(portions(batches, "text", SEGMENT_BYTES)):
            segment = TaskContext.get().partitionId() << 32 | i
            words, first_word = _terms(part["text"])
            yield pa.record_batch([
                pa.array([segment]), pa.nulls(1, pa.int64()), pa.nulls(1, pa.binary()),
                pa.array([part["doc_ids"].to_pylist()], lists), pa.array([first_word], lists),
            ], names=names)
            places = np.argsort(words, kind="stable")
            begins = np.flatnonzero(np.diff(words[places], prepend=~words[places[:1]]))
            offsets = pa.py_buffer(np.append(begins, len(words)).astype(np.int32) * 4)
            lengths = len(begins)
            yield pa.record_batch([
                pa.array(np.full(lengths, segment)), pa.array(words[places[begins]].view(np.int64)),
                pa.Array.from_buffers(pa.binary(), lengths, [None, offsets, pa.py_buffer(places.astype("<u4"))]),
                pa.nulls(lengths, lists), pa.nulls(lengths, lists),
            ], names=names)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_ids"), F.col("text").cast("string"))
    return rows.mapInArrow(run, INDEX)


class Phrases:
    """Distinct phrases of benchmark items: windows of `width` words, or a shorter item whole."""

    def __init__(self, items: list, texts: list[str | None], width: int):
        words, first_word = _terms(pa.array(texts, pa.string()))
        owners: dict[tuple[int, ...], set] = {}
        for item, a, b in zip(items, first_word, first_word[1:]):
            for start in range(a, max(a + 1, b - width + 1)) if b > a else ():
                owners.setdefault(tuple(words[start : min(b, start + width)].tolist()), set()).add(item)
        self.owners = list(owners.values())
        by_length: dict[int, list[int]] = {}
        for i, phrase in enumerate(owners):
            by_length.setdefault(len(phrase), []).append(i)
        phrases = list(owners)
        #: For each length, the numbers of the phrases and their terms, one row each.
        self.groups = [(np.array(at), np.array([phrases[i] for i in at], np.uint64)) for at in by_length.values()]
        self.terms = np.unique(words).view(np.int64).tolist()


class _Segment:
    """The posting lists of one segment for the terms of the benchmark."""

    def __init__(self, table: pa.Table):
        header = table.filter(pc.is_null(table["term"]))
        self.doc_ids = header["doc_ids"][0].values
        self.first_word = header["first_words"][0].values.to_numpy()
        lists = table.filter(pc.is_valid(table["term"])).sort_by("term")
        terms = lists["term"].to_numpy().view(np.uint64)
        order = np.argsort(terms)
        places = lists["places"].to_pylist()
        self.terms = terms[order]
        self.counts = np.array([len(places[i]) // 4 for i in order], np.int64)
        self.begins = np.cumsum(self.counts) - self.counts
        self.places = np.frombuffer(b"".join(places[i] for i in order), "<u4").astype(np.int64)
        # (list, place) as one ascending number, to look up many places in many lists at once
        self.keys = np.repeat(np.arange(len(order)) << 32, self.counts) + self.places

    def find(self, phrases: np.ndarray, slop: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Occurrences of equally long phrases: (row of the phrase, document, first word)."""
        none = np.zeros(0, np.int64)
        if len(self.terms) == 0:
            return none, none, none
        lists = np.minimum(np.searchsorted(self.terms, phrases), len(self.terms) - 1)
        row = np.flatnonzero((self.terms[lists] == phrases).all(axis=1))
        lists = lists[row]
        rarity = np.argsort(self.counts[lists], axis=1, kind="stable")
        rarest = np.take_along_axis(lists, rarity[:, :1], 1)[:, 0]
        n = self.counts[rarest]
        within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        at = np.repeat(np.arange(len(row)), n)
        place = self.places[np.repeat(self.begins[rarest], n) + within]
        doc = np.searchsorted(self.first_word, place, side="right") - 1
        start = place - rarity[at, 0]
        for k in range(1, phrases.shape[1]):
            offset = rarity[at, k]
            low = np.maximum(start + offset - slop, self.first_word[doc])
            high = np.minimum(start + offset + slop, self.first_word[doc + 1] - 1)
            key = lists[at, offset] << 32
            found = np.searchsorted(self.keys, key + low) < np.searchsorted(self.keys, key + high, side="right")
            at, doc, start = at[found & (low <= high)], doc[found & (low <= high)], start[found & (low <= high)]
        return row[at], doc, start


def match_phrases(index: DataFrame, benchmark: DataFrame, width: int = 10, slop: int = 0) -> DataFrame:
    """Look up every window of `width` words of every benchmark item in a stored index.

    Returns (doc_id, n_words, n_hit, items) for every indexed document: its words, those
    inside an occurrence, and the distinct ids of the items found, ascending.  An item of
    fewer words is one phrase; one without words matches nothing.  Items without an id
    count as hits but are not listed.  The benchmark travels to the tasks in blocks of
    QUERY_BYTES.
    """
    spark = index.sparkSession
    blocks, items, texts, size = [], [], [], 0
    for item, text in benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).toLocalIterator():
        items.append(item)
        texts.append(text)
        size += len(text or "")
        if size > QUERY_BYTES:
            blocks.append(Phrases(items, texts, width))
            items, texts, size = [], [], 0
    blocks.append(Phrases(items, texts, width))
    sent = [spark.sparkContext.broadcast(b) for b in blocks]
    asked = sorted({t for b in blocks for t in b.terms})
    terms = spark.createDataFrame([(t,) for t in asked], "term long")
    if len(asked) <= BROADCAST_TERMS:
        terms = F.broadcast(terms)

    def match(table: pa.Table) -> pa.Table:
        segment = _Segment(table)
        first = segment.first_word
        hit = np.zeros(first[-1], bool)
        found: list[set] = [set() for _ in segment.doc_ids]
        for block in sent:
            for numbers, phrases in block.value.groups:
                row, doc, start = segment.find(phrases, slop)
                for k in range(phrases.shape[1]):
                    hit[np.clip(start + k, first[doc], first[doc + 1] - 1)] = True
                for d, phrase in set(zip(doc.tolist(), numbers[row].tolist())):
                    found[d] |= block.value.owners[phrase]
        hits = np.concatenate([[0], np.cumsum(hit)])[first]
        return pa.table([
            segment.doc_ids, pa.array(np.diff(first), pa.int64()), pa.array(np.diff(hits), pa.int64()),
            pa.array([sorted(x - {None}) for x in found], pa.list_(pa.int64())),
        ], names=["doc_id", "n_words", "n_hit", "items"])

    wanted = index.where("term IS NULL").unionByName(index.join(terms, "term", "left_semi").select(index.columns))
    return wanted.groupBy("segment").applyInArrow(match, MATCHES)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, width: int = 10, slop: int = 0) -> DataFrame:
    """Index the documents, store the index in the shared scratch folder, and match the benchmark.

    One row per document, as `match_phrases` returns it.  An empty table gives an empty
    result; an empty benchmark hits nothing.
    """
    spark: SparkSession = docs.sparkSession
    path = scratch_path(spark, "postings")
    index_postings(docs).write.parquet(path)
    return match_phrases(spark.read.schema(INDEX).parquet(path), benchmark, width, slop)


def contamination_report(docs: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """Per document, how much of it repeats benchmark text and a digest of the items found."""
    listed = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return find_benchmark_passages(docs, benchmark, width).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(listed, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "items",
    )
