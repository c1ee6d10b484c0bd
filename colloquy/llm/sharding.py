"""Placing documents on shards through a permutation-filled lookup table.

Every shard ranks the slots of a prime-sized table in an order of its own.  The shards
then take turns, each claiming the first slot on its list that is still free, until the
table is full.  All shards get the same number of slots, give or take one, and when a
shard joins or leaves, most slots keep their owner.  A document is placed by one lookup.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Slots of the table, a prime; some hundred times the number of shards or more.
SLOTS = 65537


def fill_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The number of the shard that owns each slot."""
    if not 0 < len(shards) <= slots or len(set(shards)) < len(shards):
        raise ValueError("distinct shards are needed, no more than there are slots")
    if any(slots % n == 0 for n in range(2, int(slots**0.5) + 1)):
        raise ValueError("the number of slots must be prime")
    digests = [int.from_bytes(hashlib.sha256(name.encode()).digest()[:16]) for name in shards]
    # In steps of `skip` from an offset, a list runs through all slots of a prime-sized table.
    offset, skip = [d % slots for d in digests], [d // slots % (slots - 1) + 1 for d in digests]
    owner, turn, left = [-1] * slots, 0, slots
    while left:
        shard, turn = turn % len(shards), turn + 1
        while owner[offset[shard]] >= 0:
            offset[shard] = (offset[shard] + skip[shard]) % slots
        owner[offset[shard]] = shard
        left -= 1
    return owner


def place_documents(docs: DataFrame, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """(doc_id, slot, shard) of every row; the shard is a name from `shards`.

    The slot is a hash of the doc_id, so a source with many documents spreads over all
    shards and repeated rows meet in one.  Rows without an id are placed by their text, and
    together if that is null too.  Other columns are ignored; an empty table gives an empty
    result.
    """
    table = docs.sparkSession.createDataFrame(
        [(slot, shards[owner]) for slot, owner in enumerate(fill_table(shards, slots))], "slot long, shard string"
    )
    key = F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text")))
    placed = docs.select(F.col("doc_id").cast("long"), F.pmod(key, F.lit(slots)).alias("slot"))
    return placed.join(F.broadcast(table), "slot").select("doc_id", "slot", "shard")  # `slots` rows
