"""Deal documents to shards with a consistent-hash ring whose shards take no more than their share.

Each shard has many virtual nodes on a ring, and a document belongs to the next node clockwise from its
own position. A shard that is full passes the rest of its documents on, clockwise, to the next shard
with room. So the shards' row counts are at most one apart, while adding a shard moves few documents.
"""

from __future__ import annotations

from bisect import bisect_left

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessitura.llm.tables import numbered, read, saved

SHARDS = 24
POSITIONS = 1 << 14  # on the ring; documents are counted per position, so this also bounds the plan's size
NODES_PER_SHARD = 100


def ring(shards: int) -> list[tuple[int, int]]:
    """Position and shard of every virtual node, clockwise."""
    return sorted((xxhash.xxh64_intdigest(f"{shard}/{node}") % POSITIONS, shard)
                  for shard in range(shards) for node in range(NODES_PER_SHARD))


def deal(counts: dict[int, int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Pieces of the ring: position, first and last document there, their shard, and its slot for the first one.

    ``counts`` has the number of documents at each position. Every shard takes its own ones first; what
    it has no room for goes on to the next shards clockwise.
    """
    nodes, rows = ring(shards), sum(counts.values())
    room = [rows // shards + (shard < rows % shards) for shard in range(shards)]
    filled, pieces, passed_on = [0] * shards, [], []

    def take(position: int, start: int, shard: int) -> int:
        count = min(counts[position] - start, room[shard] - filled[shard])
        if count:
            pieces.append((position, start, start + count - 1, shard, filled[shard]))
            filled[shard] += count
        return start + count

    for position in sorted(counts):
        node = bisect_left(nodes, (position, 0)) % len(nodes)
        start = take(position, 0, nodes[node][1])
        if start < counts[position]:
            passed_on.append((position, start, node))
    for position, start, node in passed_on:
        while start < counts[position]:
            node = (node + 1) % len(nodes)
            start = take(position, start, nodes[node][1])
    return pieces


def assign(rows: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Add ``shard`` and ``slot`` to rows with a document's ``id`` and the ``crc`` and ``size`` of its text."""
    rows = rows.withColumn("position", F.pmod(F.xxhash64("id", "crc"), F.lit(POSITIONS)).cast("int"))
    counts = dict(rows.groupBy("position").count().collect())
    pieces = rows.sparkSession.createDataFrame(deal(counts, shards), "position int, from long, to long, shard int, start long")
    placed = numbered(rows, "position", ["id", "crc", "size"], "place", max(counts.values(), default=0))
    # The pieces are one for each position, and one more for each shard that fills up.
    return (placed.join(F.broadcast(pieces), "position").where(F.col("place").between(F.col("from"), F.col("to")))
            .withColumn("slot", F.col("start") + F.col("place") - F.col("from"))
            .drop("position", "from", "to", "start", "place"))


def document_keys() -> list:
    """Columns ``id``, ``crc`` and ``size`` of a documents table; a null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    return [F.col("doc_id").alias("id"), F.crc32(text).alias("crc"), (F.octet_length(text) + 8).cast("long").alias("size")]


def sharded(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Add ``shard``, from 0, and ``slot``, the row's place in its shard without gaps from 0.

    All columns are kept; ``shard`` and ``slot`` replace columns of these names. A document's position
    follows from its ``doc_id`` and ``text``, either of which may be null, so many rows without an id are
    spread as well. Repeated rows share a position and get slots of their own. An empty table stays empty.
    """
    kept = [F.col("row").getField(c).alias(c) for c in docs.columns if c not in ("shard", "slot")]
    return assign(docs.select(F.struct("*").alias("row"), *document_keys()), shards).select(*kept, "shard", "slot")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document, with the size and checksum of its text."""
    rows = saved(read(spark, tables_dir, "documents").select(*document_keys()), "shard-keys")
    return assign(rows).select(F.col("id").alias("doc_id"), "size", F.col("crc").alias("text_crc32"), F.lit("rows").alias("law"),
                               "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
