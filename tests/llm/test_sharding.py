"""Balance, gapless slots and limited movement of the sharding."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tessitura.llm import sharding, tables


@pytest.mark.parametrize("rows, cell", [(0, 50_000), (5, 50_000), (3000, 50_000), (3000, 7)])
def test_shards_are_even_and_slots_have_no_gaps(spark, monkeypatch, rows, cell):
    monkeypatch.setattr(tables, "ROWS_PER_CELL", cell)
    monkeypatch.setattr(sharding, "POSITIONS", 128 if cell == 7 else 1 << 14)
    docs = spark.range(rows).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"), F.lit("x").alias("slot"),
                                    F.lit(1).alias("position"), F.lit(2).alias("id"))
    out = sharding.sharded(docs)
    assert out.columns == ["doc_id", "text", "position", "id", "shard", "slot"]
    found = out.collect()
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert sorted(r.doc_id for r in found) == list(range(rows))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [len(slots[s]) for s in range(24)]
    assert max(sizes) - min(sizes) <= 1
    assert sorted(found) == sorted(out.collect())


def test_repeated_and_null_rows_get_slots_of_their_own(documents):
    docs = documents([(1, "a", None, None)] * 60 + [(None, None, None, None)] * 40)
    found = sharding.sharded(docs).collect()
    assert len({(r.shard, r.slot) for r in found}) == 100
    assert set(Counter(r.shard for r in found).values()) <= {4, 5}


def test_one_more_shard_moves_few_documents():
    counts = {p: 10 for p in range(0, sharding.POSITIONS, 3)}

    def owners(shards):
        return {(position, place): shard for position, start, end, shard, _ in sharding.deal(counts, shards)
                for place in range(start, end + 1)}

    before, after = owners(24), owners(25)
    moved = sum(after[k] != s for k, s in before.items()) / len(before)
    assert len(before) == sum(counts.values()) and 1 / 25 <= moved < 0.3


def test_rows_are_ranked_in_order_over_all_tasks(spark):
    rows = spark.createDataFrame([(i * 7919 % 1000,) for i in range(1000)], "v int").repartition(9)
    assert all(r.v == r.place for r in tables.ranked(rows, [F.col("v")], "place").collect())
