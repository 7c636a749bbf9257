"""The stages on a small corpus made up for this test."""

import random

import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def folder(spark, documents, tmp_path_factory):
    rng = random.Random(9)
    root = str(tmp_path_factory.mktemp("tables"))

    def prose(count):
        return " ".join(f"{rng.choice('bcdfgl')}{rng.choice('aeiou')}{rng.choice('mnrst')}{rng.randrange(90)}" for _ in range(count))

    item = prose(40)
    rows = [(i, prose(120), "en", "ab"[i % 2]) for i in range(200)]
    rows += [(200 + i, " ".join(w.upper() + "$$$" for w in prose(80).split()), "en", "a") for i in range(60)]
    rows += [(300 + i, rows[i][1], "en", "b") for i in range(20)]
    rows += [(400 + i, f"{prose(60)} {item} {prose(60)}", "en", "a") for i in range(5)]
    rows += [(None, None, None, None), (500, "", "en", "a")]
    documents(rows).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, int(i < 200)) for i in range(260)], "doc_id long, quality int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_each_stage_takes_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = corpus_pipeline.saved(stage(spark, docs, folder), "test-stage")
        assert docs.columns == columns
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    good, single, clean, mixed = kept
    assert not good & set(range(200, 260)) and set(range(200)) | set(range(300, 320)) | set(range(400, 405)) <= good
    assert not single & set(range(300, 320)) and set(range(200)) <= single
    assert not clean & set(range(400, 405)) and set(range(200)) <= clean
    assert mixed < clean


def test_run_returns_sharded_documents(spark, folder):
    out = corpus_pipeline.run(spark, folder)
    rows = out.collect()
    assert out.columns[-2:] == ["shard", "slot"] and len({(r.shard, r.slot) for r in rows}) == len(rows) > 100
