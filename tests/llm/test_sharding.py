"""Shuffled shards: whole, gapless, steady and random."""

from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from storelens.llm import sharding
from storelens.llm.sharding import fisher_yates, shard_of, shuffle_into_shards


def test_every_row_has_one_place(spark):
    rows = [(i, f"text {i}", 1) for i in range(500)] + [(7, "hot", 2)] * 700 + [(None, None, 3), (None, "", 4), (9, "é" * 300_000, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot int").withColumnRenamed("slot", "kind")
    for size in (1 << 12, 1 << 25):
        out = shuffle_into_shards(docs.withColumn("slot", F.lit("old")), 4, bucket_bytes=size)
        found = out.collect()
        assert sorted(map(repr, [(r["doc_id"], r["text"], r["kind"]) for r in found])) == sorted(map(repr, rows))
        slots, shards = defaultdict(list), defaultdict(set)
        for r in found:
            slots[r["shard"]].append(r["slot"])
            shards[r["doc_id"]].add(r["shard"])
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
        assert all(len(s) == 1 for s in shards.values())


def test_one_more_shard_only_takes_over(spark):
    ids = spark.range(20_000).select(shard_of(F.col("id"), 16).alias("a"), shard_of(F.col("id"), 17).alias("b"))
    moved = ids.where("a <> b")
    assert moved.where("b <> 16").count() == 0
    assert abs(moved.count() - 20_000 / 17) < 200


def test_reruns_agree_and_order_is_random(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("same").alias("text"))
    once = {r["doc_id"]: (r["shard"], r["slot"]) for r in shuffle_into_shards(docs, 2).collect()}
    assert once == {r["doc_id"]: (r["shard"], r["slot"]) for r in shuffle_into_shards(docs.repartition(5), 2).collect()}
    first = sorted((slot, i) for i, (shard, slot) in once.items() if shard == 0)
    assert abs(np.corrcoef(np.array(first).T)[0, 1]) < 0.1
    counts = np.zeros((4, 4))
    random = np.random.default_rng(1)
    for _ in range(8000):
        counts[np.arange(4), fisher_yates(4, random)] += 1
    assert np.abs(counts - 2000).max() < 200


def test_a_bucket_leaves_its_task_in_small_batches(spark, monkeypatch):
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), F.col("id").cast("int") % 50).alias("text"))
    places = lambda: sorted(map(tuple, shuffle_into_shards(docs, 2).collect()))
    whole = places()
    monkeypatch.setattr(sharding, "BATCH_BYTES", 1000)
    assert places() == whole


def test_empty_table(spark):
    assert shuffle_into_shards(spark.createDataFrame([], "doc_id long, text string"), 3).count() == 0
