"""Shuffling a corpus of any size into shards, in two passes.

The first pass scatters the documents by seeded hashes into shards, and within each into buckets
small enough for one task's memory. The second shuffles each bucket in memory (Fisher-Yates) and
writes it. Read bucket by bucket, a shard is then in uniformly random order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.llm.storage import small_table, spare_name, stored

BUCKET_BYTES = 32 << 20
# Shuffled rows leave a task in batches of about this size, so it holds no shuffled copy of the whole bucket.
BATCH_BYTES = 2 << 20


def shard_of(key: Column, shards: int, seed: int = 0) -> Column:
    """The shard from 0 to `shards` - 1 with the highest seeded hash of key and shard number.

    One more shard takes over the keys that it now wins; no other key moves.
    """
    marks = F.array(*[F.xxhash64(F.lit(seed), F.lit(n), key) for n in range(shards)])
    return (F.array_position(marks, F.array_max(marks)) - 1).cast("int")


def fisher_yates(count: int, random: np.random.Generator) -> np.ndarray:
    """A uniformly random order of `count` things: each place swaps with one not yet fixed."""
    order = list(range(count))
    picks = random.integers(0, np.arange(1, count + 1)).tolist()
    for i in range(count - 1, 0, -1):
        j = picks[i]
        order[i], order[j] = order[j], order[i]
    return np.array(order, np.int64)


def shuffle_into_shards(
    docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text", seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """All rows, written in shuffled order, with `shard` and `slot` (the place in the shard, from 0).

    The key and the number of shards alone decide the shard. Rows with the same key share one;
    a null key is a key as well. A bucket that repeated keys would overfill is spread over further
    buckets by row, so a key may hold any share of all rows. Reruns give the same order unless
    rows are spread so or are equal in key and text. `shard` and `slot` replace columns so named.
    """
    size = F.coalesce(F.octet_length(text), F.lit(0)) + 64
    docs = docs.drop("shard", "slot")
    bucket, place, parts_of = (spare_name(docs, name) for name in ("_bucket", "_place", "_parts"))
    names = docs.columns
    docs = docs.withColumn("shard", shard_of(F.col(key), shards, seed))
    total = docs.agg(F.sum(size)).first()[0] or 0
    buckets = max(1, -(-total // (shards * bucket_bytes)))
    docs = docs.withColumn(bucket, F.pmod(F.xxhash64(F.lit(seed + 1), key), F.lit(buckets)))

    # Buckets that repeated keys overfill; hashes fill the others evenly.
    full = docs.groupBy("shard", F.col(bucket).alias("bucket")).agg(F.sum(size).alias("bytes")).where(F.col("bytes") > 4 * bucket_bytes)
    parts = {(r["shard"], r["bucket"]): -(-r["bytes"] // bucket_bytes) for r in full.collect()}
    if parts:
        spread = small_table(
            docs.sparkSession,
            [{"shard": shard, bucket: b, parts_of: n} for (shard, b), n in parts.items()],
            pa.schema([("shard", pa.int32()), (bucket, pa.int64()), (parts_of, pa.int64())]),
        )
        part = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.coalesce(parts_of, F.lit(1)))
        docs = docs.join(F.broadcast(spread), ["shard", bucket], "left").withColumn(
            bucket, F.col(bucket) + F.lit(buckets) * part
        ).drop(parts_of)

    def shuffle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches).combine_chunks()
        where = [rows["shard"][0].as_py(), rows[bucket][0].as_py()]
        # Rows arrive in any order; sorting first makes the shuffle depend on the seed alone.
        order = pc.sort_indices(rows, [(key, "ascending"), (text, "ascending")])
        order = order.take(pa.array(fisher_yates(len(rows), np.random.default_rng([seed, *where]))))
        at, step = rows.schema.get_field_index(place), max(1, len(rows) * BATCH_BYTES // max(1, rows.nbytes))
        for start in range(0, len(rows), step):
            some = rows.take(order.slice(start, step))
            places = pa.array(np.arange(start, start + len(some)), pa.int64())
            yield from some.set_column(at, place, places).to_batches()

    placed = docs.withColumn(place, F.lit(0).cast("long"))
    written = stored(placed.groupBy("shard", bucket).applyInArrow(shuffle, placed.schema), "shards")
    sizes = written.groupBy("shard", F.col(bucket).alias("bucket")).agg(F.count(F.lit(1)).alias("rows"))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("shard", "bucket", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"))
    # One small row per bucket. Once written, its size is known, and Spark broadcasts it if it is small.
    offsets = stored(offsets, "shard-offsets").alias("start")
    same = (F.col("rows.shard") == F.col("start.shard")) & (F.col(f"rows.{bucket}") == F.col("start.bucket"))
    slot = (F.col("start.offset") + F.col(f"rows.{place}")).alias("slot")
    return written.alias("rows").join(offsets, same).select(*[F.col(f"rows.`{c}`") for c in names], "rows.shard", slot)
