"""Near-duplicate documents by SimHash fingerprints, linked exactly with vantage-point trees.

A fingerprint condenses a text's word shingles to 64 bits; similar texts differ in few bits. To
find all pairs within a few bits, a tree splits the fingerprints by their distance to vantage
points. By the triangle inequality, two close fingerprints have nearly equal distances to any
point, so only those near a boundary are looked up on both sides of it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.storage import spare_name, stored
from storelens.llm.words import pieces, split_words

SHINGLE_WORDS = 3
MOST_BITS = 3
HASH_SEED = 42
# Fingerprints near a boundary are copied to both of its sides, so shards are as large as a task can
# search. Only up to FEWEST_SHARDS are smaller, to keep more tasks busy.
SHARD_FINGERPRINTS = 2_000_000
SMALL_SHARD_FINGERPRINTS = 50_000
FEWEST_SHARDS = 8
# Fingerprints sampled to place the vantage points: so many in all, and so many per shard.
SAMPLED_FINGERPRINTS = 20_000
SAMPLED_PER_SHARD = 100
_LEAF = 256


def fingerprints(texts: pa.StringArray, shingle: int = SHINGLE_WORDS) -> np.ndarray:
    """The SimHash of each text: a bit is set if over half of the shingles' hashes have it set."""
    coded = split_words(texts)
    lengths, starts = coded.lengths, coded.starts
    words = coded.vocabulary.take(pa.array(coded.codes)).cast(pa.binary())
    sizes = np.diff(np.frombuffer(words.buffers()[1], np.int32)[: len(words) + 1])
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), b" ")[0].as_py()
    begins = np.cumsum(sizes + 1) - sizes - 1
    ends = begins + sizes

    # A text with fewer words than a shingle has one shingle of all its words.
    shingles = np.where(lengths > 0, np.maximum(lengths - shingle + 1, 1), 0)
    firsts = np.arange(int(shingles.sum())) - np.repeat(np.cumsum(shingles) - shingles, shingles) + np.repeat(starts[:-1], shingles)
    lasts = np.minimum(firsts + shingle, np.repeat(starts[1:], shingles)) - 1
    hash64 = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (hash64(joined[a:b], HASH_SEED) for a, b in zip(begins[firsts].tolist(), ends[lasts].tolist())), np.uint64, len(firsts)
    )

    # Eight byte-wide counters share a 64-bit word; groups of up to 255 hashes can't overflow them.
    groups = -(-shingles // 255)
    first_group = np.cumsum(groups) - groups
    nth = np.arange(int(groups.sum())) - np.repeat(first_group, groups)
    group_starts = np.repeat(np.cumsum(shingles) - shingles, groups) + 255 * nth
    result = np.zeros(len(texts), np.uint64)
    full = np.flatnonzero(shingles)
    if not len(full):
        return result
    for bit in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & np.uint64(0x0101010101010101), group_starts)
        counts = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 8).astype(np.int64), first_group[full], axis=0)
        for byte in range(8):
            set_bit = 2 * counts[:, byte] > shingles[full]
            result[full] |= set_bit.astype(np.uint64) << np.uint64(8 * byte + bit)
    return result


def simhash(shingle: int = SHINGLE_WORDS):
    """A column function from text to its fingerprint, as a signed 64-bit integer."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [fingerprints(piece, shingle) for piece in pieces(texts)]
            yield pa.array(np.concatenate(found or [np.empty(0, np.uint64)]).view(np.int64))

    return F.arrow_udf(run, "long").asNondeterministic()


@dataclass
class Split:
    """Fingerprints up to `radius` bits from `point` lie on the near side."""

    point: np.uint64
    radius: int
    near: Split | int
    far: Split | int


def _choose_split(values: np.ndarray, random: np.random.Generator) -> tuple[np.uint64, np.ndarray, int]:
    """The vantage point, of a few, whose distances spread most; distances; middle distance."""
    points = random.choice(values, min(8, len(values)), replace=False)
    distances = np.bitwise_count(values[:, None] ^ points[None, :]).astype(np.int16)
    best = int(distances.std(axis=0).argmax())
    return points[best], distances[:, best], int(np.median(distances[:, best]))


def plant_tree(sample: np.ndarray, leaves: int, seed: int = 0) -> Split | int:
    """A tree whose leaves, numbered from 0, split the sample evenly into at least `leaves`."""
    random, count = np.random.default_rng(seed), 0

    def grow(values: np.ndarray, wanted: int) -> Split | int:
        nonlocal count
        if wanted > 1 and len(values) > 1:
            point, distance, radius = _choose_split(values, random)
            near = distance <= radius
            if not near.all():
                return Split(point, radius, grow(values[near], wanted - wanted // 2), grow(values[~near], wanted // 2))
        count += 1
        return count - 1

    return grow(sample, leaves)


def place(tree: Split | int, values: np.ndarray, reach: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(leaf, indexes, whether the leaf is their own) of all leaves within `reach` of each value."""
    todo = [(tree, np.arange(len(values)), np.ones(len(values), bool))]
    while todo:
        at, rows, own = todo.pop()
        if not len(rows):
            continue
        if not isinstance(at, Split):
            yield at, rows, own
            continue
        distance = np.bitwise_count(values[rows] ^ at.point).astype(np.int16)
        near, far = distance <= at.radius + reach, distance > at.radius - reach
        inside = distance <= at.radius
        todo += [(at.near, rows[near], (own & inside)[near]), (at.far, rows[far], (own & ~inside)[far])]


def _group(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the groups that the links a-b join; each group is labelled by its smallest member."""
    while True:
        one, two = labels[a], labels[b]
        apart = one != two
        if not apart.any():
            return labels
        a, b, one, two = a[apart], b[apart], one[apart], two[apart]
        np.minimum.at(labels, np.maximum(one, two), np.minimum(one, two))
        while (labels[labels] != labels).any():
            labels = labels[labels]


def link_values(values: np.ndarray, own: np.ndarray, reach: int, seed: int = 0) -> np.ndarray:
    """The smallest index reachable over links between an own value and any other, per value.

    Recursive vantage-point search: small leaves are compared in full, and what they link is
    merged at once, so memory follows the number of values, not of close pairs.
    """
    labels, random = np.arange(len(values)), np.random.default_rng(seed)
    todo = [(np.flatnonzero(own), np.arange(len(values)))]
    while todo:
        points, seekers = todo.pop()
        if not len(points) or not len(seekers):
            continue
        if len(points) > _LEAF:
            point, distance, radius = _choose_split(values[points], random)
            near = distance <= radius
            if not near.all():
                away = np.bitwise_count(values[seekers] ^ point).astype(np.int16)
                todo += [(points[near], seekers[away <= radius + reach]), (points[~near], seekers[away > radius - reach])]
                continue
        for block in range(0, len(points), _LEAF):
            some = points[block : block + _LEAF]
            for part in range(0, len(seekers), 1 << 14):
                others = seekers[part : part + (1 << 14)]
                i, j = np.nonzero(np.bitwise_count(values[some][:, None] ^ values[others][None, :]) <= reach)
                labels = _group(labels, some[i], others[j])
    return labels


def shards_for(count: int) -> int:
    """How many shards `count` fingerprints are searched in."""
    return max(min(-(-count // SMALL_SHARD_FINGERPRINTS), FEWEST_SHARDS), -(-count // SHARD_FINGERPRINTS))


def link_fingerprints(prints: DataFrame, most_bits: int = MOST_BITS, seed: int = 0) -> DataFrame:
    """Links (a, b) that join all fingerprints at most `most_bits` bits apart, at most one per value and shard.

    `prints` holds distinct fingerprints in a column `fingerprint`. The links span every group of
    close fingerprints but leave out pairs that others already join.
    """
    count = prints.count()
    shards = shards_for(count)
    sampled = max(SAMPLED_FINGERPRINTS, SAMPLED_PER_SHARD * shards)
    sample = prints.orderBy(F.xxhash64("fingerprint")).limit(sampled).toArrow()
    tree = plant_tree(sample.column(0).to_numpy().view(np.uint64), shards, seed)

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy()
            for leaf, rows, own in place(tree, values.view(np.uint64), most_bits):
                columns = [pa.array(np.full(len(rows), leaf, np.int32)), pa.array(values[rows]), pa.array(own)]
                yield pa.RecordBatch.from_arrays(columns, ["leaf", "fingerprint", "own"])

    def link(shard: pa.Table) -> pa.Table:
        values = shard["fingerprint"].to_numpy()
        order = np.argsort(values)
        values, own = values[order], shard["own"].to_numpy()[order]
        labels = link_values(values.view(np.uint64), own, most_bits, seed)
        linked = np.flatnonzero(labels != np.arange(len(labels)))
        return pa.table({"a": values[linked], "b": values[labels[linked]]})

    placed = prints.mapInArrow(scatter, "leaf int, fingerprint long, own boolean")
    return placed.groupBy("leaf").applyInArrow(link, "a long, b long")


def connect(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node: the smallest node that it reaches.

    Each round points all neighbours of a node at the smallest among them, first the larger ones,
    then the smaller ones, until nothing changes. Rounds grow with the logarithm of a group's
    extent. Every round's links are written out, so a lost executor costs one round at most.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", "m"))
        links = stored(small.where("a <> b").distinct(), "links")
        now = tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        state = now


def _rooted_groups(
    docs: DataFrame, root: str, doc_id: str, text: str, shingle: int = SHINGLE_WORDS, most_bits: int = MOST_BITS
) -> DataFrame:
    """The rows of find_groups, with the fingerprint that stands for their group in the column `root`."""
    prints = stored(docs.withColumn("fingerprint", simhash(shingle)(text)).drop(text, "component_id"), "fingerprints")
    smallest = stored(prints.groupBy("fingerprint").agg(F.min(doc_id).alias("_id")), "distinct-fingerprints")
    roots = stored(connect(link_fingerprints(smallest.select("fingerprint"), most_bits)), "groups")
    grouped = smallest.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "_id", F.coalesce("root", "fingerprint").alias(root)
    )
    ids = grouped.groupBy(root).agg(F.min("_id").alias("component_id"))
    return prints.join(grouped.drop("_id").join(ids, root), "fingerprint")


def find_groups(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE_WORDS, most_bits: int = MOST_BITS
) -> DataFrame:
    """All rows without the text, with `fingerprint` and `component_id`, the smallest id of their group.

    Texts are split at white space, A-Z in lower case. Two documents are linked if their
    fingerprints differ in at most `most_bits` bits, and a group is all that links reach. Null and
    empty texts have fingerprint 0 and are linked like any other. Repeated rows stay, in one group.
    Null ids are left out of the smallest id; a group of null ids only has a null component.
    """
    root = spare_name(docs, "_root")
    return _rooted_groups(docs, root, doc_id, text, shingle, most_bits).drop(root)


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """One document of each group of near duplicates, with all its columns: that with the smallest id.

    Of a group's rows that share this id, one stays; rows without an id come last. Unrelated texts
    are all kept, even under the same id.
    """
    names = docs.columns
    row = spare_name(docs, "_row")
    numbered = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    slim = numbered.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.col(row).alias("row"))
    rank = F.struct(F.col("id").isNull().alias("none"), "id", "row")
    kept = _rooted_groups(slim, "group", "id", "text", **options).groupBy("group").agg(F.min(rank).alias("r"))
    return numbered.join(kept.select(F.col("r.row").alias(row)), row, "left_semi").select(*names)
