"""Mixing sources to target weights, when a document can belong to several sources.

Documents are summed by membership pattern (the set of sources they belong to). A minimum-cost
flow then routes the patterns' words to the sources' quotas. Using words a second or third time
costs more each time, so repeats are spread evenly and come last. Within a pattern, all
documents are taken as often as the flow covers them whole, and a seeded choice of documents is
taken once more for the rest.
"""

from __future__ import annotations

import heapq
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.llm.storage import small_table, spare_name, stored

# The seeded order of a pattern is cut into slices by the first bits of a 64-bit hash; only one
# slice is then sorted to find the exact place where the pattern's extra words run out.
SLICE_BITS = 12
# Size classes per power of two from which single documents are picked to close the last gap.
FILL_CLASSES = 8
_PATTERN = pa.list_(pa.struct([("no", pa.bool_()), ("s", pa.string())]))


def share_out(sizes: dict, weights: dict, total: float, most: float) -> dict:
    """Targets that split `total` by weight, none above `most` times the source's size.

    What a capped source cannot take is shared again by weight among the others. If all are
    capped, less than `total` is given out.
    """
    targets, open_sources, left = {}, set(sizes), float(total)
    while open_sources:
        weight = sum(weights[s] for s in open_sources)
        if not weight:
            return targets | dict.fromkeys(open_sources, 0.0)
        full = {s for s in open_sources if left * weights[s] / weight > most * sizes[s]}
        if not full:
            return targets | {s: left * weights[s] / weight for s in open_sources}
        targets |= {s: float(most * sizes[s]) for s in full}
        left -= sum(targets[s] for s in full)
        open_sources -= full
    return targets


def route_capacity(patterns: dict[tuple, int], quotas: dict, most: int) -> dict[tuple, int]:
    """Words to take from each pattern so that the sources' quotas fill at the least cost.

    The r-th use of a pattern's words costs r - 1. Solved by successive shortest augmenting
    paths; the graph has one node per pattern and source, whatever the number of documents.
    """
    names = ["start", "end", *(("p", p) for p in patterns), *(("s", s) for s in quotas)]
    node = {name: i for i, name in enumerate(names)}
    edges: list[list] = []  # to, room, cost; edge i ^ 1 runs the other way
    leaving = defaultdict(list)

    def connect(a, b, room: int, cost: int) -> None:
        for x, y, r, c in ((a, b, room, cost), (b, a, 0, -cost)):
            leaving[node[x]].append(len(edges))
            edges.append([node[y], r, c])

    for pattern, size in patterns.items():
        for use in range(most):
            connect("start", ("p", pattern), size, use)
        for source in pattern:
            if source in quotas:
                connect(("p", pattern), ("s", source), most * size, 0)
    for source, quota in quotas.items():
        connect(("s", source), "end", round(quota), 0)

    potential = [0] * len(names)
    while True:
        distance, came = {0: 0}, {}
        queue = [(0, 0)]
        while queue:
            d, at = heapq.heappop(queue)
            if d > distance[at]:
                continue
            for e in leaving[at]:
                to, room, cost = edges[e]
                new = d + cost + potential[at] - potential[to]
                if room and new < distance.get(to, np.inf):
                    distance[to], came[to] = new, e
                    heapq.heappush(queue, (new, to))
        if 1 not in distance:
            break
        far = max(distance.values())
        potential = [p + distance.get(i, far) for i, p in enumerate(potential)]
        path, at = [], 1
        while at:
            path.append(came[at])
            at = edges[came[at] ^ 1][0]
        amount = min(edges[e][1] for e in path)
        for e in path:
            edges[e][1] -= amount
            edges[e ^ 1][1] += amount
    taken = dict.fromkeys(patterns, 0)
    for pattern in patterns:
        for e in leaving[node["p", pattern]]:
            if edges[e][0] == 0:  # the way back to the start holds what flowed in
                taken[pattern] += edges[e][1]
    return taken


def _fill(gap: int, sizes: np.ndarray) -> list[int]:
    """Documents, largest first, that fit into `gap`, and one more if that comes nearer to it."""
    chosen = []
    for i in np.argsort(-sizes, kind="stable"):
        if sizes[i] <= gap:
            chosen.append(int(i))
            gap -= int(sizes[i])
    over = [int(i) for i in range(len(sizes)) if i not in chosen and sizes[i] < 2 * gap]
    return chosen + sorted(over, key=lambda i: sizes[i])[:1]


def mix_sources(
    docs: DataFrame, sources: str, size: str, weights: dict | None = None, most: int = 3, seed: int = 0,
    keys: tuple[str, ...] = ("doc_id",),
) -> tuple[DataFrame, dict, dict]:
    """All documents with `copies`, how often the mix takes each; the sources' sizes and targets.

    `sources` names an array column with the document's sources (null is a source of its own),
    `size` a column with its length in words (null counts as 0). The mix is as long as all
    documents together and shared out by `weights` (default: 1, 2, 3 and so on again over the
    sources in code point order, null last), but no document is taken more than `most` times.

    `keys` seed the choice; rows equal in all keys are taken or left together. An empty table
    gives an empty mix. The number of sources and patterns must fit in the driver's memory; the
    number of documents need not. `copies` replaces a column of that name.
    """
    held = F.coalesce(F.col(sources), F.array().cast("array<string>"))
    pattern = F.array_sort(F.array_distinct(F.transform(held, lambda s: F.struct(s.isNull().alias("no"), s.alias("s")))))
    order = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])
    below = 64 - SLICE_BITS
    slim = stored(
        docs.select(
            pattern.alias("pattern"), F.coalesce(F.col(size), F.lit(0)).cast("long").alias("words"), order.alias("at")
        ).withColumn("slice", F.shiftright("at", below).cast("int")),
        "mix-sizes",
    )
    slices = stored(slim.groupBy("pattern", "slice").agg(F.sum("words").alias("words")), "mix-slices")
    name = lambda p: tuple(x["s"] for x in p)
    totals = {name(r["pattern"]): r["words"] for r in slices.groupBy("pattern").agg(F.sum("words").alias("words")).collect()}

    by_name = sorted({s for p in totals for s in p}, key=lambda s: (s is None, s or ""))
    weights = weights or {s: 1 + i % 3 for i, s in enumerate(by_name)}
    sizes = {s: sum(n for p, n in totals.items() if s in p) for s in by_name}
    targets = share_out(sizes, {s: weights.get(s, 0) for s in by_name}, sum(totals.values()), most)
    routed = route_capacity(totals, targets, most)

    # How often each pattern is taken whole, and how many words of it once more.
    spark = docs.sparkSession
    listed = lambda p: [{"no": s is None, "s": s} for s in p]
    plan = {p: divmod(routed[p], n) if n else (0, 0) for p, n in totals.items()}
    rests = F.broadcast(
        small_table(
            spark,
            [{"pattern": listed(p), "rest": rest} for p, (_, rest) in plan.items()],
            pa.schema([("pattern", _PATTERN), ("rest", pa.int64())]),
        )
    )
    in_order = Window.partitionBy("pattern").orderBy("slice")
    cuts = (
        slices.join(rests.where("rest > 0"), "pattern")
        .withColumn("before", F.sum("words").over(in_order) - F.col("words"))
        .where((F.col("before") <= F.col("rest")) & (F.col("before") + F.col("words") > F.col("rest")))
        .select("pattern", F.col("slice").alias("cut"), (F.col("rest") - F.col("before")).alias("gap"))
    )
    # Only the cut slice of each pattern is put in order.
    inside = (
        slim.join(F.broadcast(cuts), "pattern")
        .where(F.col("slice") == F.col("cut"))
        .withColumn("through", F.sum("words").over(Window.partitionBy("pattern").orderBy("at")))
        .groupBy("pattern", "cut", "gap")
        .agg(
            F.max(F.when(F.col("through") <= F.col("gap"), F.struct("at", "through"))).alias("last"),
        )
    )
    ends = {name(r["pattern"]): r for r in inside.collect()}
    last_taken = {
        p: (r["last"]["at"] if r["last"] else (r["cut"] << below) - 1, r["gap"] - (r["last"]["through"] if r["last"] else 0))
        for p, r in ends.items()
    }

    # Single documents from behind the cut close what is left of the gap.
    marks = F.broadcast(
        small_table(
            spark,
            [{"pattern": listed(p), "last": max(at, -(1 << 63)), "gap": gap} for p, (at, gap) in last_taken.items()],
            pa.schema([("pattern", _PATTERN), ("last", pa.int64()), ("gap", pa.int64())]),
        )
    )
    spare = (
        slim.join(marks, "pattern")
        .where((F.col("at") > F.col("last")) & (F.col("words") > 0) & (F.col("words") < 2 * F.col("gap")))
        .groupBy("pattern", "at").agg(F.sum("words").alias("words"))
        .groupBy("pattern", F.floor(F.log2("words") * FILL_CLASSES).alias("class"))
        .agg(F.min(F.struct("at", "words")).alias("doc"))
        .collect()
    )
    spares = defaultdict(list)
    for r in spare:
        spares[name(r["pattern"])].append((r["doc"]["at"], r["doc"]["words"]))
    extra = {
        p: [sorted(found)[i][0] for i in _fill(last_taken[p][1], np.array([w for _, w in sorted(found)]))]
        for p, found in spares.items()
    }
    choice = F.broadcast(
        small_table(
            spark,
            [
                # A pattern without a cut has nothing to take once more.
                {"pattern": listed(p), "whole": whole, "last": max(last_taken.get(p, (-(1 << 63), 0))[0], -(1 << 63)), "extra": extra.get(p, [])}
                for p, (whole, _) in plan.items()
            ],
            pa.schema([("pattern", _PATTERN), ("whole", pa.int32()), ("last", pa.int64()), ("extra", pa.list_(pa.int64()))]),
        )
    )
    mine, its = spare_name(docs, "_document"), spare_name(docs, "_choice")
    at, last = F.col(f"{mine}.at"), F.col(f"{its}.last")
    once_more = (at <= last) & (last > -(1 << 63)) | F.array_contains(f"{its}.extra", at)
    mixed = (
        docs.withColumn(mine, F.struct(pattern.alias("pattern"), order.alias("at")))
        .join(choice.select(F.struct("*").alias(its)), F.col(f"{mine}.pattern") == F.col(f"{its}.pattern"))
        .withColumn("copies", F.col(f"{its}.whole") + once_more.cast("int"))
        .drop(mine, its)
    )
    return mixed, sizes, targets
