"""Page sequences typical of visits that reach checkout but leave without an order.

A path is a list of URLs that a visit views in this order, with any others in between. Longer paths
are counted only where they continue frequent shorter ones, since no path is more frequent than a
part of it.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions.numeric import ratio
from storelens.plans.facts import FUNNEL_STEPS, session_step_flags

LEAST_PERCENT = 5
LEAST_LEAVERS = 5
LONGEST_PATH = 4

# Visits with more page views than this are shortened before they are put together.
LONG_VISIT = 100

_PATHS = pa.schema([("path", pa.list_(pa.string())), ("leavers", pa.int64()), ("buyers", pa.int64())])


def without_repeats(urls: list[str], longest: int = LONGEST_PATH) -> list[str]:
    """`urls` without the views that add no new path of up to `longest` URLs.

    What stays contains the same paths, also when joined to what came before and after. Its length
    depends on the number of different URLs, not on that of views.
    """
    growing: set[tuple[str, ...]] = {()}  # paths that can be continued
    full: set[tuple[str, ...]] = set()
    tried: dict[str, int] = {}  # how many of them there were when the URL last came
    kept = []
    for url in urls:
        if tried.get(url) == len(growing):
            continue
        tried[url] = len(growing)
        new = {(*path, url) for path in growing} - growing - full
        if new:
            kept.append(url)
            growing |= {path for path in new if len(path) < longest}
            full |= {path for path in new if len(path) == longest}
    return kept


def paths_within(urls: list[str], length: int, frequent: set[tuple[str, ...]]) -> Iterator[tuple[str, ...]]:
    """The different paths of `length` URLs whose shorter beginnings, and end one URL shorter, are `frequent`."""
    places = defaultdict(list)
    for at, url in enumerate(urls):
        places[url].append(at)
    ends = {(): -1}  # where each path is first complete
    for size in range(1, length + 1):
        longer = {}
        for path, end in ends.items():
            for url, at in places.items():
                new = (*path, url)
                if (new if size < length else new[1:]) in frequent and at[-1] > end:
                    longer[new] = at[bisect_right(at, end)]
        ends = longer
    return iter(ends)


def _shortened(urls: Column) -> Column:
    @F.arrow_udf("array<string>")
    def shorten(lists: pa.Array) -> pa.Array:
        return pa.array([x and without_repeats(x) for x in lists.to_pylist()], pa.list_(pa.string()))

    return F.coalesce(shorten(F.when(F.size(urls) > LONG_VISIT, urls)), urls)


def _stored(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def checkout_exit_paths(pageviews: DataFrame, orders: DataFrame, folder: str) -> DataFrame:
    """Paths of two to four URLs that at least 5% of all leavers contain (and 5 of them), with the buyers that do.

    Leavers reached checkout and have no order, buyers have one. Repeated page views count once.
    `folder` must not exist yet; it keeps the visits found and their page sequences, each different
    one once with its number of visits.

    A visit is put together from its hours, each shortened first, so that one session with a large
    part of all page views never meets in one task.
    """
    spark = pageviews.sparkSession
    session = "website_session_id"
    bought = orders.select(session).distinct().withColumn("buyer", F.lit(1))
    reached = session_step_flags(pageviews, {"checkout": FUNNEL_STEPS["checkout"]}).where("reached_checkout = 1")
    visits = _stored(reached.join(bought, session, "left").select(session, F.coalesce("buyer", F.lit(0)).alias("buyer")), f"{folder}/visits")
    leavers = visits.where("buyer = 0")
    needed = max(LEAST_LEAVERS, -(-leavers.count() * LEAST_PERCENT // 100))

    # At most 20 times as many URLs as a leaver sees on average.
    seen = pageviews.select(session, "pageview_url").distinct().join(leavers, session)
    common = _stored(seen.groupBy("pageview_url").count().where(F.col("count") >= needed).select("pageview_url"), f"{folder}/urls")
    frequent = {(r["pageview_url"],) for r in common.collect()}

    view = F.struct("created_at", "website_pageview_id", "pageview_url")
    hours = (
        pageviews.join(F.broadcast(common), "pageview_url")
        .groupBy(session, F.date_trunc("hour", "created_at").alias("hour"))
        .agg(F.array_sort(F.collect_set(view))["pageview_url"].alias("urls"))
        .select(session, "hour", _shortened(F.col("urls")).alias("urls"))
    )
    whole = hours.join(visits, session).groupBy(session, "buyer").agg(F.array_sort(F.collect_list(F.struct("hour", "urls")))["urls"].alias("urls"))
    sequences = _stored(
        whole.select("buyer", _shortened(F.flatten("urls")).alias("urls"))
        .groupBy("urls")
        .agg(F.count_if(F.col("buyer") == 0).alias("leavers"), F.count_if(F.col("buyer") == 1).alias("buyers")),
        f"{folder}/sequences",
    )

    found = []
    for length in range(2, LONGEST_PATH + 1):
        counted = sequences.mapInArrow(_counter(length, frequent), "path array<string>, leavers long, buyers long")
        paths = counted.groupBy("path").agg(F.sum("leavers").alias("leavers"), F.sum("buyers").alias("buyers"))
        found.append(_stored(paths.where(F.col("leavers") >= needed), f"{folder}/paths-{length}"))
        frequent |= {tuple(r["path"]) for r in found[-1].select("path").collect()}
    paths = spark.read.schema(found[0].schema).parquet(*[f"{folder}/paths-{n}" for n in range(2, LONGEST_PATH + 1)])
    return paths.withColumn("leave_rate", ratio("leavers", F.col("leavers") + F.col("buyers")))


def _counter(length: int, frequent: set[tuple[str, ...]]):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each batch's paths, summed before they are sent on."""
        for batch in batches:
            leavers, buyers = Counter(), Counter()
            for row in batch.to_pylist():
                for path in paths_within(row["urls"], length, frequent):
                    leavers[path] += row["leavers"]
                    buyers[path] += row["buyers"]
            columns = [list(map(list, leavers)), list(leavers.values()), [buyers[p] for p in leavers]]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _PATHS)], schema=_PATHS)

    return count
