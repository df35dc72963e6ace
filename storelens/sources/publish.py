"""Publishing cleaned tables for analysis: to a folder, a catalog, or a relational database.

Each table is replaced whole (overwrite), never appended to, so rerunning a load that stopped
half way leaves the same tables as a clean run. The returned report reads the written tables
back, so its row counts describe what was stored rather than what was meant to be.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

HELPER_COLUMNS: tuple[str, ...] = ("month",)
# Tables written at the same time. Each write is its own Spark job; running a few together
# keeps the cluster busy when a table is too small to fill it on its own.
DEFAULT_CONCURRENT_WRITES = 4


def run_concurrently(actions: Sequence[Callable[[], None]], max_workers: int = DEFAULT_CONCURRENT_WRITES) -> None:
    """Run independent Spark actions from a few driver threads; re-raise the first failure."""
    if max_workers <= 1 or len(actions) <= 1:
        for action in actions:
            action()
        return
    with ThreadPoolExecutor(max_workers=min(max_workers, len(actions))) as pool:
        for future in [pool.submit(a) for a in actions]:
            future.result()


def _report(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _count(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")


def publish_tables(
    tables: Mapping[str, DataFrame],
    target: str,
    drop: Sequence[str] = HELPER_COLUMNS,
    fmt: str = "parquet",
    catalog: bool = False,
    partition_by: Mapping[str, Sequence[str]] | None = None,
    concurrent_writes: int = DEFAULT_CONCURRENT_WRITES,
) -> DataFrame:
    """Write each table, replacing what was there, and return table_name, row_count read back.

    With `catalog=False`, `target` is a folder and each table goes to `<target>/<name>`; with
    `catalog=True`, `target` is a database and each table is saved as `<target>.<name>`.
    Helper columns in `drop` are removed if present. `partition_by` optionally names partition
    columns per table, so later scans can prune by them.
    """
    if not tables:
        raise ValueError("no tables to publish")
    spark: SparkSession = next(iter(tables.values())).sparkSession

    def write(name: str, df: DataFrame) -> Callable[[], None]:
        out = df.drop(*[c for c in drop if c in df.columns])
        writer = out.write.mode("overwrite").format(fmt)
        if partition_by and partition_by.get(name):
            writer = writer.partitionBy(*partition_by[name])
        if catalog:
            return lambda: writer.saveAsTable(f"{target}.{name}")
        return lambda: writer.save(f"{target.rstrip('/')}/{name}")

    run_concurrently([write(name, df) for name, df in tables.items()], concurrent_writes)
    if catalog:
        frames = [_count(spark.table(f"{target}.{name}"), name) for name in tables]
    else:
        frames = [_count(spark.read.format(fmt).load(f"{target.rstrip('/')}/{name}"), name) for name in tables]
    return _report(frames)


def publish_jdbc(
    tables: Mapping[str, DataFrame],
    url: str,
    properties: Mapping[str, str],
    drop: Sequence[str] = HELPER_COLUMNS,
    num_partitions: int = 8,
    batch_size: int = 10_000,
) -> DataFrame:
    """Replace each table in a relational database over JDBC and count it back from there.

    The load of several tables is not atomic: each table is dropped and rewritten on its own.
    `num_partitions` caps the number of concurrent connections writing one table.
    """
    spark: SparkSession | None = None
    frames = []
    props = {**properties, "batchsize": str(batch_size)}
    for name, df in tables.items():
        spark = df.sparkSession
        out = df.drop(*[c for c in drop if c in df.columns]).coalesce(num_partitions)
        out.write.jdbc(url, name, mode="overwrite", properties=props)
        counted = spark.read.jdbc(url, f"(SELECT COUNT(*) AS row_count FROM {name}) counted", properties=dict(properties))
        frames.append(counted.select(F.lit(name).alias("table_name"), F.col("row_count").cast("long").alias("row_count")))
    if spark is None:
        raise ValueError("no tables to publish")
    return _report(frames)
