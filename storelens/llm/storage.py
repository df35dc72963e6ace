"""Intermediate tables of the text operators, kept where every executor can read them, and samples."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.session import new_work_folder


# Parquet gathers at least 100 rows, and readers decode a whole row group at once. Rows of several
# megabytes are therefore counted one by one, into row groups of about 16 MB.
LARGE_ROWS = {"parquet.block.size": str(16 << 20), "parquet.page.size.row.check.min": "1"}


def stored(df: DataFrame, label: str, options: dict[str, str] | None = None) -> DataFrame:
    """Write `df` to a new folder below the shared one and read it back; `options` are the writer's.

    Later steps then read files instead of repeating the work, and a lost executor loses none of
    it. The files stay until the owner of the shared folder clears it.
    """
    folder = new_work_folder(df.sparkSession, label)
    df.write.options(**(options or {})).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def small_table(spark: SparkSession, rows: list[dict], schema: pa.Schema) -> DataFrame:
    """A few rows of the driver's as a DataFrame.

    They are sent in Arrow's format, which executors read without starting Python processes.
    """
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def spare_name(df: DataFrame, name: str) -> str:
    """`name`, or a longer form of it that no column of `df` bears: for columns dropped again later."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def hashed_sample(rows: DataFrame, group: str, key: str, most: int) -> DataFrame:
    """Up to `most` rows of each group, those with the smallest hashes of `key`, numbered in `nth` from 1.

    Each group's size tells below which hash its chosen rows must lie. So hardly more rows than
    those are sent on, however large a group is. There must be few enough groups to broadcast.
    """
    # Six standard deviations more than wanted, so that enough are below the mark.
    share = (most + 6 * most**0.5 + 10) / F.col("_rows")
    mark = F.xxhash64(key)
    counts = F.broadcast(rows.groupBy(group).agg(F.count(F.lit(1)).alias("_rows")))
    below = rows.join(counts, group).where(mark / F.lit(2.0**63) <= 2 * share - 1).drop("_rows")
    nth = F.row_number().over(Window.partitionBy(group).orderBy(mark, key))
    return below.withColumn("nth", nth).where(F.col("nth") <= most)
