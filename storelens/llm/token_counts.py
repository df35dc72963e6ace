"""Token counts of the documents in flat token files that have no index.

Such a file is one run of token ids of equal width; an end-of-document id closes each document.
Files are cut into blocks, which tasks read one at a time and search for that id at once. A running
maximum over the blocks' last finds tells every block where the document it starts in began.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_BYTES = 4 << 20
# Blocks that one task reads, where there are enough of them to keep all cores busy.
TASK_BLOCKS = 32


def separator_positions(block: memoryview | bytes, separator: int, id_bytes: int) -> np.ndarray:
    """Where in a block of little-endian ids the separator stands."""
    return np.flatnonzero(np.frombuffer(block, f"<u{id_bytes}") == separator)


def open_file(path: str) -> pa.NativeFile:
    """A file that can be read from any byte on; `path` is as Spark names it, with its scheme."""
    scheme, rest = path.split(":", 1)
    if scheme == "file":
        return fs.LocalFileSystem().open_input_file("/" + rest.lstrip("/"))
    store, inside = fs.FileSystem.from_uri({"s3a": "s3", "s3n": "s3"}.get(scheme, scheme) + ":" + quote(rest, safe="/:@"))
    return store.open_input_file(inside)


def _opens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whether the files of a column of paths can be opened here."""
    for batch in batches:
        opened = []
        for path in batch.column(0).to_pylist():
            try:
                open_file(path).close()
                opened.append(True)
            except (OSError, pa.ArrowException):
                opened.append(False)
        yield pa.RecordBatch.from_arrays([pa.array(opened, pa.bool_())], ["opened"])


def count_file_tokens(
    spark: SparkSession, folder: str, separator: int, id_bytes: int = 2, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """One row per document: file, document (from 0), first_token, n_tokens and closed.

    `folder` is a token file, or a folder of them, wherever Spark can read; ids are unsigned and
    little-endian, `id_bytes` (1, 2, 4 or 8) wide. n_tokens leaves out the separator, so two
    separators in a row enclose an empty document. Tokens after the last separator form a document
    with `closed` false. Bytes at the end of a file that don't fill an id are no token. An empty
    file has no document.

    Files of any size are read block by block, by many tasks. Where the executors can't open the
    store themselves but only Spark's readers can, each file is read as one value, of 2 GB at most.
    """
    block_bytes -= block_bytes % id_bytes
    whole = F.col("length") - F.col("length") % id_bytes
    files = spark.read.format("binaryFile").load(folder).where(F.col("length") >= id_bytes)
    numbers = F.sequence(F.lit(0), F.floor((whole - 1) / block_bytes).cast("int"))
    named = [F.col("path").alias("file"), (whole / id_bytes).cast("long").alias("tokens")]
    if all(r["opened"] for r in files.select("path").limit(1).mapInArrow(_opens, "opened boolean").collect()):
        count = files.agg(F.sum(F.ceil(whole / block_bytes))).first()[0] or 1
        tasks = min(count, max(spark.sparkContext.defaultParallelism, -(-count // TASK_BLOCKS)))
        blocks = files.select(*named, F.explode(numbers).alias("block")).repartition(tasks)
        blocks = blocks.select("file", "block", "tokens", F.lit(None).cast("binary").alias("ids"))
    else:
        cut = F.transform(
            numbers,
            lambda n: F.struct(
                n.alias("block"),
                F.substring("content", n * block_bytes + 1, F.least(F.lit(block_bytes), whole - n * block_bytes).cast("int")).alias("ids"),
            ),
        )
        blocks = files.select(*named, F.explode(cut).alias("b")).select("file", "b.block", "tokens", "b.ids")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, source = None, None
        for batch in batches:
            for at in range(len(batch)):
                row = batch.slice(at, 1)
                file, block, tokens = (row.column(k)[0].as_py() for k in range(3))
                if row.column(3).null_count:
                    if file != path:
                        path, source = file, open_file(file)
                    size = min(block_bytes, tokens * id_bytes - block * block_bytes)
                    ids = source.read_at(size, block * block_bytes)
                    if len(ids) < size:
                        raise OSError(f"{file} became shorter while it was read")
                else:
                    ids = row.column(3)[0].as_buffer()
                found = separator_positions(ids, separator, id_bytes) + block * (block_bytes // id_bytes)
                ends = pa.ListArray.from_arrays([0, len(found)], found)
                yield pa.RecordBatch.from_arrays([*row.columns[:3], ends], ["file", "block", "tokens", "ends"])

    searched = blocks.mapInArrow(search, "file string, block int, tokens long, ends array<long>")
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    last_block = F.lead("block").over(Window.partitionBy("file").orderBy("block")).isNull()
    stitched = searched.select(
        "file",
        "tokens",
        F.coalesce(F.max(F.array_max("ends")).over(before), F.lit(-1)).alias("came"),
        F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)).alias("earlier"),
        last_block.alias("last"),
        "ends",
    )
    # What follows the last separator of a file ends with the file.
    open_end = F.col("last") & (F.coalesce(F.array_max("ends"), "came") < F.col("tokens") - 1)
    ends = F.when(open_end, F.concat("ends", F.array("tokens"))).otherwise(F.col("ends"))
    spans = F.transform(
        F.arrays_zip(F.concat(F.array("came"), "ends").alias("before"), F.col("ends").alias("end")),
        lambda s: F.struct((s["before"] + 1).alias("first"), s["end"].alias("end")),
    )
    return (
        stitched.withColumn("ends", ends)
        .select("file", "tokens", "earlier", F.posexplode(spans).alias("nth", "s"))
        .where("s.end is not null")
        .select(
            "file",
            (F.col("earlier") + F.col("nth")).alias("document"),
            F.col("s.first").alias("first_token"),
            (F.col("s.end") - F.col("s.first")).alias("n_tokens"),
            (F.col("s.end") < F.col("tokens")).alias("closed"),
        )
    )
