"""The chain sums against all paths, and the language model on held-out texts."""

import itertools
import math

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from storelens.llm.chains import BLOCK, sum_chains
from storelens.llm.language_model import score_texts
from storelens.llm.storage import LARGE_ROWS, stored


def test_chain_sums_are_those_of_all_paths():
    random = np.random.default_rng(3)
    lengths = np.array([0, 1, 5, 3, 0])
    weights, start, step = random.random((9, 3)), random.random(3), random.random((3, 3))
    found = sum_chains(weights, lengths, start, step, posteriors=True)
    at, moves, first = 0, np.zeros((3, 3)), np.zeros(3)
    for doc, n in enumerate(lengths):
        total, tags, own_moves, own_first = 0.0, np.zeros((n, 3)), np.zeros((3, 3)), np.zeros(3)
        for path in itertools.product(range(3), repeat=n + 1):
            p = start[path[0]] * math.prod(step[path[t], path[t + 1]] * weights[at + t, path[t + 1]] for t in range(n))
            total += p
            own_first[path[0]] += p
            for t in range(n):
                tags[t, path[t + 1]] += p
                own_moves[path[t], path[t + 1]] += p
        assert np.isclose(found.log_total[doc], np.log(total))
        assert np.allclose(found.tags[at : at + n], tags / total)
        moves, first, at = moves + own_moves / total, first + own_first / total, at + n
    assert np.allclose(found.moves, moves) and np.allclose(found.first, first)


def test_long_chains_agree_with_the_plain_recursion():
    random = np.random.default_rng(4)
    lengths = np.array([BLOCK * 3 + 5, 2, BLOCK])
    weights, start, step = random.random((lengths.sum(), 2)) * 1e-6, np.array([0.3, 0.7]), np.array([[0.9, 0.1], [0.2, 0.8]])
    ends = np.cumsum(lengths)
    for found, end, n in zip(sum_chains(weights, lengths, start, step).log_total, ends, lengths):
        ahead, log = start, 0.0
        for w in weights[end - n : end]:
            ahead = ahead @ step * w
            log, ahead = log + np.log(ahead.sum()), ahead / ahead.sum()
        assert np.isclose(found, log)


def test_held_out_texts_are_likelier_than_by_word_frequencies(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").withColumn("train", F.col("doc_id") % 5 != 1)
    scores = score_texts(docs, "train")
    assert scores.count() == docs.count()
    held_out = scores.where("not train").agg(F.sum("score"), F.sum("base_score")).first()
    assert held_out[0] > 0.95 * held_out[1]


def test_counts_and_base_score(spark):
    rows = [(1, True, "a A b"), (2, True, None), (3, False, "b z"), (4, False, ""), (4, None, ""), (5, False, "y " * 300_000)]
    docs = spark.createDataFrame(rows, "doc_id long, train boolean, text string").withColumn("score", F.lit("old"))
    got = {r["id"]: r for r in score_texts(docs, "train").collect()}
    # Training tokens: a a b end end; a, b and end are known.
    base = lambda *counts: sum(math.log10((c + 0.5) / (5 + 0.5 * 4)) for c in counts)
    assert [got[i]["n_tokens"] for i in range(1, 6)] == [4, 1, 3, 1, 300_001]
    assert [got[i]["n_known"] for i in range(1, 6)] == [4, 1, 2, 1, 1]
    assert {r["train_tokens"] for r in got.values()} == {5}
    assert np.isclose(got[3]["base_score"], base(1, 0, 2)) and np.isclose(got[1]["base_score"], base(2, 2, 1, 2))
    assert all(math.isfinite(r["score"]) for r in got.values())


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, False, "a b")], "doc_id long, train boolean, text string")
    row = score_texts(docs, "train").first()
    assert row["train_tokens"] == row["n_known"] == 0 and math.isfinite(row["score"])
    assert score_texts(docs.limit(0), "train").count() == 0


def test_scores_do_not_depend_on_how_texts_are_stored(spark):
    # Made-up languages, each with endings of its own, stored one after the other.
    random = np.random.default_rng(5)
    rows = []
    for language in range(6):
        words = [f"{random.integers(1000)}{chr(97 + language)}{n:02}" for n in range(40)]
        rows += [(len(rows) + n, n % 5 != 1, " ".join(random.choice(words, 60))) for n in range(40)]
    scores = []
    for partitions in (1, 12):
        docs = spark.createDataFrame(spark.sparkContext.parallelize(rows, partitions), "doc_id long, train boolean, text string")
        scores.append([r["score"] for r in score_texts(docs, "train").orderBy("id").collect()])
    assert np.allclose(*scores, rtol=1e-6)


def test_large_rows_are_stored_in_small_groups(spark):
    """A reader decodes a whole row group, so its size bounds the memory however many texts there are."""
    rows = spark.range(60, numPartitions=1).select(F.transform(F.sequence(F.lit(1), F.lit(200_000)), lambda i: F.xxhash64(i, "id")).alias("codes"))
    again = stored(rows, "large-rows", LARGE_ROWS)
    assert again.count() == 60
    files = [pq.ParquetFile(name.removeprefix("file:").replace("///", "/")).metadata for name in again.inputFiles()]
    assert max(f.row_group(i).total_byte_size for f in files for i in range(f.num_row_groups)) < 32 << 20
