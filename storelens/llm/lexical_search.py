"""Ranked search of a corpus for the words of a set of queries.

One pass counts the corpus: its documents, its words, and how many documents hold each query word.
A second pass ranks the documents, in blocks held in memory. A block's documents collect their scores
in accumulators, one query word after the other, the rarest first. Once the words still to come can't
lift a document without an accumulator to the k-th best partial score, no accumulators are added; the
documents that have one are scored to the end, exactly. Each task returns its best documents only.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from storelens.llm.storage import stored
from storelens.llm.words import BY_PUNCTUATION, as_strings, pieces, split_words

# Queries are searched for in groups of about this many bytes of text, so that a group fits in each task.
GROUP_BYTES = 4_000_000
# Text ranked at once.
BLOCK_BYTES = 16 << 20
# Tasks' best documents are brought together in this many parts per query before the last choice.
_PARTS = 64


@dataclass
class QueryTerms:
    """Words of all queries and, for each query, its words' numbers and how often it repeats them."""

    vocabulary: pa.StringArray
    queries: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, texts: pa.Array) -> QueryTerms:
        coded = split_words(as_strings(texts), BY_PUNCTUATION)
        starts = coded.starts
        counted = [np.unique(coded.codes[a:b], return_counts=True) for a, b in zip(starts, starts[1:])]
        return cls(coded.vocabulary, counted)


@dataclass
class Postings:
    """Where the query words occur in a block of texts, by word: text numbers and occurrences."""

    lengths: np.ndarray  # words per text
    starts: np.ndarray  # of each query word in the two columns below
    texts: np.ndarray
    times: np.ndarray

    @classmethod
    def of(cls, texts: pa.StringArray, vocabulary: pa.StringArray) -> Postings:
        found = []
        lengths = []
        for piece in pieces(texts):
            coded = split_words(piece, BY_PUNCTUATION)
            owner = np.repeat(np.arange(len(piece)) + sum(map(len, lengths)), coded.lengths)
            term = pc.fill_null(pc.index_in(coded.vocabulary, vocabulary), -1).to_numpy(zero_copy_only=False)
            term = term[coded.codes] if len(coded.codes) else np.empty(0, np.int32)
            wanted = term >= 0
            found.append(np.unique(term[wanted].astype(np.int64) << 32 | owner[wanted], return_counts=True))
            lengths.append(coded.lengths)
        keys = np.concatenate([k for k, _ in found])
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        return cls(
            np.concatenate(lengths).astype(np.int64),
            np.searchsorted(keys, np.arange(len(vocabulary) + 1, dtype=np.int64) << 32),
            (keys & 0xFFFFFFFF).astype(np.int64),
            np.concatenate([t for _, t in found])[order].astype(np.int64),
        )


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows in tables of about BLOCK_BYTES."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= BLOCK_BYTES:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _count_corpus(docs: DataFrame, terms: QueryTerms) -> tuple[int, int, np.ndarray]:
    """Documents with words, all their words, and for each query word the documents that hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms.vocabulary) + 2, np.int64)
        for block in _blocks(batches):
            postings = Postings.of(as_strings(block["text"]), terms.vocabulary)
            total += [np.count_nonzero(postings.lengths), postings.lengths.sum(), *np.diff(postings.starts)]
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["term", "held"])

    found = docs.select("text").mapInArrow(count, "term long, held long").groupBy("term").agg(F.sum("held").alias("held")).toArrow()
    total = np.zeros(len(terms.vocabulary) + 2, np.int64)
    total[found["term"].to_numpy()] = found["held"].to_numpy()
    return int(total[0]), int(total[1]), total[2:]


def _rank(
    postings: Postings, impacts: np.ndarray, tops: np.ndarray, weights: np.ndarray,
    query: tuple[np.ndarray, np.ndarray], most: int, least: int,
) -> np.ndarray:
    """The scores of a block's texts for a query: exact for its `most` best ones, never too high.

    `tops` has the highest impact of each word. `least` is a score that `most` texts of earlier
    blocks reach already, or 0.
    """
    terms, repeats = query
    rarest = np.argsort(-weights[terms], kind="stable")
    terms, gains = terms[rarest], (weights[terms] * repeats)[rarest]
    to_come = np.cumsum((tops[terms] * gains)[::-1])[::-1]
    scores, adding = np.zeros(len(postings.lengths), np.int64), True
    for start, end, gain, rest in zip(postings.starts[terms], postings.starts[terms + 1], gains, to_come):
        if adding and len(scores) > most:
            # No text ends below its partial score, so the k-th best of them is a mark for the others.
            least = max(least, int(np.partition(scores, -most)[-most]))
        adding = adding and rest >= least
        texts, points = postings.texts[start:end], impacts[start:end] * gain
        if not adding:
            going_on = scores[texts] > 0
            texts, points = texts[going_on], points[going_on]
        scores[texts] += points
    return scores


def _search_group(docs: DataFrame, query_ids: pa.Array, terms: QueryTerms, most: int, schema: T.StructType) -> DataFrame:
    """The best documents of each task for each query of a group."""
    count, words, held = _count_corpus(docs, terms)
    ids_type = to_arrow_type(docs.schema["id"].dataType)
    weights = np.array([math.floor(1000 * math.log((2 * count + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Per query, sorted: the negative score, whether the id is null, and the id.
        best: list[list[tuple]] = [[] for _ in terms.queries]
        for block in _blocks(batches):
            postings = Postings.of(as_strings(block["text"]), terms.vocabulary)
            if not len(postings.texts):
                continue
            size = 25 + 75 * count * postings.lengths // words
            impacts = 1_000_000_000 * postings.times // (1000 * postings.times + 8 * size[postings.texts])
            tops = np.zeros(len(weights), np.int64)
            used = np.flatnonzero(np.diff(postings.starts))
            tops[used] = np.maximum.reduceat(impacts, postings.starts[used])
            ids = block["id"].combine_chunks()
            place = np.empty(len(ids), np.int64)
            place[pc.array_sort_indices(ids).to_numpy()] = np.arange(len(ids))
            for n, query in enumerate(terms.queries):
                least = -best[n][-1][0] if len(best[n]) == most else 0
                scores = _rank(postings, impacts, tops, weights, query, most, least)
                mark = max(1, least, int(np.partition(scores, -most)[-most]) if len(scores) > most else 0)
                found = np.flatnonzero(scores >= mark)
                found = found[np.lexsort((place[found], -scores[found]))][:most]
                if len(found):
                    new = [(-score, i is None, i) for score, i in zip(scores[found].tolist(), ids.take(found).to_pylist())]
                    best[n] = sorted(best[n] + new, key=lambda b: b if not b[1] else b[:2])[:most]
        rows = [(n, *b) for n, all_of_one in enumerate(best) for b in all_of_one]
        number = pa.array([r[0] for r in rows], pa.int32())
        yield pa.RecordBatch.from_arrays(
            [number, query_ids.take(number), pa.array([r[3] for r in rows], ids_type), pa.array([-r[1] for r in rows], pa.int64())],
            schema.names,
        )

    return docs.mapInArrow(search, schema)


def search(
    docs: DataFrame, queries: DataFrame, most: int = 10, doc_id: str = "doc_id", text: str = "text",
    query_id: str = "query_id", query_text: str = "text",
) -> DataFrame:
    """The `most` highest-scoring documents of each query: query_id, rank from 1, doc_id, score.

    Words are runs of digits, letters and non-ASCII characters; only A-Z is lower-cased. A word
    weighs floor(1000 ln((2N + 2) / (2d + 1))) if d of the N documents with words hold it. With t
    occurrences in a document of s times the mean length it scores its weight times
    1e9 t / (1000 t + 8 (25 + 75 s)), in whole numbers; a query's repeats count again.

    Documents that score 0, null and empty texts are never found; a query without words finds
    nothing. Equal scores rank by id, a null id last. Each row counts as a document or a query of
    its own, also if it repeats another one. Other columns are not read.
    """
    docs = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    queries = queries.select(F.col(query_id).alias("id"), F.col(query_text).alias("text"))
    schema = T.StructType([
        T.StructField("number", T.IntegerType()), T.StructField("query_id", queries.schema["id"].dataType),
        T.StructField("doc_id", docs.schema["id"].dataType), T.StructField("score", T.LongType()),
    ])
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = 1 + size // GROUP_BYTES
    results = []
    for group in range(groups):
        own = queries.where(F.pmod(F.xxhash64("text"), F.lit(groups)) == group).toArrow()
        found = _search_group(docs, own["id"].combine_chunks(), QueryTerms.of(own["text"]), most, schema)
        found = _keep_best(_keep_best(found, most, F.pmod(F.xxhash64("doc_id"), F.lit(_PARTS))), most)
        results.append(found if groups == 1 else stored(found, "found"))
    return reduce(DataFrame.unionAll, results).select("query_id", "rank", "doc_id", "score")


def _keep_best(found: DataFrame, most: int, *parts: Column) -> DataFrame:
    """The best rows of each query, or of each of its parts, with their rank."""
    order = Window.partitionBy("number", *parts).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
