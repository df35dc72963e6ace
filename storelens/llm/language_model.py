"""A hidden Markov language model with exact text likelihoods.

A text is a walk through hidden states, each with word preferences of its own, such as the
languages and styles of a mixed corpus. A state prefers endings rather than single words: it
scales the word's overall probability by a factor for its last four bytes (short words are their
own ending). So the model's size is fixed, while the word counts behind it cover the whole
corpus, stay distributed and grow with it.

Baum-Welch training sums expected counts across partitions; the forward recursion gives the
likelihood of a text over all state sequences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.llm.chains import ChainSums, sum_chains
from storelens.llm.storage import LARGE_ROWS, stored
from storelens.llm.words import CodedWords, pieces, split_words

STATES = 4
ENDINGS = 1 << 14
# Training ends with the round that raises the texts' log likelihood by less than this a token.
SETTLED = 1e-3
# Words that each state is taken to have seen in the overall proportions.
SMOOTHING = 100.0
# The end of a text counts as a word. No split word holds a space.
END = " "
_PART_BYTES = 6 << 20
# Tokens whose state sums are worked out at once; a longer text is not cut.
_TOKENS_AT_ONCE = 1 << 18

# One row per part: texts (ids, train, lengths and word codes) and distinct words (their texts,
# endings and counts in the training texts).
_PART_DDL = (
    "part long, ids array<long>, train array<boolean>, lengths array<int>, codes array<int>,"
    "words array<string>, endings array<int>, counts array<int>"
)


def _endings(words: pa.StringArray) -> np.ndarray:
    """A class from 0 to ENDINGS - 1 for each word, from its last four bytes."""
    ends = np.frombuffer(words.buffers()[1], np.int32)[words.offset : words.offset + len(words) + 1]
    data = np.frombuffer(words.buffers()[2], np.uint8)
    value = np.zeros(len(words), np.uint64)
    for back in range(1, 5):
        at = ends[1:] - back
        inside = at >= ends[:-1]
        value = value * 256 + np.where(inside, data[np.where(inside, at, 0)], 0)
    return ((value * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(50)).astype(np.int32)


def _with_ends(coded: CodedWords) -> tuple[np.ndarray, np.ndarray, pa.StringArray]:
    """Codes, lengths and vocabulary with one end token after each text."""
    lengths = coded.lengths + 1
    codes = np.full(int(lengths.sum()), len(coded.vocabulary), np.int32)
    is_word = np.ones(len(codes), bool)
    is_word[np.cumsum(lengths) - 1] = False
    codes[is_word] = coded.codes
    return codes, lengths, pa.concat_arrays([coded.vocabulary.cast(pa.string()), pa.array([END])])


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (id, train, text) to parts of about 6 MB of text with coded words."""
    from pyspark import TaskContext

    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        at = 0
        for texts in pieces(batch.column(2), _PART_BYTES):
            rows = batch.slice(at, len(texts))
            at += len(texts)
            codes, lengths, words = _with_ends(split_words(texts))
            train = rows.column(1).to_numpy(zero_copy_only=False).astype(bool)
            used, index = np.unique(codes, return_inverse=True)
            counts = np.bincount(index[np.repeat(train, lengths)], minlength=len(used))
            words = words.take(pa.array(used))
            lists = [rows.column(0), pa.array(train), lengths, index, words, _endings(words), counts]
            kinds = [pa.int64(), pa.bool_(), pa.int32(), pa.int32(), pa.string(), pa.int32(), pa.int32()]
            lists = [pa.array(x).cast(kind) if isinstance(x, np.ndarray) else x.cast(kind) for x, kind in zip(lists, kinds)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([number]), *(pa.ListArray.from_arrays([0, len(x)], x) for x in lists)],
                ["part", "ids", "train", "lengths", "codes", "words", "endings", "counts"],
            )
            number += 1


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
    """The array columns of each row, as numpy arrays."""
    for batch in batches:
        for i in range(len(batch)):
            yield {n: batch.column(n)[i].values.to_numpy(zero_copy_only=False) for n in batch.schema.names}


def _in_word_order(counts: pa.Table) -> pa.Table:
    """The corpus counts of one part's words (part, at, ending, total) as one row of arrays."""
    counts = counts.sort_by("at").combine_chunks()
    arrays = [counts[name].combine_chunks() for name in ("ending", "total")]
    lists = [pa.ListArray.from_arrays(pa.array([0, len(counts)], pa.int32()), x) for x in arrays]
    return pa.table([counts["part"].slice(0, 1), *lists], ["part", "endings", "totals"])


@dataclass
class HiddenMarkovModel:
    """start: state before the first word; step: state to state; prefer: factor by ending and state."""

    start: np.ndarray
    step: np.ndarray
    prefer: np.ndarray

    @classmethod
    def random(cls, states: int, seed: int) -> HiddenMarkovModel:
        """States that last and differ at random, for training to start from."""
        step = np.full((states, states), 0.02 / states) + np.eye(states) * 0.98
        return cls(np.full(states, 1 / states), step, np.random.default_rng(seed).uniform(0.5, 1.5, (ENDINGS, states)))


@dataclass
class ExpectedCounts:
    """Expected visits under a model, and the texts' log likelihood over that by word frequencies alone."""

    log_total: float
    start: np.ndarray
    step: np.ndarray
    endings: np.ndarray

    def model(self, mass: np.ndarray) -> HiddenMarkovModel:
        """The model these counts make likeliest, smoothed towards the overall word frequencies.

        `mass` is the overall probability of each ending: of its known words and one unknown
        word. Each state's probabilities sum to one over these. Endings without a known word have
        no mass and keep the factor 1.
        """
        emitted = self.endings + SMOOTHING * mass[:, None]
        emitted /= np.maximum(emitted.sum(axis=0), 1e-300)
        step = self.step + 1.0
        start = self.start + 1.0
        prefer = np.divide(emitted, mass[:, None], out=np.ones_like(emitted), where=mass[:, None] > 0)
        return HiddenMarkovModel(start / start.sum(), step / step.sum(axis=1)[:, None], prefer)


def _slices(endings: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Endings and lengths of consecutive texts, about _TOKENS_AT_ONCE tokens or one text at a time."""
    ends = np.cumsum(lengths, dtype=np.int64)
    first = begin = 0
    while first < len(lengths):
        last = max(first + 1, int(np.searchsorted(ends, begin + _TOKENS_AT_ONCE, side="right")))
        yield endings[begin : ends[last - 1]], lengths[first:last]
        first, begin = last, ends[last - 1]


def _sum_states(model: HiddenMarkovModel, endings: np.ndarray, lengths: np.ndarray, posteriors: bool = False) -> ChainSums:
    weights = np.take(np.ascontiguousarray(model.prefer.T), endings, axis=1).T
    return sum_chains(weights, lengths, model.start, model.step, posteriors)


def _expect(model: HiddenMarkovModel, endings: np.ndarray, lengths: np.ndarray) -> ExpectedCounts:
    """One pass of Baum-Welch over coded texts."""
    found = _sum_states(model, endings, lengths, posteriors=True)
    by_ending = [np.bincount(endings, found.tags[:, k], ENDINGS) for k in range(len(model.start))]
    return ExpectedCounts(found.log_total.sum(), found.first, found.moves, np.stack(by_ending, axis=1))


def _training_texts(part: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Endings of the tokens, and lengths, of the training texts of one part."""
    train = part["train"].astype(bool)
    endings = part["endings"][part["codes"]]
    return endings[np.repeat(train, part["lengths"])], part["lengths"][train]


def _expect_all(parts: DataFrame, model: HiddenMarkovModel) -> ExpectedCounts:
    """One pass of Baum-Welch over every training text: each task sums its own, Spark sums the tasks."""
    states = len(model.start)

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((ENDINGS + states + 2, states))
        for part in _parts(batches):
            for endings, lengths in _slices(*_training_texts(part)):
                got = _expect(model, endings, lengths)
                total += np.concatenate([got.endings, got.step, [got.start, np.full(states, got.log_total)]])
        used = np.flatnonzero(total.any(axis=1))
        sums = [pa.array(total[used, k]) for k in range(states)]
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), *sums], ["at", *[f"s{k}" for k in range(states)]])

    columns = [f"s{k}" for k in range(states)]
    counted = parts.select("train", "lengths", "codes", "endings").mapInArrow(
        expect, "at int, " + ", ".join(f"{c} double" for c in columns)
    )
    total = np.zeros((ENDINGS + states + 2, states))
    for r in counted.groupBy("at").agg(*[F.sum(c).alias(c) for c in columns]).collect():
        total[r["at"]] = [r[c] for c in columns]
    return ExpectedCounts(total[-1, 0], total[-2], total[ENDINGS:-2], total[:ENDINGS])


def _train(parts: DataFrame, mass: np.ndarray, tokens: int, states: int, seed: int, settled: float) -> HiddenMarkovModel:
    """Baum-Welch rounds over every training text until their likelihood settles."""
    model, before = HiddenMarkovModel.random(states, seed), -np.inf
    while tokens:
        found = _expect_all(parts, model)
        model = found.model(mass)
        if found.log_total - before < settled * tokens:
            break
        before = found.log_total
    return model


_SCORES = {
    "id": "long", "train": "boolean", "n_tokens": "long", "n_known": "long", "train_tokens": "long",
    "base_score": "double", "score": "double",
}


def score_texts(
    docs: DataFrame, train: str, doc_id: str = "doc_id", text: str = "text", states: int = STATES, settled: float = SETTLED, seed: int = 0
) -> DataFrame:
    """One row per document: id, train, n_tokens, n_known, train_tokens, base_score, score.

    Words are split at white space, A-Z in lower case, and each text ends with one end token. The
    boolean column `train` marks the texts to learn from; all of them are used whole. base_score is
    the text's log10 probability from word frequencies alone, score that of the hidden Markov
    model, trained until a round gains less than `settled` a token. n_known counts tokens seen in training. Null and empty texts hold the end token only.
    Without any training text, all words are unknown and the scores still finite. Repeated ids
    give repeated rows.
    """
    rows = docs.select(
        F.col(doc_id).cast("long").alias("id"), F.coalesce(train, F.lit(False)).alias("train"), F.col(text).alias("text")
    )
    parts = stored(rows.mapInArrow(_encode, _PART_DDL), "coded-texts", LARGE_ROWS)

    # The corpus counts of every distinct word, brought back to the parts that use it.
    # A word's ending is sent along only once, from the first part that has it, to add up each ending.
    word = Window.partitionBy("word")
    once = F.when(F.min("part").over(word) == F.col("part"), F.col("ending")).otherwise(-1)
    counted = stored(
        parts.select("part", F.posexplode(F.arrays_zip("words", "endings", "counts")).alias("at", "w"))
        .select("part", "at", F.col("w.words").alias("word"), F.col("w.endings").alias("ending"), F.col("w.counts").alias("n"))
        .select("part", "at", once.alias("ending"), F.sum("n").over(word).alias("total"))
        .groupBy("part")
        .applyInArrow(_in_word_order, "part long, endings array<int>, totals array<long>"),
        "word-counts",
        LARGE_ROWS,
    )
    known = (
        counted.select(F.explode(F.arrays_zip("endings", "totals")).alias("w")).where("w.endings >= 0 and w.totals > 0")
        .groupBy("w.endings").agg(F.count(F.lit(1)).alias("types"), F.sum("w.totals").alias("tokens")).collect()
    )
    tokens, types = sum(r["tokens"] for r in known), sum(r["types"] for r in known)
    all_mass = tokens + 0.5 * (types + 1)
    mass = np.zeros(ENDINGS)
    for r in known:
        mass[r["endings"]] = (r["tokens"] + 0.5 * r["types"] + 0.5) / all_mass

    model = _train(parts, mass, tokens, states, seed, settled)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            lengths, codes, count = part["lengths"], part["codes"], part["totals"]
            starts = np.cumsum(lengths) - lengths
            base = np.add.reduceat(np.log10((count + 0.5) / all_mass)[codes], starts)
            more = np.concatenate([_sum_states(model, *texts).log_total for texts in _slices(part["endings"][codes], lengths)])
            columns = [
                pa.array(part["ids"]).cast(pa.int64()), part["train"].astype(bool), lengths.astype(np.int64),
                np.add.reduceat((count > 0).astype(np.int64)[codes], starts), np.full(len(lengths), tokens, np.int64),
                base, base + more / np.log(10),
            ]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], list(_SCORES))

    return (
        parts.select("part", "ids", "train", "lengths", "codes", "endings")
        .join(counted.select("part", "totals"), "part")
        .drop("part")
        .mapInArrow(score, ", ".join(map(" ".join, _SCORES.items())))
    )
