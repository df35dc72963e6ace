"""Toxic spans and document scores from a linear-chain conditional random field.

Every word is tagged clean or toxic. Labels are known for whole documents only, so the tags are
latent: in a clean document all tags must be clean, in a toxic one at least one must be toxic.
The likelihood of that is exact with the forward recursion, and so is a passage's score, the
probability that any of its words is toxic. A document scores as its worst passage, and
forward-backward marginals name the words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.llm.chains import sum_chains
from storelens.llm.storage import hashed_sample, spare_name, stored
from storelens.llm.words import BY_PUNCTUATION, CodedWords, pieces, split_words

# The field is fitted on whole documents, at most so many bytes and documents per class (clean, toxic)
# and none longer than LONGEST_FITTED bytes.
FITTED_BYTES = 5_000_000
FITTED_DOCUMENTS = 5_000
LONGEST_FITTED = 200_000
THRESHOLD = 0.3
# A text is scored by its worst passage of this many words, so that its length alone doesn't make it toxic.
PASSAGE_WORDS = 1_000
ROUNDS = 30
# A word is described by its first bytes, its last bytes and itself, hashed to this many features.
FEATURES = 1 << 18
_STARTS, _END = (3, 4, 5, 6), 4
# Documents of the sample that must share a feature before it can tell anything.
_LEAST_DOCUMENTS = 4
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

_SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32())])
_FOUND = pa.struct([("score", pa.float64()), ("spans", pa.list_(_SPAN))])


def word_features(words: pa.StringArray) -> np.ndarray:
    """(words x features) feature numbers. A word shorter than a feature's length fills it alone."""
    bounds = np.frombuffer(words.buffers()[1], np.int32)[words.offset : words.offset + len(words) + 1].astype(np.int64)
    data = np.frombuffer(words.buffers()[2], np.uint8) if len(words) and words.buffers()[2] else np.zeros(1, np.uint8)
    begin, end = bounds[:-1], bounds[1:]

    def window(start: np.ndarray, size: int) -> np.ndarray:
        key = np.zeros(len(words), np.uint64)
        for i in range(size):
            at = start + i
            key = key << np.uint64(8) | np.where((at >= begin) & (at < end), data[np.clip(at, 0, len(data) - 1)], 0).astype(np.uint64)
        return key

    whole = window(begin, 8) * np.uint64(31) + window(end - 8, 8) * np.uint64(17) + (end - begin).astype(np.uint64)
    columns = [whole, window(end - _END, _END), *(window(begin, size) for size in _STARTS)]
    mixed = [
        np.where(c > 0, ((c + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(46)) | np.uint64(1), 0)
        for n, c in enumerate(columns)
    ]
    return np.stack(mixed, axis=1).astype(np.int32)


@dataclass
class ToxicField:
    """`weights` by feature and `bias` make a word's log odds; `step` scales tag to tag moves."""

    weights: np.ndarray
    bias: float
    step: np.ndarray

    def odds(self, words: pa.StringArray) -> np.ndarray:
        return np.exp(np.clip(self.bias + self.weights[word_features(words)].sum(axis=1), -30, 30))

    def chain(self, odds: np.ndarray, lengths: np.ndarray, **options):
        """All-clean tags weigh 1, so the total says how likely they are."""
        return sum_chains(np.stack([np.ones_like(odds), odds], axis=1), lengths, np.array([1.0, 0.0]), self.step, **options)


def fit_field(coded: CodedWords, toxic: np.ndarray, importance: np.ndarray, rounds: int = ROUNDS) -> ToxicField:
    """Maximise the likelihood of document labels by gradient steps of adaptive size."""
    features = word_features(coded.vocabulary)
    owner = np.repeat(np.arange(len(toxic)), coded.lengths)
    pairs = np.unique(np.stack([owner, coded.codes], axis=1), axis=0)
    seen = np.zeros((2, FEATURES))
    for column in features.T:
        used = np.unique(pairs[:, 0].astype(np.int64) * FEATURES + column[pairs[:, 1]])
        for label in (0, 1):
            mine = used[toxic[used // FEATURES] == label]
            seen[label] += np.bincount(mine % FEATURES, importance[mine // FEATURES], FEATURES)
    often = np.zeros(FEATURES)
    for column in features.T:
        often += np.bincount(column[pairs[:, 1]], minlength=FEATURES)
    counts = np.bincount(toxic, importance, 2) + 1
    useful = often >= _LEAST_DOCUMENTS
    useful[0] = False
    lead = np.log((seen[1] + 0.5) / counts[1]) - np.log((seen[0] + 0.5) / counts[0])
    field = ToxicField(np.where(useful, 0.3 * np.clip(lead, -3, 6), 0.0), -8.0, np.ones((2, 2)))

    squares, bias_squares, step_squares = np.full(FEATURES, 1.0), 1.0, np.ones((2, 2))
    for _ in range(rounds):
        scores = np.clip(field.bias + field.weights[features].sum(axis=1), -30, 30)

        def pull(log_total: np.ndarray) -> np.ndarray:
            # Toxic tags are wrong in clean texts, and wanted in toxic ones as far as they are missing.
            missing = np.exp(-log_total) / np.maximum(-np.expm1(-log_total), 1e-12)
            return importance * np.where(toxic == 1, np.minimum(missing, 1e6), -1.0)

        found = field.chain(np.exp(scores)[coded.codes], coded.lengths, posteriors=True, share=pull)
        by_word = np.bincount(coded.codes, found.tags[:, 1] * pull(found.log_total)[owner], len(features))
        slope = np.zeros(FEATURES)
        for column in features.T:
            slope += np.bincount(column, by_word, FEATURES)
        slope = np.where(useful, slope - 0.01 * field.weights, 0.0)
        squares += slope**2
        field.weights += slope / np.sqrt(squares)
        bias_squares += by_word.sum() ** 2
        field.bias += by_word.sum() / np.sqrt(bias_squares)
        moves = found.moves * [[0, 1], [1, 1]]  # staying clean is the fixed measure of the others
        step_squares += moves**2
        field.step = field.step * np.exp(0.3 * moves / np.sqrt(step_squares))
    return field


def _fitting_sample(docs: DataFrame, labels: DataFrame, fitted_bytes: int) -> tuple[dict[int, pa.StringArray], dict[int, int]]:
    """Texts to fit on and the number of labelled documents, by label.

    `docs` has id and text, `labels` id and label. Only ids and sizes meet the labels; the
    texts are fetched for the chosen documents alone.
    """
    sized = docs.select("id", F.octet_length("text").alias("size")).where(F.col("size").between(1, LONGEST_FITTED))
    labelled = stored(sized.join(labels.where("label in (0, 1)"), "id"), "labelled")
    totals = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    so_far = F.sum("size").over(Window.partitionBy("label").orderBy("nth"))
    chosen = hashed_sample(labelled, "label", "id", FITTED_DOCUMENTS).withColumn("so_far", so_far)
    chosen = chosen.where(F.col("so_far") <= fitted_bytes).groupBy("id").agg(F.max("label").alias("label"))
    texts = docs.join(F.broadcast(chosen), "id").groupBy("label", "id").agg(F.min("text").alias("text")).orderBy("id").toArrow()
    text, label = texts["text"].combine_chunks().cast(pa.string()), texts["label"].to_numpy()
    return {kind: text.filter(pa.array(label == kind)) for kind in (0, 1)}, totals


def find_toxicity(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic",
    fitted_bytes: int = FITTED_BYTES,
) -> DataFrame:
    """All rows with `toxicity` (0 to 1) and `toxic_spans`, the character ranges to blame.

    The field is fitted on the documents whose id is in `labels`, with `label` 1 for toxic and 0 for
    clean ones, on up to `fitted_bytes` of whole texts per label. A text's toxicity is the
    probability that any word of its worst passage of PASSAGE_WORDS words is toxic; spans are given from THRESHOLD on, for the words
    that are more likely toxic than not, or else the likeliest one. Null and empty texts score 0.
    Without labelled texts of both kinds every text scores 0. Documents that share an id are
    learned from once, as toxic if any label says so. New columns replace ones so named.
    """
    samples, totals = _fitting_sample(
        docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")),
        labels.select(F.col(doc_id).alias("id"), F.col(label).alias("label")),
        fitted_bytes,
    )
    if not all(len(s) for s in samples.values()):
        none = F.array().cast("array<struct<start:int,end:int>>")
        return docs.withColumns({"toxicity": F.lit(0.0), "toxic_spans": none})
    samples = list(samples.values())
    toxic = np.repeat([0, 1], [len(s) for s in samples])
    # The sample's labels count as often as they occur among all labelled texts.
    share = np.array([totals[kind] / len(samples[kind]) for kind in (0, 1)])
    importance = (share / share[1])[toxic]
    field = fit_field(split_words(pa.concat_arrays(samples), BY_PUNCTUATION), toxic, importance)

    @F.arrow_udf("struct<score:double,spans:array<struct<start:int,end:int>>>")
    def tag(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [_tag_piece(piece, field) for piece in pieces(texts)]
            yield pa.concat_arrays(found) if found else pa.array([], _FOUND)

    found = spare_name(docs, "_found")
    return (
        docs.withColumn(found, tag.asNondeterministic()(text))
        .withColumns({"toxicity": F.col(f"{found}.score"), "toxic_spans": F.col(f"{found}.spans")})
        .drop(found)
    )


def _worst_passages(odds: np.ndarray, lengths: np.ndarray, field: ToxicField) -> np.ndarray:
    """Each text's highest score of a passage; 0 without words."""
    counts, scores = -(-lengths // PASSAGE_WORDS), np.zeros(len(lengths))
    used = np.flatnonzero(counts)
    if len(used):
        ends = np.cumsum(counts[used])
        sizes = np.full(ends[-1], PASSAGE_WORDS)
        sizes[ends - 1] = lengths[used] - (counts[used] - 1) * PASSAGE_WORDS
        found = np.clip(-np.expm1(-field.chain(odds, sizes).log_total), 0.0, 1.0)
        scores[used] = np.maximum.reduceat(found, ends - counts[used])
    return scores


def _tag_piece(texts: pa.StringArray, field: ToxicField) -> pa.Array:
    coded = split_words(texts, BY_PUNCTUATION)
    odds = field.odds(coded.vocabulary)[coded.codes]
    scores = _worst_passages(odds, coded.lengths, field)
    spans: list[list[dict]] = [[] for _ in range(len(texts))]
    blamed = np.flatnonzero(scores >= THRESHOLD)
    if len(blamed):
        chosen = np.zeros(len(texts), bool)
        chosen[blamed] = True
        tags = field.chain(odds[np.repeat(chosen, coded.lengths)], coded.lengths[blamed], posteriors=True).tags[:, 1]
        ends = np.cumsum(coded.lengths[blamed])
        for doc, end, size in zip(blamed.tolist(), ends.tolist(), coded.lengths[blamed].tolist()):
            own = tags[end - size : end]
            # Equally likely words are blamed alike, whatever the rounding.
            toxic = set(np.flatnonzero(own >= min(0.5, own.max()) * (1 - 1e-9)).tolist())
            words = _WORD.finditer(texts[doc].as_py())
            spans[doc] = [{"start": m.start(), "end": m.end()} for n, m in enumerate(words) if n in toxic]
    return pa.StructArray.from_arrays([pa.array(scores), pa.array(spans, pa.list_(_SPAN))], fields=list(_FOUND))
