"""Language identification with one character language model per language.

Each model is an interpolated Kneser-Ney model over the characters of single words. All models
share one sorted array of n-gram hashes per length, which holds a probability per language, so a
lookup serves all languages. A text gets the language under which it needs the fewest bits per
character, and its confidence says how often such a lead is right.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.storage import hashed_sample, spare_name
from storelens.llm.words import pieces, split_words

ORDER = 4
DISCOUNT = 0.75
# The models are fitted on whole documents, at most so many a language, chosen by a hash of the id.
FITTED_DOCUMENTS = 1_000
# Kinds of characters a model can meet; unseen ones share the rest of the probability.
CHARACTERS = 1 << 16
UNKNOWN = "und"
# Share of correctly identified documents whose text still counts as unlike their language.
REJECTED_SHARE = 0.001
# Words whose scores a worker remembers between batches.
_REMEMBERED = 300_000
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _characters(words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words, each closed by a space, and the number per word."""
    text = " ".join(words.to_pylist()) + " " if len(words) else ""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    ends = np.flatnonzero(points == 32)
    return points, np.diff(ends, prepend=-1)


def _grams(points: np.ndarray, lengths: np.ndarray, order: int) -> list[np.ndarray]:
    """For n = 1 .. order, the hash of the n-gram that ends at each character.

    A word is read as if `order` - 1 spaces stood before it.
    """
    nth = np.arange(len(points)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    grams, key = [], np.zeros(len(points), np.uint64)
    for back in range(order):
        before = np.where(nth >= back, np.roll(points, back), np.uint64(32))
        key = (key ^ (before + np.uint64(1))) * _MIX
        key ^= key >> np.uint64(29)
        grams.append(key)
    return grams


@dataclass
class CharacterModels:
    """Per n-gram length: sorted hashes and log probabilities by language; and, for the n-grams
    as histories, the log weight that goes to the next shorter one. log_unseen: that of each
    character that a language never has."""

    languages: list[str]
    hashes: list[np.ndarray]
    log_prob: list[np.ndarray]
    log_rest: list[np.ndarray]
    log_unseen: np.ndarray
    scale: float = 1.0
    rejected_above: float = np.inf

    def word_costs(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Natural log cost of each word by language, and its characters with the closing space."""
        cost, lengths = self.character_costs(words)
        return np.add.reduceat(cost, np.cumsum(lengths) - lengths, axis=0) if len(lengths) else cost, lengths

    def character_costs(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """The same for each character of the words and their closing spaces, in a row."""
        points, lengths = _characters(words)
        grams = _grams(points, lengths, len(self.hashes))
        cost = np.zeros((len(points), len(self.languages)), np.float32)
        # A history is the n-gram that ends one character earlier; before a word it is all spaces.
        open_rows = np.arange(len(points))
        first = np.zeros(len(points), bool)
        first[np.cumsum(lengths) - lengths] = True
        spaces = _grams(np.array([32], np.uint64), np.array([1]), len(self.hashes))
        for n in range(len(self.hashes) - 1, -1, -1):
            at, found = _look_up(self.hashes[n], grams[n][open_rows])
            cost[open_rows[found]] -= self.log_prob[n][at[found]]
            open_rows = open_rows[~found]
            if n == 0:
                cost[open_rows] -= self.log_unseen
            elif len(open_rows):
                history = np.where(first[open_rows], spaces[n - 1][0], grams[n - 1][open_rows - 1])
                at, found = _look_up(self.hashes[n - 1], history)
                cost[open_rows[found]] -= self.log_rest[n - 1][at[found]]
        return cost, lengths


def _look_up(hashes: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(hashes, wanted), len(hashes) - 1)
    return at, hashes[at] == wanted


def fit_models(words: pa.Table, order: int = ORDER) -> CharacterModels:
    """Kneser-Ney models from a table of lang, word and n (how often the word occurs)."""
    languages = sorted(set(words["lang"].to_pylist()))
    lang = np.searchsorted(languages, words["lang"].to_pylist())
    points, lengths = _characters(words["word"].combine_chunks())
    grams = _grams(points, lengths, order)
    owner, times = np.repeat(lang, lengths), np.repeat(words["n"].to_numpy(), lengths).astype(float)
    first = np.zeros(len(points), bool)
    first[np.cumsum(lengths) - lengths] = True
    spaces = _grams(np.array([32], np.uint64), np.array([1]), order)
    hashes, log_prob, log_rest = [], [], []
    for n in range(order):
        keys, back = np.unique(grams[n], return_inverse=True)
        counts = np.zeros((len(keys), len(languages)))
        if n == order - 1:
            np.add.at(counts, (back, owner), times)
        else:  # shorter n-grams count the different characters before them
            longer = np.unique(np.stack([grams[n + 1], owner.astype(np.uint64)], axis=1), axis=0, return_index=True)[1]
            np.add.at(counts, (back[longer], owner[longer]), 1.0)
        some = np.unique(back, return_index=True)[1]  # one place where each n-gram ends
        if n == 0:
            total, kinds = counts.sum(axis=0), (counts > 0).sum(axis=0)
            below, rest = 1 / CHARACTERS, DISCOUNT * kinds / np.maximum(total, 1)
            log_unseen = np.log(rest * below).astype(np.float32)
        else:
            history = np.where(first[some], spaces[n - 1][0], grams[n - 1][some - 1])
            which, known = _look_up(hashes[n - 1], history)
            total, kinds = np.zeros((2, len(hashes[n - 1]), len(languages)))
            np.add.at(total, which[known], counts[known])
            np.add.at(kinds, which[known], (counts > 0)[known])
            weight = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
            log_rest.append(np.log(weight).astype(np.float32))
            total = np.where(known[:, None], total[which], 0)
            rest = np.where(known[:, None], weight[which], 1.0)
            shorter, _ = _look_up(hashes[n - 1], grams[n - 1][some])
            below = np.exp(log_prob[n - 1][shorter].astype(float))
        prob = np.maximum(counts - DISCOUNT, 0) / np.maximum(total, 1) + rest * below
        hashes.append(keys)
        log_prob.append(np.log(prob).astype(np.float32))
    log_rest.append(np.zeros((0, len(languages)), np.float32))
    return CharacterModels(languages, hashes, log_prob, log_rest, log_unseen)


class TextCosts:
    """Average cost per character of whole texts, remembering the costs of words already met."""

    def __init__(self, models: CharacterModels):
        self.models = models
        self.known: dict[str, int] = {}
        self.costs = np.zeros((0, len(models.languages) + 1), np.float32)

    def _word_costs(self, words: pa.StringArray) -> np.ndarray:
        if len(self.known) > _REMEMBERED:
            self.known, self.costs = {}, self.costs[:0]
        texts = words.to_pylist()
        new = [w for w in texts if w not in self.known]
        if new:
            cost, size = self.models.word_costs(pa.array(new, pa.string()))
            self.known.update(zip(new, range(len(self.costs), len(self.costs) + len(new))))
            self.costs = np.concatenate([self.costs, np.column_stack([cost, size]).astype(np.float32)])
        return self.costs[[self.known[w] for w in texts]]

    def per_character(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """(texts x languages) cost per character, and characters per text; zeros without words."""
        coded = split_words(texts)
        total = np.zeros((len(texts), len(self.models.languages) + 1))
        some = np.flatnonzero(coded.lengths)
        if len(some):
            by_word = self._word_costs(coded.vocabulary)
            for column in range(total.shape[1]):
                total[some, column] = np.add.reduceat(by_word[:, column].astype(float)[coded.codes], coded.starts[:-1][some])
        return total[:, :-1] / np.maximum(total[:, -1:], 1), total[:, -1]


def _confidence(cost: np.ndarray, scale: float) -> np.ndarray:
    """Share of the cheapest language after weighing each by exp(-scale * cost)."""
    return 1 / np.exp(-scale * (cost - cost.min(axis=1)[:, None])).sum(axis=1)


def calibrate(models: CharacterModels, texts: pa.StringArray, languages: list[str]) -> None:
    """Set how fast confidence grows with the lead, and the cost from which a text is rejected.

    Uses documents that the models were not fitted on; without any, the defaults stay.
    """
    if not len(texts):
        return
    cost, _ = TextCosts(models).per_character(texts)
    truth = np.searchsorted(models.languages, languages)
    right = cost.argmin(axis=1) == truth

    def loss(scale: float) -> float:
        share = np.clip(_confidence(cost, scale), 1e-9, 1 - 1e-9)
        return -np.where(right, np.log(share), np.log(1 - share)).mean()

    models.scale = min((2.0**e for e in range(-2, 9)), key=loss)
    if right.any():
        models.rejected_above = float(np.quantile(cost.min(axis=1)[right], 1 - REJECTED_SHARE))


def identify_languages(
    docs: DataFrame, labelled: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang", documents: int = FITTED_DOCUMENTS
) -> DataFrame:
    """All rows with `lang_pred`, `score` (0 to 1) and `lang_rejected` (replacing columns so named).

    The models are fitted on `labelled`, on at most `documents` whole texts per language; a tenth
    of them calibrate the scores. Only the text decides a prediction. A text that is null or has
    no letter is `und` with score 0 and rejected. `lang_rejected` also marks texts that cost more
    than nearly all texts of their predicted language's kind do. Without labelled texts, every
    row is `und`. Rows with a null text or language are not learned from.
    """
    known = labelled.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    chosen = hashed_sample(known.dropna(subset=["text", "lang"]), "lang", "id", documents)
    fitted = chosen.where("nth % 10 <> 1 or nth = 1").select(
        "lang", F.explode(F.split(F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), r"[\x20\x09-\x0D]+")).alias("word")
    )
    words = fitted.where("word <> ''").groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n")).toArrow()
    if not len(words):
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0), "lang_rejected": F.lit(True)})
    models = fit_models(words.sort_by([("lang", "ascending"), ("word", "ascending")]))
    checks = chosen.where("nth % 10 = 1 and nth > 1").where(F.col("lang").isin(models.languages)).select("text", "lang").toArrow()
    calibrate(models, checks["text"].combine_chunks().cast(pa.string()), checks["lang"].to_pylist())
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("rejected", pa.bool_())])

    @F.arrow_udf("struct<lang:string,score:double,rejected:boolean>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        costs, names = TextCosts(models), np.array(models.languages, object)
        for texts in batches:
            parts = []
            for piece in pieces(texts):
                cost, _ = costs.per_character(piece)
                columns = [names[cost.argmin(axis=1)], _confidence(cost, models.scale), cost.min(axis=1) > models.rejected_above]
                parts.append(pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, kind)], fields=list(kind)))
            yield pa.concat_arrays(parts) if parts else pa.array([], kind)

    readable = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    found = spare_name(docs, "_found")
    return (
        docs.withColumn(found, predict.asNondeterministic()(text))
        .withColumns(
            {
                "lang_pred": F.when(readable, F.col(f"{found}.lang")).otherwise(UNKNOWN),
                "score": F.when(readable, F.col(f"{found}.score")).otherwise(0.0),
                "lang_rejected": ~readable | F.col(f"{found}.rejected"),
            }
        )
        .drop(found)
    )
