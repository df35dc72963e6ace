"""Removing benchmark passages from training texts with a suffix automaton of the test items.

The automaton of all items recognises every run of words that occurs in any of them. A text is
streamed through it once; at each word the automaton knows the longest run ending there that is
also in an item. Runs of `window` words, and whole items that are shorter, count as leaks.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.storage import spare_name, stored
from storelens.llm.words import BY_PUNCTUATION, pieces, split_words

WINDOW = 10
# Words of items in one automaton (about 300 bytes each in every Python worker).
AUTOMATON_WORDS = 1_000_000
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

LEAK_TYPE = "struct<n_words:bigint,n_hit:bigint,items:array<string>,spans:array<struct<first:int,last:int>>>"
_SPAN = pa.struct([("first", pa.int32()), ("last", pa.int32())])
_LEAKS = pa.struct(
    [("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())), ("spans", pa.list_(_SPAN))]
)


class ItemAutomaton:
    """Suffix automaton of several word sequences, with the items that hold each leak."""

    def __init__(self, items: list[tuple[str, list[int]]], window: int):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, words in items:
            state = 0
            for word in words:
                state = self._extend(state, word)
        # leaks[state]: {run length: items}, for the runs that count and belong to the state.
        self.leaks: dict[int, dict[int, set[str]]] = defaultdict(lambda: defaultdict(set))
        for item, words in items:
            size, state, length = min(window, len(words)), 0, 0
            for word in words:
                state, length = self.next[state][word], length + 1
                if length >= size:
                    while self.length[self.link[state]] >= size:
                        state = self.link[state]
                    self.leaks[state][size].add(item)
                    length = min(length, self.length[state])
        self._chains: dict[int, list[tuple[int, set[str]]]] = {-1: []}

    def _extend(self, last: int, word: int) -> int:
        """Add `word` after the sequence that ends in state `last`; return the new last state."""
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new = self._add(self.length[last] + 1, {})
        at = last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at < 0:
            self.link[new] = 0
        else:
            known = self.next[at][word]
            self.link[new] = known if self.length[known] == self.length[at] + 1 else self._split(at, word, known)
        return new

    def _add(self, length: int, moves: dict[int, int]) -> int:
        self.next.append(moves)
        self.length.append(length)
        self.link.append(0)
        return len(self.next) - 1

    def _split(self, at: int, word: int, known: int) -> int:
        """Give the shorter runs of state `known` a state of their own."""
        short = self._add(self.length[at] + 1, dict(self.next[known]))
        self.link[short] = self.link[known]
        self.link[known] = short
        while at >= 0 and self.next[at].get(word) == known:
            self.next[at][word] = short
            at = self.link[at]
        return short

    def _chain(self, state: int) -> list[tuple[int, set[str]]]:
        """The leaks among all suffixes of the state's longest run."""
        if state not in self._chains:
            self._chains[state] = [*self.leaks.get(state, {}).items(), *self._chain(self.link[state])]
        return self._chains[state]

    def scan(self, words: list[int]) -> Iterator[tuple[int, int, set[str]]]:
        """(first word, last word, items) of each leak in `words`."""
        state = length = 0
        for at, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            state = self.next[state].get(word, 0)
            length = length + 1 if state else 0
            for size, items in self._chain(state):
                if size <= length:
                    yield at - size + 1, at, items


class LeakFinder:
    """Finds the leaks of one group of items in Arrow arrays of texts."""

    def __init__(self, group: list[tuple[str, str]], window: int):
        coded = split_words(pa.array([text for _, text in group], pa.string()), BY_PUNCTUATION)
        starts = coded.starts
        items = [(i, coded.codes[a:b].tolist()) for (i, _), a, b in zip(group, starts, starts[1:]) if b > a]
        self.automaton = ItemAutomaton(items, window)
        self.known = coded.vocabulary
        self.shortest = min((min(window, len(words)) for _, words in items), default=window)

    def find(self, texts: pa.Array) -> pa.Array:
        found = [_scan_piece(piece, self.automaton, self.known, self.shortest) for piece in pieces(texts)]
        return pa.concat_arrays(found) if found else pa.array([], _LEAKS)


def _scan_piece(texts: pa.StringArray, automaton: ItemAutomaton, known: pa.StringArray, shortest: int) -> pa.Array:
    """The leaks of each text. Only runs of item words that are long enough enter the automaton."""
    coded = split_words(texts, BY_PUNCTUATION)
    ids = pc.fill_null(pc.index_in(coded.vocabulary, value_set=known), -1).to_numpy(zero_copy_only=False)[coded.codes]
    starts = coded.starts
    edge = np.zeros(len(ids) + 1, bool)
    edge[starts] = True
    inside = np.concatenate([[False], ids >= 0, [False]])
    opens = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    closes = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    long = closes - opens >= shortest
    hits: dict[int, np.ndarray] = {}
    items: dict[int, set[str]] = defaultdict(set)
    for first, end in zip(opens[long].tolist(), closes[long].tolist()):
        for a, b, found in automaton.scan(ids[first:end].tolist()):
            doc = int(np.searchsorted(starts, first, side="right")) - 1
            if doc not in hits:
                hits[doc] = np.zeros(coded.lengths[doc] + 2, np.int8)
            hits[doc][first - starts[doc] + a + 1 : first - starts[doc] + b + 2] = 1
            items[doc] |= found - {None}
    rows = []
    for doc, words in enumerate(coded.lengths.tolist()):
        if doc in hits:
            change = np.flatnonzero(np.diff(hits[doc], append=0))
            spans = [{"first": a, "last": b - 1} for a, b in change.reshape(-1, 2).tolist()]
            rows.append((words, int(hits[doc].sum()), sorted(items[doc]), spans))
        else:
            rows.append((words, 0, [], []))
    return pa.StructArray.from_arrays(
        [pa.array(column, kind.type) for column, kind in zip(zip(*rows), _LEAKS)], fields=list(_LEAKS)
    )


def _merge(before: pa.Array, now: pa.Array) -> pa.Array:
    """Both findings about the same texts, from two groups of items."""
    merged = []
    for a, b in zip(before.to_pylist(), now.to_pylist()):
        spans: list[dict] = []
        for span in sorted(a["spans"] + b["spans"], key=lambda s: (s["first"], s["last"])):
            if spans and span["first"] <= spans[-1]["last"] + 1:
                spans[-1]["last"] = max(spans[-1]["last"], span["last"])
            else:
                spans.append(dict(span))
        hit = sum(s["last"] - s["first"] + 1 for s in spans)
        merged.append({"n_words": a["n_words"], "n_hit": hit, "items": sorted({*a["items"], *b["items"]}), "spans": spans})
    return pa.array(merged, _LEAKS)


def _item_groups(items: DataFrame, item_id: str, text: str) -> Iterator[list[tuple[str, str]]]:
    """The items in groups that fit one automaton, fetched group by group."""
    group, words = [], 0
    for r in items.select(F.col(item_id).cast("string").alias("i"), F.col(text).alias("t")).dropna(subset="t").toLocalIterator():
        size = len(r["t"]) // 2 + 1  # words at most
        if group and words + size > AUTOMATON_WORDS:
            yield group
            group, words = [], 0
        group.append((r["i"], r["t"]))
        words += size
    if group:
        yield group


def find_leaks(
    docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text",
    window: int = WINDOW, column: str = "leaks",
) -> DataFrame:
    """All rows with a struct `leaks`: n_words, n_hit (words in leaks), items, and word spans.

    A leak is a run of `window` consecutive words of an item, or a whole item with fewer words.
    Case (A-Z) and ASCII punctuation do not count. Null and empty texts have no words and no
    leaks. Items without words are ignored, items without an id are searched for but not listed,
    and items that share an id count as one. Test sets that exceed one automaton are read in groups, one pass over the texts each.
    """
    docs = docs.withColumn(column, F.lit(None).cast(LEAK_TYPE))
    groups = _item_groups(items, item_id, item_text)
    docs = docs.withColumn(column, _scanner(next(groups, []), window)(F.col(text), F.col(column)))
    for group in groups:
        docs = stored(docs, "leaks").withColumn(column, _scanner(group, window)(F.col(text), F.col(column)))
    return docs


def _scanner(group: list[tuple[str, str]], window: int):
    def scan(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        finder = LeakFinder(group, window)
        for texts, before in columns:
            found = finder.find(texts)
            yield found if before.null_count == len(before) else _merge(before, found)

    return F.arrow_udf(scan, LEAK_TYPE).asNondeterministic()


def _cleaner(group: list[tuple[str, str]], window: int, most_covered: float):
    """Whether a text is kept, and the text without leaks if it had any.

    One function searches and cuts, so a task needs one Python process and one automaton.
    """

    def clean(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finder = LeakFinder(group, window)
        for texts in batches:
            found = finder.find(texts)
            hit = found.field("n_hit").to_numpy()
            kept = hit <= most_covered * found.field("n_words").to_numpy()
            left = np.flatnonzero(kept & (hit > 0)).tolist()
            spans = [found[i]["spans"].as_py() for i in left]
            cut = {i: texts[i].as_py() for i in left}
            while left:
                for i, s in zip(left, spans):
                    cut[i] = _without_spans(cut[i], s)
                again = finder.find(pa.array([cut[i] for i in left], pa.string())).field("spans").to_pylist()
                left, spans = [i for i, s in zip(left, again) if s], [s for s in again if s]
            yield pa.StructArray.from_arrays(
                [pa.array(kept), pa.array([cut.get(i) for i in range(len(texts))], pa.string())], ["kept", "text"]
            )

    return F.arrow_udf(clean, "struct<kept:boolean,text:string>").asNondeterministic()


def _span_cutter():
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array([_without_spans(t, s) for t, s in zip(texts.to_pylist(), spans.to_pylist())], pa.string())

    return F.arrow_udf(cut, "string")


def _without_spans(text: str, spans: list[dict]) -> str:
    """`text` without the words of `spans` and what stands between them."""
    words = list(_WORD.finditer(text))
    kept, at = [], 0
    for span in spans:
        kept.append(text[at : words[span["first"]].start()])
        at = words[span["last"]].end()
    return "\n".join(part for part in [*kept, text[at:]] if part)


def remove_leaks(
    docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text",
    window: int = WINDOW, most_covered: float = 0.5,
) -> DataFrame:
    """The documents with all leaks cut out, without those that leaks cover to over `most_covered`.

    A cut leaves a line break. The shortened text is searched again until no leak is left, as two
    ends that now meet can form one. Texts without leaks, null and empty ones included, stay as
    they are, and so do all columns.
    """
    names, leaks = docs.columns, spare_name(docs, "_leaks")
    search = lambda texts: find_leaks(texts, items, text, item_id, item_text, window, column=leaks)
    groups = _item_groups(items, item_id, item_text)
    first = next(groups, [])
    if next(groups, None) is None:
        cleaned = docs.withColumn(leaks, _cleaner(first, window, most_covered)(text)).where(f"{leaks}.kept")
        return cleaned.withColumn(text, F.coalesce(f"{leaks}.text", text)).select(*names)

    # No task holds all items, so all texts with leaks are cut once and then searched again.
    hit = F.col(f"{leaks}.n_hit")
    kept = stored(search(docs).where(hit <= most_covered * F.col(f"{leaks}.n_words")), "searched")
    clean, leaky = [kept.where(hit == 0)], kept.where(hit > 0)
    while not leaky.isEmpty():
        cut = _span_cutter()(F.col(text), F.col(f"{leaks}.spans"))
        searched = stored(search(leaky.withColumn(text, cut)), "cut")
        clean, leaky = [*clean, searched.where(hit == 0)], searched.where(hit > 0)
    return reduce(DataFrame.unionByName, clean).select(*names)
