"""Encoding texts with a byte-pair merge list compiled into an automaton, and decoding token ids.

The automaton reads tokens: it accepts exactly the token sequences that the merge list makes of a
word. It starts with one state that any symbol leads back to. Each merge of `a` and `b` into `c`
then adds a gadget. `a` leads to a new state that has all arcs of its old one but `b`, and
wherever `a` could be read, `c` can be read too. So every word spells a single path, and as each
start of a path is the path of that part of the word, one pass over the word finds it.

A state stores only the arc that it lacks. Its other arcs are those of the state it was made from.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.words import as_strings, pieces

# Entries of each memory of strings, words and arcs that a task keeps.
_REMEMBERED = 500_000


class MergeAutomaton:
    """The token sequences that a merge list makes. Merges join earlier tokens, each into a new one."""

    def __init__(self, symbols: list[int]):
        self.made = dict.fromkeys(symbols, 0)  # token -> number of the merge that made it
        self.parts: dict[int, tuple[int, int]] = {}
        self.lacking: dict[tuple[int, int], int] = {}  # (a, b) -> the merge since when b can't follow a

    def add_merge(self, left: int, right: int, token: int) -> None:
        if left not in self.made or right not in self.made or token in self.made:
            raise ValueError(f"merge {len(self.parts) + 1} must join two earlier tokens into a new one")
        number = len(self.parts) + 1
        self.made[token] = number
        self.parts[token] = left, right
        self.lacking[left, right] = number

    def has_arc(self, last: int, token: int) -> bool:
        """Whether `token` can be read in the state that `last` leads to.

        Follows the arc back through the gadgets that copied it, to the first state or to its loss.
        """
        made, parts = self.made, self.parts
        now = len(parts)
        while True:
            if self.lacking.get((last, token), now + 1) <= now:
                return False
            newest = max(made[last], made[token])
            if newest == 0:
                return True
            now = newest - 1
            if last == token:
                token, last = parts[token]
            elif made[token] == newest:
                left, right = parts[token]
                if last == left == right:
                    return False
                token = left
            else:
                last = parts[last][1]


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def _lower(text: str) -> str:
    """Lower case letter by letter: a sigma stays the same at the end of a word."""
    return text.replace("Σ", "σ").lower()


def _normalizer(spec: dict) -> Callable[[str], str]:
    if spec["type"] == "NFC":
        return lambda text: unicodedata.normalize("NFC", text)
    if spec["type"] == "Lowercase":
        return _lower
    if spec["type"] == "Replace" and "Regex" in spec["pattern"]:
        pattern, content = regex.compile(spec["pattern"]["Regex"]), spec["content"]
        return lambda text: pattern.sub(lambda _: content, text)
    raise ValueError(f"no support for the normalizer {spec}")


class WordTokenizer:
    """A byte-pair tokenizer with marked word ends, built from the text of its JSON file.

    Supports files that lower-case or otherwise normalise a text, take the words that match a
    pattern, and merge each word's bytes. Words must not hold spaces. Any other kind raises ValueError.
    """

    def __init__(self, file: str):
        spec = json.loads(file)
        model, steps = spec["model"], spec["pre_tokenizer"].get("pretokenizers", [])
        suffix = model.get("end_of_word_suffix")
        if (
            model["type"] != "BPE" or not suffix or model.get("continuing_subword_prefix") or model.get("ignore_merges")
            or [s["type"] for s in steps] != ["Split", "ByteLevel"] or spec.get("decoder")
            or (steps[0]["behavior"], steps[0]["invert"]) != ("Removed", True) or steps[1]["use_regex"] or steps[1]["add_prefix_space"]
            or any(" " in word for word in regex.findall(steps[0]["pattern"]["Regex"], "a b 1 2 . ."))
            or any(t["normalized"] or t["single_word"] or t["lstrip"] or t["rstrip"] for t in spec["added_tokens"])
        ):
            raise ValueError("not a byte-level tokenizer with marked word ends")
        self.spec = spec["normalizer"], steps[0]["pattern"]["Regex"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        vocabulary: dict[str, int] = model["vocab"]
        letters = byte_letters()
        self.automaton = MergeAutomaton([vocabulary[s + end] for s in letters for end in ("", suffix)])
        for merge in model["merges"]:
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            self.automaton.add_merge(vocabulary[left], vocabulary[right], vocabulary[left + right])
        self.letters = dict(enumerate(letters))
        # Tokens within a word, and tokens that end it, without their mark.
        self.inner = {s: n for s, n in vocabulary.items() if not s.endswith(suffix)}
        self.final = {s.removesuffix(suffix): n for s, n in vocabulary.items() if s.endswith(suffix)}
        # The size of the longest token within a word by its first three letters.
        self.reach: dict[str, int] = {}
        for name in self.inner:
            self.reach[name[:3]] = max(len(name), self.reach.get(name[:3], 0))
        names = vocabulary | self.special
        self.labels = [""] * (max(names.values()) + 1)
        for name, number in names.items():
            self.labels[number] = name

    def word_encoder(self) -> Callable[[str], tuple[int, ...]]:
        """A function from a word to the labels of the path that it spells."""
        inner, final, reach, letters, count = self.inner, self.final, self.reach, self.letters, len(self.labels)
        has_arc = _Memory(lambda pair: self.automaton.has_arc(*divmod(pair, count)))

        def encode_word(word: str) -> tuple[int, ...]:
            text = word if word.isascii() and word.isprintable() else word.encode().decode("latin-1").translate(letters)
            size, place, path, places = len(text), 0, [], []
            # Only one path leads to any place in the word. So a place without a way on is never tried again.
            closed = set()
            while True:
                token = final.get(text[place:])
                if token is not None and (not path or has_arc[path[-1] * count + token]):
                    path.append(token)
                    return tuple(path)
                for end in range(min(size - 1, place + reach.get(text[place : place + 3], 2)), place, -1):
                    token = inner.get(text[place:end])
                    if token is not None and end not in closed and (not path or has_arc[path[-1] * count + token]):
                        path.append(token)
                        places.append(place)
                        place = end
                        break
                else:
                    closed.add(place)
                    path.pop()
                    place = places.pop()

        return encode_word

    def encoder(self) -> Callable[[str], np.ndarray]:
        """A function from a text to its token ids, which remembers the strings and words it has met."""
        normalizer, pattern = self.spec
        steps = [_normalizer(s) for s in (normalizer or {"normalizers": []}).get("normalizers", [normalizer])]
        words = regex.compile(pattern)
        special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")

        def encode_string(string: str) -> tuple[int, ...]:
            for step in steps:
                string = step(string)
            return tuple(chain.from_iterable(map(by_word.__getitem__, words.findall(string))))

        by_word, by_string = _Memory(self.word_encoder()), _Memory(encode_string)

        def encode(text: str) -> np.ndarray:
            found = []
            for nth, part in enumerate(special.split(text) if self.special else [text]):
                # No word reaches over a space, so the strings between spaces can be encoded one by one.
                found.extend([[self.special[part]]] if nth % 2 else map(by_string.__getitem__, part.split(" ")))
            return np.fromiter(chain.from_iterable(found), np.int32)

        return encode


class _Memory(dict):
    """Results of a function by its argument. A full memory starts anew, which costs time only."""

    def __init__(self, function: Callable):
        self.function = function

    def __missing__(self, key):
        if len(self) >= _REMEMBERED:
            self.clear()
        self[key] = found = self.function(key)
        return found


def read_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a JSON file on the driver; tasks get it sent along."""
    with open(path, encoding="utf-8") as file:
        return WordTokenizer(file.read())


def encode_texts(docs: DataFrame, tokenizer: WordTokenizer, text: str = "text", tokens: str = "tokens") -> DataFrame:
    """All rows with the token ids of their whole text in the column `tokens`, which replaces one so named.

    Null and empty texts have no tokens. A special token's name within a text becomes that token;
    none is added. Repeated rows stay. Other columns are kept as they are.
    """

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode_text = tokenizer.encoder()
        for texts in batches:
            found = [_as_lists([encode_text(t) for t in piece.to_pylist()]) for piece in pieces(texts)]
            yield pa.concat_arrays(found) if found else pa.array([], pa.list_(pa.int32()))

    return docs.withColumn(tokens, encode(text))


def _as_lists(rows: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(rows)))


def decode_tokens(docs: DataFrame, tokenizer: WordTokenizer, tokens: str = "tokens", text: str = "decoded") -> DataFrame:
    """All rows with the names of their tokens, joined by spaces, in the column `text`, which replaces one so named.

    Word ends stay marked and special tokens stay in place, so nothing is lost. Null and empty
    lists give an empty text, and so does a null or unknown id within a list.
    """

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        labels = pa.array([*tokenizer.labels, ""])
        for lists in batches:
            ids = pc.fill_null(lists.flatten(), -1).to_numpy(zero_copy_only=False)
            known = np.where((ids >= 0) & (ids < len(labels) - 1), ids, len(labels) - 1)
            sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
            ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            named = pa.ListArray.from_arrays(pa.array(ends), labels.take(pa.array(known)))
            yield as_strings(pc.binary_join(named, " "))

    return docs.withColumn(text, decode(tokens))
