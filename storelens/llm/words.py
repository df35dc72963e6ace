"""Splitting Arrow text columns into coded words, shared by the text operators.

A batch of texts becomes one flat array of word codes plus the distinct words behind the codes,
so per-word work (hashing, lookups, model scores) runs once per distinct word of the batch and is
spread to the tokens with an array index.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at once; longer batches are cut between rows, never inside a text.
PIECE_BYTES = 2 << 20


def _byte_map(separators: bytes) -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[ord("A") : ord("Z") + 1] += 32
    table[np.frombuffer(separators, np.uint8)] = 32
    return table


# White space separates words; A-Z is lower-cased, all other characters are kept.
BY_SPACE = _byte_map(b"")
# Only digits, letters a-z (after lower-casing) and non-ASCII characters belong to words.
BY_PUNCTUATION = _byte_map(
    bytes(b for b in range(128) if not (48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122))
)


@dataclass
class CodedWords:
    """codes: word codes of all texts in a row; lengths: words per text; vocabulary: code -> word."""

    codes: np.ndarray
    lengths: np.ndarray
    vocabulary: pa.StringArray

    @property
    def starts(self) -> np.ndarray:
        """Position of each text's first word in `codes`, and the end of the last text."""
        return np.concatenate([[0], np.cumsum(self.lengths)])


def as_strings(texts: pa.Array | pa.ChunkedArray) -> pa.StringArray:
    """A plain string array without nulls; a null text becomes empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    return pc.fill_null(texts.cast(pa.string()), "")


def pieces(texts: pa.Array, limit: int = PIECE_BYTES) -> Iterator[pa.StringArray]:
    """Consecutive slices of about `limit` bytes of text, at least one row each."""
    texts = as_strings(texts)
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield texts.slice(start, stop - start)
        start = stop


def split_words(texts: pa.StringArray, byte_map: np.ndarray = BY_SPACE) -> CodedWords:
    """The words of each text after mapping its bytes; an empty text has none."""
    count = len(texts)
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + count + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None and count else np.empty(0, np.uint8)
    mapped = pa.StringArray.from_buffers(
        count, pa.py_buffer((offsets - offsets[0]).astype(np.int32)), pa.py_buffer(byte_map[raw])
    )
    lists = pc.ascii_split_whitespace(mapped)
    coded = lists.flatten().dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False)
    bounds = lists.offsets.to_numpy(zero_copy_only=False)
    empty = pc.index(coded.dictionary, "").as_py()
    if empty >= 0:  # leading and trailing space yields empty strings
        real = codes != empty
        bounds = np.concatenate([[0], np.cumsum(real)])[bounds]
        codes = codes[real]
    return CodedWords(codes, np.diff(bounds), coded.dictionary)
