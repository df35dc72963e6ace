"""Aligning the tokens that two tokenizers make of the same texts, and rating the links.

Both token sequences cover the same bytes. Wherever a token of each ends at the same byte, they are
cut into groups, and tokens of one group are linked. All documents of a batch advance in lockstep:
one state vector holds each document's place in both sequences, every step moves the pointer that is
behind, or both at a cut, and finished documents leave the vector. Very long documents enter it in
several parts, each from a common end on.

A link's count is the number of documents, in the whole corpus, that link the same two token ids.
Documents are handled in blocks. Only a block's distinct id pairs are counted over the corpus, and
the counts return to their blocks.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.llm.storage import stored
from storelens.llm.tokenization import byte_letters
from storelens.llm.words import as_strings, pieces

# Text whose links are counted together.
BLOCK_BYTES = 12 << 20
# Documents with more tokens are aligned in parts of about this many.
PART_TOKENS = 512
# Links held at once while they are counted.
_LINKS = 1 << 22
# The fast encoder can't take longer runs of white space.
_LONG_GAP = re.compile(r"\s{100000}")
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

Encode = Callable[[list[str]], list[Sequence[int]]]


@dataclass(frozen=True)
class ByteLevelTokens:
    """A byte-level tokenizer from the text of its JSON file. It reads a text with a space before it."""

    file: str

    def token_bytes(self) -> list[bytes]:
        value = {letter: n for n, letter in enumerate(byte_letters())}
        spec = json.loads(self.file)
        names = spec["model"]["vocab"]
        tokens = {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
        tokens |= {n: bytes(map(value.__getitem__, name)) for name, n in names.items()}
        return [tokens.get(n, b"") for n in range(max(tokens) + 1)]

    def encoder(self) -> Encode:
        import tiktoken
        from tokenizers import Tokenizer

        ranks = {token: n for n, token in enumerate(self.token_bytes()[: len(json.loads(self.file)["model"]["vocab"])])}
        fast = tiktoken.Encoding("", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})

        def slow(text: str) -> list[int]:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            tokenizer = Tokenizer.from_str(self.file)
            tokenizer.encode_special_tokens = True
            return tokenizer.encode(text, add_special_tokens=False).ids

        return lambda texts: [
            slow(" " + t) if len(t) >= 100_000 and _LONG_GAP.search(t) else fast.encode_to_numpy(" " + t, disallowed_special=())
            for t in texts
        ]


@dataclass(frozen=True)
class PieceTokens:
    """A SentencePiece tokenizer from the bytes of its model file. It puts a space before a text itself."""

    model: bytes

    def _open(self):
        from sentencepiece import SentencePieceProcessor

        return SentencePieceProcessor(model_proto=self.model)

    def token_bytes(self) -> list[bytes]:
        pieces = self._open()
        names = [(n, pieces.id_to_piece(n)) for n in range(pieces.get_piece_size())]
        return [bytes([int(s[3:5], 16)]) if pieces.is_byte(n) else s.replace("▁", " ").encode() for n, s in names]

    def encoder(self) -> Encode:
        pieces = self._open()
        return lambda texts: pieces.encode(texts, num_threads=1)


def read_byte_level(path: str) -> ByteLevelTokens:
    with open(path, encoding="utf-8") as file:
        return ByteLevelTokens(file.read())


def read_pieces(path: str) -> PieceTokens:
    with open(path, "rb") as file:
        return PieceTokens(file.read())


class _Side:
    """One of the tokenizers, opened in a task."""

    def __init__(self, tokenizer: ByteLevelTokens | PieceTokens):
        names = tokenizer.token_bytes()
        self.encode, self.names = tokenizer.encoder(), pa.array(names, pa.binary())
        self.sizes = np.array([len(n) for n in names], np.int64)

    def tokens(self, texts: list[str], expected: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
        """Each text's token ids, and whether they spell the expected bytes."""
        ids = [np.array(i, np.int32) for i in self.encode(texts)]
        ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
        named = pa.ListArray.from_arrays(pa.array(ends), self.names.take(pa.array(np.concatenate(ids))))
        return ids, pc.equal(pc.binary_join(named, b""), expected).to_numpy(zero_copy_only=False)


@dataclass
class Alignment:
    """cuts: places right behind the last tokens of each group, in both sequences. links: blocks of linked
    tokens, as the first and last token of either sequence; every linked pair lies in one block."""

    cuts: np.ndarray
    links: np.ndarray


def align(ends_a: np.ndarray, ends_b: np.ndarray, starts_a: np.ndarray, starts_b: np.ndarray) -> Alignment:
    """Align the sequences of a batch. `ends_` has the byte where each token ends, counted through the
    batch; `starts_` the first token of each document that has any."""
    stops = np.append(starts_a[1:], len(ends_a))
    long = np.flatnonzero(stops - starts_a > 2 * PART_TOKENS)
    if len(long):
        # Further starts: the first common end from every PART_TOKENS-th token on.
        inner = np.concatenate([np.arange(starts_a[n] + PART_TOKENS, stops[n] - 1, PART_TOKENS) for n in long])
        more = _steps(ends_a, ends_b, inner, np.searchsorted(ends_b, ends_a[inner]), None).cuts
        starts = np.unique(np.concatenate([np.stack([starts_a, starts_b], 1), more]), axis=0)
        starts_a, starts_b = starts[starts[:, 0] < len(ends_a)].T
        stops = np.append(starts_a[1:], len(ends_a))
    found = _steps(ends_a, ends_b, starts_a, starts_b, stops)
    found.cuts = found.cuts[np.argsort(found.cuts[:, 0])]
    return found


def _steps(ends_a: np.ndarray, ends_b: np.ndarray, a: np.ndarray, b: np.ndarray, stops: np.ndarray | None) -> Alignment:
    """Move all pointers step by step until they reach `stops`, or their first cut if there are none."""
    group_a, group_b, new_a, new_b = a, b, a, b
    cuts, links = [], []
    while len(a):
        # A token that has just joined its group is linked to all tokens of the other side so far.
        links.append((new_a, a, new_b, b))
        end_a, end_b = ends_a[a], ends_b[b]
        cut, move_a, move_b = end_a == end_b, end_a <= end_b, end_b <= end_a
        a, b = a + move_a, b + move_b
        cuts.append((a[cut], b[cut]))
        group_a, group_b = np.where(cut, a, group_a), np.where(cut, b, group_b)
        new_a, new_b = np.where(move_a, a, group_a), np.where(move_b, b, group_b)
        going = ~cut if stops is None else a < stops
        if not going.all():
            a, b, group_a, group_b, new_a, new_b = (x[going] for x in (a, b, group_a, group_b, new_a, new_b))
            stops = stops if stops is None else stops[going]
    return Alignment(
        np.concatenate([np.stack(c, 1) for c in cuts] or [np.empty((0, 2), np.int64)]),
        np.concatenate([np.stack(x, 1) for x in links] or [np.empty((0, 4), np.int64)]),
    )


def _count_links(links: np.ndarray, keys_a: np.ndarray, ids_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct links and how often each occurs. A link's key is the sum of its tokens' ones."""
    widths = links[:, 3] - links[:, 2] + 1
    sizes = (links[:, 1] - links[:, 0] + 1) * widths
    ends, found, start = np.cumsum(sizes), [], 0
    while start < len(links):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + _LINKS, side="right")))
        block = np.repeat(np.arange(start, stop), sizes[start:stop])
        nth = np.arange(len(block)) - np.repeat(ends[start:stop] - sizes[start:stop] - before, sizes[start:stop])
        a, b = links[block, 0] + nth // widths[block], links[block, 2] + nth % widths[block]
        found.append(np.unique(keys_a[a] + ids_b[b], return_counts=True))
        start = stop
    if len(found) == 1:
        return found[0]
    keys, at = np.unique(np.concatenate([k for k, _ in found] or [np.empty(0, np.int64)]), return_inverse=True)
    return keys, np.bincount(at, np.concatenate([n for _, n in found] or [np.empty(0)]), len(keys)).astype(np.int64)


class _Aligner:
    """Aligns pieces of text in a task."""

    def __init__(self, first: ByteLevelTokens | PieceTokens, second: ByteLevelTokens | PieceTokens):
        self.a, self.b = _Side(first), _Side(second)
        count_a, count_b = len(self.a.sizes), len(self.b.sizes)
        self.names = pa.array(
            [f"{n}{mark}" for count, marks in ((count_a, ",|"), (count_b, (",", ";", ""))) for mark in marks for n in range(count)]
        )

    def rows(self, texts: pa.StringArray) -> tuple[pa.StructArray, np.ndarray, np.ndarray]:
        """The numbers and groups of each text; its distinct links (text number x 2^40 + id pair); how often each occurs."""
        plain = texts.to_pylist()
        expected = pc.binary_join_element_wise(" ", texts, "").cast(pa.binary())
        ids_a, same_a = self.a.tokens(plain, expected)
        ids_b, same_b = self.b.tokens(plain, expected)
        # The second tokenizer has no tokens for an empty text, so that counts as different bytes.
        used = np.flatnonzero(same_a & same_b)
        sizes_a, sizes_b, groups = (np.zeros(len(texts), np.int64) for _ in range(3))
        sizes_a[used], sizes_b[used] = [len(ids_a[n]) for n in used], [len(ids_b[n]) for n in used]
        a, b = (np.concatenate([np.empty(0, np.int32), *(ids[n] for n in used)]) for ids in (ids_a, ids_b))
        starts_a, starts_b = np.cumsum(sizes_a) - sizes_a, np.cumsum(sizes_b) - sizes_b
        found = align(np.cumsum(self.a.sizes[a]), np.cumsum(self.b.sizes[b]), starts_a[used], starts_b[used])
        owner = np.repeat(np.arange(len(texts)), sizes_a)
        groups += np.bincount(owner[found.cuts[:, 0] - 1], minlength=len(texts))
        links, times = _count_links(found.links, (owner << 40) + a.astype(np.int64) * len(self.b.sizes), b)
        rows = pa.StructArray.from_arrays(
            [pa.array(sizes_a), pa.array(sizes_b), pa.array(groups), self._groups_text(a, b, found.cuts, sizes_a + sizes_b, starts_b + sizes_b)],
            ["n_a", "n_b", "n_groups", "groups"],
        )
        return rows, links, times

    def _groups_text(self, a: np.ndarray, b: np.ndarray, cuts: np.ndarray, sizes: np.ndarray, ends_b: np.ndarray) -> pa.Array:
        """Each text's groups as `a1,a2|b1;a3|b2,b3`."""
        last_a, last_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        last_a[cuts[:, 0] - 1] = 1
        last_b[cuts[:, 1] - 1] = 1
        # A group's first tokens follow those of the groups before it, its second tokens follow its first ones.
        before_b, upto_a = np.append(0, cuts[:, 1]), np.append(cuts[:, 0], len(a))
        place_a = np.arange(len(a)) + before_b[np.cumsum(last_a) - last_a]
        place_b = np.arange(len(b)) + upto_a[np.cumsum(last_b) - last_b]
        last_b[ends_b[ends_b > 0] - 1] = 2
        named = np.empty(len(a) + len(b), np.int64)
        named[place_a] = a + last_a * len(self.a.sizes)
        named[place_b] = b + last_b * len(self.b.sizes) + 2 * len(self.a.sizes)
        ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), self.names.take(pa.array(named))), "")


def align_texts(
    docs: DataFrame, first: ByteLevelTokens | PieceTokens, second: ByteLevelTokens | PieceTokens,
    doc_id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """The aligned tokens of each whole text: doc_id, n_a, n_b, n_groups and groups.

    n_a and n_b count the tokens of both tokenizers, and `groups` lists their ids, like
    `a1,a2|b1;a3|b2,b3`. A text has no tokens and no groups if it is null or empty, or if the tokens
    of either side don't spell it exactly. Each row is aligned on its own, also if it repeats another
    one; other columns are not read. The further columns are for `rate_links`.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, task, block = _Aligner(first, second), TaskContext.get().partitionId(), 0
        held, size = [], 0
        for batch in batches:
            start = 0
            for texts in pieces(batch["text"]):
                held.append((batch["doc_id"].slice(start, len(texts)), *aligner.rows(texts)))
                start, size = start + len(texts), size + texts.nbytes
                if size >= BLOCK_BYTES:
                    yield from _block_rows(held, task << 32 | block)
                    held, size, block = [], 0, block + 1
        if held:
            yield from _block_rows(held, task << 32 | block)

    schema = T.StructType([
        docs.schema["doc_id"],
        *(T.StructField(name, T.LongType()) for name in ("n_a", "n_b", "n_groups")),
        T.StructField("groups", T.StringType()),
        T.StructField("block", T.LongType()),
        T.StructField("links", T.ArrayType(T.IntegerType())),
        T.StructField("times", T.ArrayType(T.IntegerType())),
        T.StructField("pairs", T.ArrayType(T.LongType())),
        T.StructField("holders", T.ArrayType(T.LongType())),
    ])
    return docs.mapInArrow(run, schema)


def _block_rows(held: list[tuple], block: int) -> Iterator[pa.RecordBatch]:
    """The rows of a block. `links` numbers the block's distinct pairs, of which its first row has the list."""
    pairs, holders = np.unique(np.concatenate([links & (1 << 40) - 1 for _, _, links, _ in held]), return_counts=True)
    for nth, (ids, rows, links, times) in enumerate(held):
        ends = np.searchsorted(links >> 40, np.arange(len(ids) + 1)).astype(np.int32)
        summary = [None] * len(ids), [None] * len(ids)
        if nth == 0:
            summary[0][0], summary[1][0] = pairs, holders
        yield pa.RecordBatch.from_arrays(
            [
                ids, *rows.flatten(), pa.array(np.full(len(ids), block)),
                *(
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(values.astype(np.int32)))
                    for values in (np.searchsorted(pairs, links & (1 << 40) - 1), times)
                ),
                *(pa.array(s, pa.list_(pa.int64())) for s in summary),
            ],
            ["doc_id", "n_a", "n_b", "n_groups", "groups", "block", "links", "times", "pairs", "holders"],
        )


def rate_links(aligned: DataFrame, second: ByteLevelTokens | PieceTokens) -> DataFrame:
    """How usual each document's links are: n_links, n_best and count_sum, beside the columns of `aligned`.

    A link's count is the number of documents that link the same two ids. `count_sum` adds up the
    counts of a document's links, and `n_best` says how many of them have the highest count of all
    links of their first id. `aligned` comes from `align_texts`, to which columns may be added, and
    from which the groups may be dropped. Documents without tokens have zeros.
    """
    kept = stored(aligned, "aligned")
    own = kept.where(F.size("pairs") > 0).select(
        F.col("block").alias("home"), F.inline(F.arrays_zip(F.col("pairs").alias("pair"), "holders"))
    )
    first_id = F.floor(F.col("pair") / len(second.token_bytes()))
    counts = own.groupBy("pair").agg(F.sum("holders").alias("count"))
    rated = counts.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy(first_id)))
    returned = own.select("home", "pair").join(rated, "pair")
    rows = kept.drop("pairs", "holders")
    columns = [f for f in rows.schema if f.name not in ("block", "links", "times")]
    schema = T.StructType([*columns, *(T.StructField(name, T.LongType()) for name in ("n_links", "n_best", "count_sum"))])

    def rate(rows: pa.Table, rated: pa.Table) -> pa.Table:
        rated = rated.sort_by("pair")
        count, best = (rated[name].to_numpy() for name in ("count", "best"))
        links, times = (pc.list_flatten(rows[name]).to_numpy() for name in ("links", "times"))
        ends = np.cumsum(pc.list_value_length(rows["links"]).to_numpy())
        values = times.astype(np.int64), times * best[links].astype(np.int64), times * count[links]
        sums = [np.diff(np.concatenate([[0], np.cumsum(v)])[ends], prepend=0) for v in values]
        return pa.table([*(rows[f.name] for f in columns), *map(pa.array, sums)], names=schema.names)

    return rows.groupBy("block").cogroup(returned.groupBy("home")).applyInArrow(rate, schema)
