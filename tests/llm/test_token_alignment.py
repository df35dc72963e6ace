"""Aligned tokens and rated links against a plain version, document by document."""

import os
import random
from collections import Counter

import numpy as np
import pytest

from storelens.llm import token_alignment
from storelens.llm.token_alignment import align, align_texts, rate_links, read_byte_level, read_pieces

FOLDER = os.environ["TOKENIZER_DIR"]
ODD = [
    None, "", " ", "plain words, twice", "plain words, twice", "<|endoftext|> and <s> are text", "a▁b can't be spelled",
    "漢字 and ñandú 😀", "\x00\t\n  x", " " * 150_000 + "end", "deep " * 3000, "xqzj" * 2000,
]


@pytest.fixture(scope="module")
def tokenizers():
    return read_byte_level(f"{FOLDER}/byte_bpe_50k.json"), read_pieces(f"{FOLDER}/piece_bpe_32k.model")


def plain_groups(sides, text):
    """Groups of token ids, cut at the bytes where tokens of both sides end."""
    expected = f" {text}".encode()
    ends = []
    for side in sides:
        names, ids = side.token_bytes(), side.encoder()([text or ""])[0]
        if not text or b"".join(names[i] for i in ids) != expected:
            return []
        ends.append(list(zip(np.cumsum([len(names[i]) for i in ids]).tolist(), ids)))
    groups, start = [], 0
    for end in sorted({e for e, _ in ends[0]} & {e for e, _ in ends[1]}):
        groups.append([[i for e, i in side if start < e <= end] for side in ends] if len(expected) < 300 else (start, end))
        start = end
    return groups


def test_groups_and_counts_match_a_plain_version(spark, tokenizers, monkeypatch):
    monkeypatch.setattr(token_alignment, "BLOCK_BYTES", 60)
    texts = [t for t in ODD if t is None or len(t) < 300]
    docs = spark.createDataFrame(list(enumerate(texts)), "n int, text string").repartition(2)
    rows = {r["doc_id"]: r for r in rate_links(align_texts(docs, *tokenizers, doc_id="n"), tokenizers[1]).collect()}
    groups = [plain_groups(tokenizers, t) for t in texts]
    links = [Counter((a, b) for g in own for a in g[0] for b in g[1]) for own in groups]
    count = Counter(pair for own in links for pair in own)
    best = {a: max(n for (x, _), n in count.items() if x == a) for a, _ in count}
    assert len(rows) == len(texts)
    for n, (own, linked) in enumerate(zip(groups, links)):
        row = rows[n]
        assert row["groups"] == ";".join("|".join(",".join(map(str, side)) for side in g) for g in own)
        assert (row["n_a"], row["n_b"], row["n_groups"]) == (sum(len(g[0]) for g in own), sum(len(g[1]) for g in own), len(own))
        assert row["n_links"] == linked.total()
        assert row["count_sum"] == sum(times * count[pair] for pair, times in linked.items())
        assert row["n_best"] == sum(times for pair, times in linked.items() if count[pair] == best[pair[0]])


def test_long_texts_are_whole(spark, tokenizers):
    """Each text's tokens come back in order, and the groups are cut at all common ends."""
    docs = spark.createDataFrame([(t, t) for t in ODD if t and len(t) >= 300], "doc_id string, text string")
    for row in align_texts(docs, *tokenizers).collect():
        groups = [g.split("|") for g in row["groups"].split(";")]
        for side, tokenizer in enumerate(tokenizers):
            ids = [int(i) for g in groups for i in g[side].split(",")]
            assert ids == list(tokenizer.encoder()([row["doc_id"]])[0])
        assert len(groups) == row["n_groups"] == len(plain_groups(tokenizers, row["doc_id"]))


def test_any_two_sequences_align(monkeypatch):
    """Random token ends, with documents long enough to be aligned in parts."""
    monkeypatch.setattr(token_alignment, "PART_TOKENS", 5)
    random.seed(2)
    for _ in range(300):
        ends, starts, total = ([], []), ([], []), 0
        for _ in range(random.randint(1, 5)):
            size = random.randint(1, 60)
            for side in (0, 1):
                starts[side].append(len(ends[side]))
                ends[side].extend(total + e for e in sorted({*random.choices(range(1, size + 1), k=size // 3), size}))
            total += size
        found = align(*map(np.array, ends), *map(np.array, starts))
        common = sorted(set(ends[0]) & set(ends[1]))
        assert [(ends[0][a - 1], ends[1][b - 1]) for a, b in found.cuts] == [(e, e) for e in common]
        links = Counter((a, b) for a0, a1, b0, b1 in found.links for a in range(a0, a1 + 1) for b in range(b0, b1 + 1))
        group = [np.searchsorted(common, e) for e in ends]
        assert links == Counter((a, b) for a, g in enumerate(group[0]) for b, h in enumerate(group[1]) if g == h)


def test_empty_table(spark, tokenizers):
    assert rate_links(align_texts(spark.createDataFrame([], "doc_id long, text string"), *tokenizers), tokenizers[1]).collect() == []
