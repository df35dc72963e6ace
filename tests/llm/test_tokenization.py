"""Encoding through the merge automaton against the reference tokenizer library, and exact decoding."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from storelens.llm.tokenization import MergeAutomaton, decode_tokens, encode_texts, read_tokenizer

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = [
    "", None, "Hello, world's 123 words!", "<|startoftext|>Hi <|endoftext|><|endoftext|>", "ΣΟΦΟΣ ǅ İ ß", "é ½ 漢字 😀",
    "a" * 5000, "tab\tand wide spaces\x1c", "!" * 999, "Hello, world's 123 words!",
]


@pytest.fixture(scope="module")
def tokenizer():
    return read_tokenizer(PATH)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def test_texts_encode_and_decode_like_the_library(spark, tokenizer, library):
    docs = spark.createDataFrame([(n, t, "kept") for n, t in enumerate(ODD)], "n int, text string, decoded string")
    rows = decode_tokens(encode_texts(docs, tokenizer), tokenizer, text="back").orderBy("n").collect()
    for row, text in zip(rows, ODD, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert row["tokens"] == ids
        assert row["back"] == library.decode(ids, skip_special_tokens=False)
        assert row["decoded"] == "kept"


def test_empty_table_and_odd_token_lists(spark, tokenizer):
    none = spark.createDataFrame([], "text string")
    assert encode_texts(none, tokenizer).collect() == []
    lists = spark.createDataFrame([(1, None), (2, []), (3, [None, 10**6]), (4, [49406])], "n int, tokens array<int>")
    assert [r["decoded"] for r in decode_tokens(lists, tokenizer).orderBy("n").collect()] == ["", "", " ", "<|startoftext|>"]


@settings(deadline=None, max_examples=300)
@given(st.text(alphabet="aabehinrst 'sS!.1\né漢İΣ<|endoftext|>", max_size=60))
def test_any_text_encodes_like_the_library(text):
    assert _encode(text).tolist() == _library.encode(text, add_special_tokens=False).ids


_encode, _library = read_tokenizer(PATH).encoder(), Tokenizer.from_file(PATH)


@given(st.lists(st.tuples(st.integers(0, 9), st.integers(0, 9)), max_size=8, unique=True), st.text("ab", min_size=1, max_size=12))
def test_one_path_spells_each_word(choices, word):
    """The paths of the automaton against merging rule by rule."""
    names, merges = ["a", "b"], []
    for left, right in choices:
        if left < len(names) and right < len(names) and names[left] + names[right] not in names:
            merges.append((left, right))
            names.append(names[left] + names[right])
    automaton = MergeAutomaton([0, 1])
    for number, (left, right) in enumerate(merges):
        automaton.add_merge(left, right, number + 2)

    merged = ["ab".index(c) for c in word]
    for number, pair in enumerate(merges):
        at = 0
        while at < len(merged) - 1:
            if tuple(merged[at : at + 2]) == pair:
                merged[at : at + 2] = [number + 2]
            at += 1

    paths = [([], "")]
    spelled = []
    while paths:
        path, text = paths.pop()
        if text == word:
            spelled.append(path)
        for token, name in enumerate(names):
            if word.startswith(text + name) and (not path or automaton.has_arc(path[-1], token)):
                paths.append(([*path, token], text + name))
    assert spelled == [merged]


def test_merges_must_join_earlier_tokens():
    with pytest.raises(ValueError, match="merge 1"):
        MergeAutomaton([0, 1]).add_merge(0, 5, 2)
