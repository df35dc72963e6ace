"""Benchmark passages against a plain search for every window."""

import random
import re

from storelens.llm import decontamination
from storelens.llm.decontamination import find_leaks, remove_leaks


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def slow_leaks(text, items, window):
    doc, hit, found = words(text), set(), set()
    for item, item_text in items:
        w = words(item_text)
        size = min(window, len(w))
        windows = {tuple(w[i : i + size]) for i in range(len(w) - size + 1)} if size else set()
        for i in range(len(doc) - size + 1 if size else 0):
            if tuple(doc[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(item)
    return len(doc), len(hit), sorted(str(i) for i in found if i is not None)


def made_up_tables():
    """Random texts over few words, so that windows overlap and repeat, and odd rows."""
    rng = random.Random(5)
    text = lambda n: " ".join(rng.choice(["a", "B", "c,", "d", "é"]) for _ in range(n))
    items = [(i, text(rng.randint(0, 9))) for i in range(25)] + [(None, text(7)), (3, text(6)), (99, None), (98, "?!")]
    docs = [text(rng.randint(0, 60)) for _ in range(150)] + [None, "", "...", "x " * 200_000 + text(30), "a-b_C"]
    return items, docs + docs[:10]


def test_same_as_comparing_every_window(spark):
    items, docs = made_up_tables()
    for window in (4, 6):
        table = spark.createDataFrame([(i, t, "old") for i, t in enumerate(docs)], "id int, text string, leaks string")
        found = find_leaks(table, spark.createDataFrame(items, "item_id int, text string"), window=window).collect()
        assert len(found) == len(docs)
        for r in found:
            got = r["leaks"]
            assert (got["n_words"], got["n_hit"], got["items"]) == slow_leaks(r["text"], items, window)
            assert sum(s["last"] - s["first"] + 1 for s in got["spans"]) == got["n_hit"]


def test_nothing_is_left_to_find_after_removal(spark):
    items, docs = made_up_tables()
    items = spark.createDataFrame([i for i in items if len(words(i[1])) >= 5], "item_id int, text string")
    table = spark.createDataFrame(list(enumerate(docs)), "id int, text string")
    clean = remove_leaks(table, items, window=6)
    assert clean.columns == ["id", "text"]
    assert find_leaks(clean, items, window=6).where("leaks.n_hit > 0").count() == 0
    untouched = {r["id"] for r in find_leaks(table, items, window=6).where("leaks.n_hit = 0").collect()}
    left = {r["id"]: r["text"] for r in clean.collect()}
    assert all(left[i] == docs[i] for i in untouched)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id int, text string")
    docs = spark.createDataFrame([("some text",), (None,)], "text string")
    assert [r["leaks"]["n_hit"] for r in find_leaks(docs, none).collect()] == [0, 0]
    assert remove_leaks(docs.limit(0), none).count() == 0


def test_many_item_groups_cut_like_one(spark, monkeypatch):
    items, docs = made_up_tables()
    items = spark.createDataFrame([*items, (200, "l m n"), (201, "v w k")], "item_id int, text string")
    # Cutting one item brings the ends of the other together.
    table = spark.createDataFrame(list(enumerate([*docs, "q q q q l v w k m n r r r r"])), "id int, text string")
    texts = lambda: {r["id"]: r["text"] for r in remove_leaks(table, items, window=6, most_covered=0.7).collect()}
    once = texts()
    monkeypatch.setattr(decontamination, "AUTOMATON_WORDS", 60)
    assert len(list(decontamination._item_groups(items, "item_id", "text"))) > 2
    assert texts() == once
    assert once[len(docs)].split() == "q q q q r r r r".split()


def test_mostly_covered_documents_go(spark):
    items = spark.createDataFrame([(1, "a b c d")], "item_id int, text string")
    docs = spark.createDataFrame([(1, "a b c d x y z"), (2, "a b c d w x y z"), (3, "a b c d"), (4, ""), (5, None)], "id int, text string")
    left = {r["id"]: r["text"] for r in remove_leaks(docs, items).collect()}
    assert left == {2: " w x y z", 4: "", 5: None}


def test_a_task_searches_and_cuts_in_one_python_process(spark, capsys):
    items = spark.createDataFrame([(1, "a b c d")], "item_id int, text string")
    remove_leaks(spark.createDataFrame([(1, "a b c d w x y z")], "id int, text string"), items).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
