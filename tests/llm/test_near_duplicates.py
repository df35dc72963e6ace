"""Fingerprints and groups against plain comparisons of all pairs."""

import re

import numpy as np
import pyarrow as pa
import xxhash

from storelens.llm.near_duplicates import connect, drop_near_duplicates, find_groups, fingerprints, link_values, place, plant_tree


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(values, reach):
    """The smallest index of each value's group, by comparing all pairs."""
    labels = list(range(len(values)))
    for i, a in enumerate(values):
        for j in range(i):
            if bin(a ^ values[j]).count("1") <= reach and labels[i] != labels[j]:
                old, new = max(labels[i], labels[j]), min(labels[i], labels[j])
                labels = [new if x == old else x for x in labels]
    return labels


def close_values(count, seed):
    """Random fingerprints in chains of neighbours a few bits apart."""
    random = np.random.default_rng(seed)
    values = [int(v) for v in random.integers(0, 1 << 62, count // 4)]
    while len(values) < count:
        values.append(values[random.integers(len(values))] ^ sum(1 << int(b) for b in random.choice(62, random.integers(1, 6), False)))
    return sorted(set(values))


def test_fingerprints():
    texts = ["", None, "one", "Two\twords", "a b c", "\x0b\x0c \r\n", "É é Ab  c" * 5, "the same words again and " * 400, " x y z w"]
    assert fingerprints(pa.array([t or "" for t in texts])).tolist() == [slow_fingerprint(t) for t in texts]


def test_tree_search_finds_every_link():
    values = close_values(1500, 1)
    array, wanted = np.array(values, np.uint64), slow_groups(values, 3)
    assert link_values(array, np.ones(len(values), bool), 3).tolist() == wanted
    # Every pair within reach meets in a leaf that one of the two owns.
    tree, met = plant_tree(array, 8), set()
    for leaf, rows, own in place(tree, array, 3):
        for i in rows[own]:
            met |= {(int(i), int(j)) for j in rows}
    close = [(i, j) for i in range(len(values)) for j in range(i) if bin(values[i] ^ values[j]).count("1") <= 3]
    assert close and all(pair in met for pair in close)


def test_connect_finds_the_smallest_node_of_long_chains(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 400)] + [(500, 500)]
    roots = {r["node"]: r["root"] for r in connect(spark.createDataFrame(links, "a long, b long")).collect()}
    assert roots == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 400)}}


def made_up_documents():
    story = "it was a long day at the shop and nobody came in to buy a thing until the rain had stopped at last in the evening " * 4
    texts = [story, story + "x", story.upper(), None, "", " ", "short", "short", "another text of a few words", story.replace("rain", "snow")]
    return [(20 - i, t, "kept") for i, t in enumerate(texts)] + [(3, "twice", "a"), (3, "twice", "a"), (None, "lost", "b")]


def test_groups_are_those_of_all_pairs(spark):
    rows = made_up_documents()
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    found = find_groups(docs).collect()
    assert len(found) == len(rows)
    prints = sorted({slow_fingerprint(t) for _, t, _ in rows})
    group = dict(zip(prints, slow_groups(prints, 3)))
    smallest = {}
    for i, t, _ in rows:
        g = group[slow_fingerprint(t)]
        smallest[g] = min((x for x in (i, smallest.get(g)) if x is not None), default=None)
    for r in found:
        assert r["component_id"] == smallest[group[r["fingerprint"] % (1 << 64)]]
    kept = drop_near_duplicates(docs).collect()
    assert sorted((r["doc_id"] for r in kept), key=repr) == sorted(smallest.values(), key=repr)
    assert {tuple(r) for r in kept} <= set(rows)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert find_groups(docs).count() == drop_near_duplicates(docs).count() == 0


def test_unrelated_texts_under_one_id_are_all_kept(spark):
    a, b, c, d = (" ".join(f"{name}{n * n}" for n in range(60)) for name in ("red", "oak", "sea", "tin"))
    rows = [(1, a), (2, a), (1, b), (3, b), (None, c), (None, c), (None, d)]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["text"], r["doc_id"]) for r in kept if r["doc_id"]) == sorted([(a, 1), (b, 1)])
    assert sorted(r["text"] for r in kept if r["doc_id"] is None) == sorted([c, d])
