import random

import numpy as np
import pytest
from pyspark.sql import types as T

from quarry.llm import neartext
from quarry.llm.components import connected_components
from quarry.llm.neartext import near_copies
from quarry.llm.repeats import remove_repeats
from quarry.llm.vectors import near_vectors


def grouped(pairs, nodes):
    """Smallest member of each node's component, by plain search."""
    name = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(name[a], name[b])
            changed |= name[a] != low or name[b] != low
            name[a] = name[b] = low
    return name


def made_up_texts():
    """Random words; near copies with a few words changed, exact copies, and odd texts."""
    draw = random.Random(5)
    word = lambda: "".join(draw.choice("abcdefg") for _ in range(4))
    texts = []
    for _ in range(12):
        base = [word() for _ in range(draw.choice([30, 120, 400]))]
        for _ in range(draw.randint(1, 9)):
            own = [word() if draw.random() < draw.choice([0, 0.01, 0.03]) else w for w in base]
            texts.append(draw.choice([" ", "\n", "  "]).join(own))
    return [*texts, texts[0], texts[0].upper(), None, None, "", " \n", "one two", "one  two", "one", "to " * 500, "to " * 400]


def shingle_set(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} if words else set()


def drifting_texts(copies=40):
    """Versions of one text, each with a word or two changed: neighbours are near copies, far ones are not."""
    draw = random.Random(8)
    words = [str(draw.randrange(10**6)) for _ in range(200)]
    for _ in range(copies):
        words[draw.randrange(200)] = str(draw.randrange(10**6))
        yield " ".join(words)


@pytest.mark.parametrize("block", [200, 3])
def test_near_copies_equal_all_pairs(documents, monkeypatch, block):
    monkeypatch.setattr(neartext, "BLOCK", block)
    texts = made_up_texts() + list(drifting_texts())
    sets = [shingle_set(t) for t in texts]
    links = [(i, j) for i in range(len(sets)) for j in range(i)
             if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])]
    expected = grouped(links, range(len(texts)))
    rows = {r.doc_id: r for r in near_copies(documents(texts)).collect()}
    assert {i: r.component_id for i, r in rows.items()} == expected
    assert all(rows[i].n_shingles == len(s) and rows[i].kept == (expected[i] == i) for i, s in enumerate(sets))


def test_repeats_equal_plain_search(documents):
    texts = made_up_texts() + ["a a a a a a a a a a a a a a b " * 3, "a " * 40, "a " * 20 + "b c d"]
    words = [(t or "").encode().split() for t in texts]
    first = {}
    for i, w in enumerate(words):
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k:k + 13]), i)
    rows = {r.doc_id: r for r in remove_repeats(documents(texts)).collect()}
    for i, w in enumerate(words):
        gone = [False] * len(w)
        for k in range(len(w) - 12):
            if first[tuple(w[k:k + 13])] < i:
                gone[k:k + 13] = [True] * 13
        assert rows[i].n_words == len(w) and rows[i].n_removed == sum(gone)
        assert rows[i].kept_text == b" ".join(x for x, g in zip(w, gone) if not g).decode()
    assert rows[0].text == texts[0] and rows[0].source == "site"


def test_near_vectors_equal_all_pairs(spark):
    draw = np.random.default_rng(2)
    base = draw.standard_normal((40, 24))
    vectors = [*base, *(base[:20] + 0.05 * draw.standard_normal((20, 24))), *(base[:10] * 3), *(base[:9] + 0.28 * draw.standard_normal((9, 24))), base[0]]
    labels = [int(i % 3 == 0) for i in range(40)] * 2
    rows = [(i, [float(c) for c in v], labels[i % 40]) for i, v in enumerate(vectors)]
    n = len(rows)
    # Nothing may link with these.
    rows += [(n, None, 1), (n + 1, [0.0] * 24, 1), (n + 2, [float("nan")] * 24, 1), (n + 3, rows[0][1], None), (n + 4, [None] + rows[0][1][1:], 1),
             (n + 5, [float("inf")] * 24, 1), (n + 6, [], 1)]
    unit = np.array([r[1] for r in rows[:n]])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    links = [(i, j) for i in range(n) for j in range(n) if i != j and rows[i][2] == rows[j][2] and unit[i] @ unit[j] >= 0.93]
    expected = grouped(links, range(len(rows)))
    schema = T.StructType([T.StructField("vec_id", T.LongType()), T.StructField("embedding", T.ArrayType(T.DoubleType())),
                           T.StructField("label", T.IntegerType())])
    table = spark.createDataFrame(rows, schema)
    found = {r.vec_id: r for r in near_vectors(table).collect()}
    assert {i: r.component_id for i, r in found.items()} == expected
    assert {i: r.n_links for i, r in found.items()} == {i: sum(a == i for a, _ in links) for i in range(len(rows))}
    assert near_vectors(table.limit(0)).count() == 0


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100}


def test_copies_of_an_empty_table(documents):
    assert near_copies(documents([])).count() == 0
    assert remove_repeats(documents([])).count() == 0
