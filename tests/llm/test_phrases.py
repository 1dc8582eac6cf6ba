import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from quarry.llm import phrases
from quarry.llm.phrases import collocations, top_collocations

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_scores(rows, least, longest=5):
    """Counts every phrase of every text."""
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    found = {}
    for lang, own in counts.items():
        frequent = {p: a for p, a in own.items() if a >= least and len(p) > 1}
        inside = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and own[p[i:j]] == a}
        for p, a in frequent.items():
            if p not in inside:
                score, cut = min((1000 * a * totals[lang] // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
                found[lang, " ".join(p)] = (a, own[p[:cut]], own[p[cut:]], totals[lang], score)
    return found


def made_up_texts():
    """Random words with fixed phrases in between, in odd writing."""
    draw = random.Random(3)
    fixed = ["New York City", "in front of the", "ÉTÉ été", "a a a", "by the way of all things"]
    for _ in range(300):
        words = [draw.choice(fixed) if draw.random() < 0.2 else draw.choice("abcdefgh") for _ in range(draw.randint(0, 60))]
        yield "".join(w + draw.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\r\n", "\x1c", " "]) for w in words)


@pytest.mark.parametrize("ranks, slots", [(1 << 16, 1 << 20), (8, 4)])
def test_scores_equal_counting_every_phrase(documents, monkeypatch, ranks, slots):
    """With tables of usual size, and with so few ranks that most phrases have none."""
    monkeypatch.setattr(phrases, "RANKS", ranks)
    monkeypatch.setattr(phrases, "SLOTS", slots)
    texts = [*made_up_texts(), None, "", "x " * 300]
    langs = [("en", "fr", None, "und")[i % 4] for i in range(len(texts))]
    docs = documents(texts, lang=langs).withColumns({"phrase": F.lit(1), "a": F.lit(2), "word": F.lit(3)})
    got = {(r.lang, r.phrase): (r.a, r.l, r.r, r.n, r.score) for r in collocations(docs, least=7).collect()}
    expected = plain_scores(zip(langs, texts), 7)
    assert got == expected and len(got) > 100


def test_words_that_are_names_of_languages(documents):
    """A word spelled like its own language, or like another one, stays apart from the same word elsewhere."""
    texts, langs = ["es en el en es", "en es one es en", "fr en fr es"] * 9, ["es", "en", "fr"] * 9
    got = {(r.lang, r.phrase): (r.a, r.l, r.r, r.n, r.score) for r in collocations(documents(texts, lang=langs), least=7).collect()}
    assert got == plain_scores(zip(langs, texts), 7) and got


def test_tiles_count_like_sorting():
    """Many equal pairs are counted in a dense tile, few by sorting, those without rank by fingerprint."""
    import numpy as np
    draw = np.random.default_rng(1)
    prints = draw.integers(1, 2**63, 3000).astype(np.uint64)
    slots = np.full(phrases.SLOTS, -1, np.int32)
    slots[prints[:2000] & np.uint64(phrases.SLOTS - 1)] = np.arange(2000)
    index = phrases.Frequent(np.append(prints[:2000], np.uint64(0)), slots, np.zeros(0, np.uint8))
    left, right = (prints[np.minimum(draw.exponential(300, 400_000).astype(int), 2999)] for _ in range(2))
    expected = Counter(zip(left.tolist(), right.tolist()))
    a, b, n = phrases.count_pairs(left, right, index, index)
    assert dict(zip(zip(a.tolist(), b.tolist()), n.tolist())) == expected and len(n) == len(expected)


def test_ranks_and_no_rows(documents):
    docs = documents(["one two, three four"] * 5 + ["two"])
    rows = [(r.rank, r.phrase, r.a, r.score) for r in top_collocations(docs, most=2, least=5).collect()]
    assert sorted(rows) == [(1, "three four", 5, 4200), (2, "one two", 5, 3500)]
    assert top_collocations(docs.limit(0)).count() == 0
