import random

import pytest
from pyspark.sql import functions as F

from quarry.llm.runs import find_runs, run_digests


def plain_runs(words, least_words, least_periods):
    """Every stretch that keeps a period, by comparing all places for each period; smaller periods take precedence."""
    found = []
    for period in range(1, len(words) // least_periods + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            shorter = any(all(words[k] == words[k + p] for k in range(start, start + length - p)) for p in range(1, period))
            if length >= max(least_words, least_periods * period) and not shorter:
                found.append((start, length, period))
            start = max(end, start + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def repetitive_texts():
    """Random words of small vocabularies, often with a tail that repeats its first words."""
    draw = random.Random(11)
    for _ in range(400):
        words = [draw.choice("abcde"[:draw.randint(1, 5)]) for _ in range(draw.randint(0, 60))]
        if words and draw.random() < 0.5:
            start, period = draw.randrange(len(words)), draw.randint(1, 9)
            words = [w if i < start else words[start + (i - start) % period] for i, w in enumerate(words)]
        yield words


@pytest.mark.parametrize("least_words, least_periods", [(6, 4), (1, 2)])
def test_runs_equal_comparing_all_places(documents, least_words, least_periods):
    texts = [*repetitive_texts(), ["x y".split()[i % 2] for i in range(5000)], [str(i % 700) for i in range(9000)]]
    rows = {r.doc_id: r for r in find_runs(documents([" ".join(t) for t in texts]), least_words, least_periods).collect()}
    for i, words in enumerate(texts):
        expected = plain_runs(words, least_words, least_periods) if len(words) < 100 else [(0, len(words), len(set(words)))]
        assert [tuple(run) for run in rows[i].runs] == expected
        gone = {k for start, length, period in expected for k in range(start + period, start + length)}
        assert rows[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in gone)
        assert rows[i].n_words == len(words)


def test_odd_texts_and_columns(documents):
    docs = documents([None, "", " \n\t", "no break no break " * 4, "one"]).withColumns({"runs": F.lit(1), "n_words": F.lit("x")})
    rows = sorted(find_runs(docs.union(docs)).collect())
    assert [(r.doc_id, r.n_words, len(r.runs), r.collapsed) for r in rows[::2]] == [
        (0, 0, 0, ""), (1, 0, 0, ""), (2, 0, 0, ""), (3, 8, 1, "no break"), (4, 1, 0, "one")]
    assert rows[::2] == rows[1::2]
    assert find_runs(docs.limit(0)).count() == 0


def test_run_of_most_periods(documents):
    """4.5 periods of two words beat 4 of one word; among equals the first counts."""
    rows = run_digests(documents(["a a a a a a b c b c b c b c b", "x y x y x y x y z p q p q p q p q", "plain"])).orderBy("doc_id").collect()
    assert [tuple(r)[1:6] for r in rows] == [(2, 0, 6, 1, 6000), (2, 0, 8, 2, 4000), (0, None, None, None, None)]
