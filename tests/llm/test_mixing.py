import pytest
from pyspark.sql import functions as F

from quarry.llm.mixing import mix_sources, repeats_by_source, source_targets


def shared(sizes, weights, most=3):
    """Targets by sharing out what is left again and again."""
    targets, left = [0.0] * len(sizes), float(sum(sizes))
    while left > 1e-9:
        free = [i for i, t in enumerate(targets) if t < most * sizes[i]]
        total = sum(weights[i] for i in free)
        shares = {i: left * weights[i] / total for i in free}
        left = 0.0
        for i, share in shares.items():
            got = min(share, most * sizes[i] - targets[i])
            targets[i] += got
            left += share - got
    return targets


@pytest.mark.parametrize("sizes", [[100, 100, 100], [1000, 10, 20, 5], [0, 7, 0, 900, 3], [1], [0, 0]])
def test_targets_equal_sharing_in_turns(spark, sizes):
    weights = [1 + i % 3 for i in range(len(sizes))]
    rows = spark.createDataFrame([(i, s, w) for i, (s, w) in enumerate(zip(sizes, weights))], "source int, source_size long, weight int")
    got = [r.target for r in source_targets(rows).orderBy("source").collect()]
    assert got == pytest.approx(shared(sizes, weights))


def test_sources_come_near_their_targets(documents):
    """Uneven documents: one source has a few very long ones, one is far too small for its share, one has no name."""
    docs = documents(["w " * (1 + i % 50) for i in range(900)], source="a")
    docs = docs.union(documents(["w " * (3000 if i % 100 == 0 else 20) for i in range(600)], source="b", first=1000))
    docs = docs.union(documents(["w w w"] * 4, source="c", first=2000)).union(documents([None, "", *["w " * 30] * 300], source=None, first=3000))
    rows = repeats_by_source(docs).collect()
    assert len(rows) == docs.count() and sorted(rows) == sorted(repeats_by_source(docs.repartition(7)).collect())
    taken = {}
    for r in rows:
        assert 0 <= r.copies <= 3
        source = min(r.doc_id // 1000, 3)
        taken.setdefault(source, [0, r.target, r.source_size])[0] += r.size * r.copies
    assert taken[2][:2] == [36, 36.0]
    assert sum(t for _, t, _ in taken.values()) == pytest.approx(sum(s for _, _, s in taken.values()))
    for words, target, _ in taken.values():
        assert words == pytest.approx(target, rel=0.02)


def test_documents_are_repeated_whole(documents):
    docs = documents(["one two", "three", None] * 20).withColumns({"copies": F.lit("own"), "seed": F.lit(1), "of": F.lit(2)})
    mixed = mix_sources(docs.union(documents(["four"], source="z", first=99).withColumns({"copies": F.lit("own"), "seed": F.lit(1), "of": F.lit(2)})))
    assert mixed.columns == docs.columns
    assert mixed.filter("doc_id = 99").count() == 3
    assert mixed.filter("text is null").count() <= 60 and mixed.filter("copies <> 'own'").count() == 0
    assert mix_sources(docs.limit(0)).count() == 0
