from quarry.plans.documents import word_counts


def test_word_count_example(spark):
    docs = spark.createDataFrame([("you are my sunshine",), ("my only  sunshine\nyou",)], "text string")
    got = {r["word"]: r["n"] for r in word_counts(docs).collect()}
    assert got == {"my": 2, "sunshine": 2, "you": 2, "are": 1, "only": 1}
