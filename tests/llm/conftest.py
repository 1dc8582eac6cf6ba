import pytest
from pyspark.sql import types as T

DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()), T.StructField("n_chars", T.LongType()),
])


@pytest.fixture(scope="session")
def documents(spark):
    """Make a documents table from texts; ids follow their order."""

    def make(texts, lang="en", source="site", first=0):
        langs = lang if isinstance(lang, list) else [lang] * len(texts)
        rows = [(first + i, t, x, source, len(t) if t else None) for i, (t, x) in enumerate(zip(texts, langs))]
        return spark.createDataFrame(rows, DOCUMENTS).repartition(3)

    return make
