import random

from pyspark.sql import functions as F

import corpus_pipeline

SENTENCES = {
    "en": "the people of this town have always said that nothing which comes from over the river is worth keeping",
    "fr": "les habitants de cette ville ont toujours dit que rien de ce qui vient de la rivière ne vaut la peine",
}


def made_up_documents(documents):
    """Random sentences of two languages' words; then a near copy, a shared passage, a made-up password, and odd texts."""
    draw = random.Random(6)
    texts, langs = [], []
    for i in range(80):
        lang = ("en", "fr")[i % 2]
        texts.append(" ".join(draw.choice(SENTENCES[lang].split()) for _ in range(120)))
        langs.append(lang)
    passage = " ".join(texts[0].split()[:40])
    more = [texts[2] + " keeping", "worth " * 3 + passage + " river nothing always", " ".join(texts[4].split()[::-1]).replace("said", "password = Tr0ub4dor&3xy", 1), None, "", "12 ½ 34"]
    return documents(texts + more, lang=langs + ["en"] * len(more))


def test_stages_keep_columns_with_any_name(spark, documents, tmp_path):
    clashing = {c: F.lit(c) for c in ("n_words", "n_removed", "kept_text", "_accepted", "_lang", "_kept", "others", "kept", "_doc", "start")}
    docs = made_up_documents(documents).withColumns(clashing)
    ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, "")
        assert out.dtypes == docs.dtypes
        out.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        ids[name] = {r.doc_id: r for r in docs.collect()}
        assert all(r[c] == c for r in ids[name].values() for c in clashing)
    assert not ids["language"].keys() & {83, 84, 85} and len(ids["language"]) > 78
    assert 80 not in ids["near copies"] and 81 in ids["near copies"]
    assert len(ids["repeats"][81].text.split()) == 6 and ids["repeats"][81].n_chars == len(ids["repeats"][81].text)
    assert "Tr0ub4dor" not in ids["secrets"][82].text


def test_documents_become_sequences(spark, documents, tmp_path):
    made_up_documents(documents).write.parquet(str(tmp_path / "documents.parquet"))
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r.sequence_id for r in rows) == list(range(len(rows))) and all(len(r.ids) <= 4096 for r in rows)


def test_no_documents(spark, documents, tmp_path):
    documents(["x"]).limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
