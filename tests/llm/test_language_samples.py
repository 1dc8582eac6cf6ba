from quarry.llm import language


def test_samples_hold_different_texts_despite_copies(documents):
    texts = ["the river and the old mill", "water turned the wheel", "their friends stood there"]
    samples = language.sample_texts(documents([t for t in texts for _ in range(130)]))
    assert sorted(samples["en"].decode().split("\n")) == sorted(texts)


def test_long_texts_give_an_excerpt(documents):
    long = "12 34 " * 2000 + "der fluss und die alte mühle " * 1000
    samples = language.sample_texts(documents([long, "the river"], ["de", "en"]))
    assert samples["en"] == b"the river"
    assert samples["de"].decode().startswith("der fluss und") and 7900 < len(samples["de"].decode()) <= 8000
