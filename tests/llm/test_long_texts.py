import os
import tracemalloc

import numpy as np
from tokenizers import Tokenizer

from quarry.llm import bpe
from quarry.llm.language import letters_of


def test_regular_long_words_and_cut_texts_encode_like_the_library(monkeypatch):
    """The two words of a and b have equal sums of powers; the long texts are cut, one in the middle of white space and signs."""
    monkeypatch.setattr(bpe, "AT_ONCE", 1000)
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    word = "".join("ab"[i.bit_count() % 2] for i in range(1024))
    texts = [word, word.translate(str.maketrans("ab", "ba")), "", "some words, don't  stop\n\n12 é " * 500, "x" * 5000, "a  b   c " * 300, "<|endoftext|> mark" * 200]
    ids, counts = bpe.Codec(bpe.read_vocabulary()).encode(texts)
    for text, own in zip(texts, np.split(ids, np.cumsum(counts)[:-1])):
        assert own.tolist() == library.encode(text, add_special_tokens=False).ids, text[:30]


def test_long_text_takes_bounded_memory_and_tasks_leave_little():
    text = "some words that go on and on " * 350_000
    with bpe.codec(bpe.read_vocabulary()) as own:
        tracemalloc.start()
        _, (count,) = own.encode([text])
        size, peak = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        assert count > 2_000_000 and peak < 250e6
    assert not len(own.known) and bpe.powers.cache_info().currsize == 0


def test_only_letters_have_a_language():
    assert letters_of("½ ² Ⅷ 12 _ !") == b"" and letters_of("Été, 2 fois") == "été fois".encode()
