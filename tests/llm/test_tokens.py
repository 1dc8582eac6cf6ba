import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from quarry.llm.bpe import Codec, encode_documents, read_vocabulary
from quarry.llm.packing import pack_pieces, pack_sequences

# Made-up texts: white space of every kind, apostrophes, special tokens, runs, letters outside ASCII.
PARTS = ["a", "aa", "the", " ", "  ", "\n", "\t", " ", "　", "é", "日本", "12", "½", "'s", "'ll", "'", "!", "...",
         "<|endoftext|>", "\U0001f600", "́", "\x00"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def odd_texts(n):
    draw = random.Random(3)
    mixed = ["".join(draw.choice(PARTS) for _ in range(draw.randint(0, 15))) for _ in range(n)]
    letters = ["".join(draw.choice("aeioustrnlh e") for _ in range(draw.randint(0, 30))) for _ in range(n)]
    return [None, "", " ", "x" * 5000, "word " * 3000, *mixed, *letters]


def test_codec_equals_the_library(library):
    texts = [t or "" for t in odd_texts(4000)]
    codec = Codec(read_vocabulary())
    ids, counts = codec.encode(texts)
    for text, own, other in zip(texts, np.split(ids, np.cumsum(counts)[:-1]), library.encode_batch(texts, add_special_tokens=False)):
        assert own.tolist() == other.ids, text[:50]
        assert codec.decode_bytes(own).decode() == text


def test_encoding_keeps_every_document(documents, library):
    texts = odd_texts(40)
    rows = {r.doc_id: r for r in encode_documents(documents(texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        assert np.frombuffer(rows[i].ids, "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids
        assert rows[i].decoded == (text or "")


def test_pieces_cover_every_token_once(documents, library):
    texts = odd_texts(60)
    docs = documents(texts)
    rows = [r.asDict() for r in pack_pieces(docs, length=64).collect()]
    for i, text in enumerate(texts):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["start"])
        assert [r["start"] for r in own] == np.cumsum([0] + [r["length"] for r in own[:-1]]).tolist()
        assert sum(r["length"] for r in own) == len(ids) == own[0]["doc_tokens"]
        assert all(r["ids_crc32"] == zlib.crc32(ids[r["start"]:r["start"] + r["length"]].tobytes()) for r in own)
    filled = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled.get(r["sequence_id"], 0)
        filled[r["sequence_id"]] = r["offset"] + r["length"]
    assert set(filled) == set(range(len(filled)))
    assert all(n == 64 for k, n in filled.items() if k < len(filled) - 1)

    sequences = {r.sequence_id: r for r in pack_sequences(docs, length=64).collect()}
    assert {k: len(r.ids) // 4 for k, r in sequences.items()} == filled


def test_empty_table_gives_no_rows(documents):
    assert encode_documents(documents([])).count() == 0
    assert pack_pieces(documents([])).count() == 0
