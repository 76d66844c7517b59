import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from libris.llm import token_shards
from libris.llm.wavelet import WaveletMatrix

SCHEMA = "doc_id long, text string"


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(token_shards.default_tokenizer())


@pytest.mark.parametrize("bits, length", [(1, 9), (5, 1), (11, 3000), (16, 777), (17, 600), (4, 0)])
def test_wavelet_matrix_against_the_plain_sequence(bits, length):
    values = np.random.default_rng(length).integers(0, 1 << bits, length).astype(np.uint32)
    matrix = WaveletMatrix.from_bytes(WaveletMatrix.build(values, bits).to_bytes())
    assert (matrix.values() == values).all() and len(matrix.values()) == length
    for place in range(0, length, 97):
        assert matrix[place] == values[place]
    for value in {*values[:5].tolist(), 0, (1 << bits) - 1}:
        assert matrix.places(value).tolist() == np.flatnonzero(values == value).tolist()
        assert matrix.count(value, length // 3, length) == (values[length // 3:] == value).sum()


def test_pieces_give_the_ids_of_the_whole_text(tokenizer):
    rng = random.Random(4)
    parts = ["word", "Été", "don't", " ", "  ", "\n", "\t", " \n", "\x1c", "\x1f ", "\xa0", " ", "　", "1234", "日本語", "🙂", "'s",
             "!?", "<|endoftext|>", "\0", "\x85", "a", "\r\n"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(3000)]
    encoder = token_shards._Encoder(token_shards.default_tokenizer())
    whole = [np.array(e.ids, "<u4").tobytes() for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    for text, found, expected in zip(texts, encoder.encode(texts), whole):
        assert found == expected, repr(text)


def test_documents_come_back_in_order(spark, tmp_path, monkeypatch, tokenizer):
    texts = {9: "last one", 3: None, 4: "", 5: "long " * 5000, -2: "first", 7: "a\nb"}
    path = os.path.join(tmp_path, "shards")
    token_shards.write_shards(spark.createDataFrame(list(texts.items()), SCHEMA).repartition(3), path)
    start, expected, everything = 0, [], []
    for doc_id in sorted(texts):
        ids = [*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 2]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start, everything = start + len(ids), everything + ids
    found = token_shards.read_documents(spark, path).orderBy("doc_id").collect()
    assert [tuple(r) for r in found] == expected
    places = sorted(r.place for r in token_shards.token_places(spark, path, 2).collect())
    assert places == [i for i, token in enumerate(everything) if token == 2]


def test_empty_table(spark, tmp_path):
    path = os.path.join(tmp_path, "shards")
    token_shards.write_shards(spark.createDataFrame([], SCHEMA), path)
    assert token_shards.read_documents(spark, path).count() == 0
