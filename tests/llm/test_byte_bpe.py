"""Tree encoding equals encoding in one piece, and decoding returns the bytes."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedlake.llm.byte_bpe import TreeCodec, decode_ids, encode_texts, read_ranks

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def codec():
    with open(VOCABULARY, "rb") as file:
        return TreeCodec(read_ranks(file.read()), leaf_chars=3)


PIECES = st.sampled_from(["a", "the", " ", "  ", "\n", "\t", "'", "'re", "'ll", "l", "1", "234", "!?", ".", "é",
                          "́", "日本", "🙂", " ", "|", "s"])


@settings(max_examples=400, deadline=None)
@given(st.lists(PIECES, max_size=40).map("".join))
def test_equals_one_piece(codec, text):
    ids = codec.encode(text)
    assert ids.tolist() == codec.encoding.encode_ordinary(text)
    assert codec.decode(ids) == text.encode()


def test_long_texts_without_breaks(codec):
    for text in ("ab" * 3000, " " * 5000 + "x", "日" * 2000, "!" * 3000, "don't " * 900):
        assert codec.encode(text).tolist() == codec.encoding.encode_ordinary(text)


def test_rows(spark, codec):
    texts = [None, "", "Hello there", "Hello there", "x" * 20_000]
    df = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "i long, text string, token_ids string")
    got = decode_ids(encode_texts(df, VOCABULARY), VOCABULARY).orderBy("i").collect()
    assert [bytes(r.decoded).decode() for r in got] == [t or "" for t in texts]
    assert [r.token_ids for r in got] == [codec.encoding.encode_ordinary(t or "") for t in texts]
    assert encode_texts(df.limit(0), VOCABULARY).count() == 0
