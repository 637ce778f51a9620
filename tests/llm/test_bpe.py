import struct

import pytest
from hypothesis import given, settings, strategies as st
from tokenizers import Tokenizer

from propensia.llm import bpe

TEXTS = ["", "Hello World's don't", "a" * 700, "é" * 90 + " ΟΔΟΣ", "<|endoftext|>x<|startoftext|>", "日本語 😀\u200d", "12½ \x1c\x85\xa0b", "e\u0301",
         "word " * 3000]


@pytest.fixture(scope="module")
def codecs():
    path = bpe.vocabulary_path()
    with open(path, encoding="utf-8") as file:
        return bpe.WordBpe(file.read()), Tokenizer.from_file(path)


#: Characters that both sides' Unicode tables know.
ASSIGNED = st.characters(exclude_categories=("Cs", "Cn"))


@settings(max_examples=300, deadline=None)
@given(text=st.one_of(st.text(ASSIGNED), st.text("abIİΣσé' \n\t1²<|>!", max_size=200), st.text("aeinorst", min_size=60, max_size=300)))
def test_ids_and_text_equal_the_library(codecs, text):
    own, library = codecs
    ids = library.encode(text, add_special_tokens=False).ids
    assert own.encode(text) == struct.pack(f"<{len(ids)}I", *ids)
    assert own.decode(own.encode(text)) == library.decode(ids, skip_special_tokens=False)


def test_columns(spark, codecs):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*TEXTS, None])], "id long, text string, token_ids string")
    out = bpe.decoded(bpe.encoded(docs, bpe.vocabulary_path()), bpe.vocabulary_path()).orderBy("id").collect()
    for r, text in zip(out, [*TEXTS, ""]):
        ids = codecs[1].encode(text, add_special_tokens=False).ids
        assert list(struct.unpack(f"<{len(ids)}I", r["token_ids"])) == ids
        assert r["decoded"] == codecs[1].decode(ids, skip_special_tokens=False)
    assert bpe.encoded(docs.limit(0), bpe.vocabulary_path()).count() == 0
