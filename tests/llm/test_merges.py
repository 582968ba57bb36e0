"""The pair index against the tokenizers library, and exact round trips."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from facility_analytics.llm import merges

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
LETTERS = " '  ab.-=e\nthreansionéß<|>stdmlv0½²_٣\t\x1c\x85　日😀\x00"
ODD = [
    "", " ", "   \n\n  x", "a" * 5001, "ab" * 700, "<|endoftext|>", "x<|endoftext|><|endoftext|> y", "<|endoftext", "it's we'll 'S",
    "日本語 テスト", "\U0001f600 ok", "é", "�", "x y " * 4000,
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(FILE)


def ids(library, text):
    return library.encode(text, add_special_tokens=False).ids


def test_ids_and_texts_equal_the_library(library):
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choices(LETTERS, k=rng.randint(1, 80))) for _ in range(4000)]
    pairs = merges.PairMerges(FILE)
    for text, got in zip(texts, pairs.encode(texts), strict=True):
        want = ids(library, text)
        assert np.frombuffer(got, "<u4").tolist() == want, text
        assert pairs.decode(got) == library.decode(want, skip_special_tokens=False) == text


def test_words_are_indexed_in_turns(library, monkeypatch):
    monkeypatch.setattr(merges, "WORDS_AT_ONCE", 3)
    texts = ["one two three four five", "", "six one two", "seven"] * 5
    got = merges.PairMerges(FILE).encode(texts)
    assert [np.frombuffer(g, "<u4").tolist() for g in got] == [ids(library, t) for t in texts]


def test_broken_utf8_becomes_the_replacement_character(library):
    pairs = merges.PairMerges(FILE)
    cut = np.frombuffer(pairs.encode(["😀日"])[0], "<u4")[:-1]
    assert pairs.decode(cut.tobytes()) == library.decode(cut.tolist(), skip_special_tokens=False)


def test_columns(spark, library):
    rows = [(i, t, "kept") for i, t in enumerate([None, *ODD, "one two", "one two"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = merges.decode_texts(merges.encode_texts(docs, FILE), FILE)
    got = got.collect()
    assert len(got) == len(rows)
    for r in got:
        assert np.frombuffer(r.token_ids, "<u4").tolist() == ids(library, r.text or "")
        assert r.decoded == (r.text or "") and r.ids == "kept"
    assert merges.encode_texts(docs.limit(0), FILE).count() == 0
