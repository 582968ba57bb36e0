"""The piece transducer against the SentencePiece library, and exact round trips."""

import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from facility_analytics.llm import pieces

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD = ["", " ", "\n", "a\n\nb  ", "aaaaaaaaaaaaa", "▁x▁", "日本語 テスト", "😀 ok", "\t\tx", "</s> <s>", "<0x0A>", "０", "x" * 6000]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=FILE)


def test_paths_equal_the_merge_encoding(library):
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choices(" ab.-=e\nthreansionéß", k=rng.randint(1, 80))) for _ in range(3000)]
    transducer = pieces.PieceTransducer.from_file(FILE)
    for text in texts:
        ids = transducer.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text), text
        assert transducer.decode(ids) == text.replace("▁", " ")


def test_columns(spark, library):
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate([None, *ODD, "one two"])], "doc_id long, text string, ids string")
    rows = pieces.decode_pieces(pieces.encode_pieces(docs, FILE), FILE).collect()
    assert len(rows) == len(ODD) + 2
    for r in rows:
        assert np.frombuffer(r.piece_ids, "<u4").tolist() == library.encode(r.text or "")
        assert r.decoded == (r.text or "").replace("▁", " ") and r.ids == "kept"
    assert pieces.encode_pieces(docs.limit(0), FILE).count() == 0
