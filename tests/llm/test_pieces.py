import os
import random

import pytest
import sentencepiece

from topiclens.llm import pieces
from tests.llm.samples import documents, texts


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_and_texts_equal_the_library(spark, path):
    pick = random.Random(2)
    # Texts made up for the test, from characters that the model treats in different ways.
    odd = ["", " ", "  ", "▁", "▁a", "a ▁ b▁▁", "<s> </s>", " \n \n", "a" * 5000, " " * 500, "你好 世界。再见", "ﬁ ﬂ"]
    odd += ["".join(pick.choices(" ▁ab\nthe é你😀\x00\r\t<>s/", k=pick.randint(0, 40))) for _ in range(400)]
    made = texts() | {9000 + k: text for k, text in enumerate(odd)}
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    encoded = pieces.encode(documents(spark, made), path)
    found = {r.doc_id: (r.ids, r.text) for r in pieces.decode(encoded, path).collect()}
    ids = {doc: model.encode(text or "") for doc, text in made.items()}
    assert found == {doc: (own, model.decode(own)) for doc, own in ids.items()}


def test_no_rows_and_null_ids(spark, path):
    assert pieces.decode(pieces.encode(documents(spark).limit(0), path), path).count() == 0
    rows = spark.createDataFrame([(None, "x", None)], "doc_id long, text string, ids array<int>")
    assert [tuple(r) for r in pieces.decode(rows, path).collect()] == [(None, None, "")]
