import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from topiclens.llm import packing
from tests.llm.samples import documents, texts


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def test_pieces_hold_every_token_once(spark, folder):
    reference = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    # Texts made up for the test: special tokens, and white space that tiktoken gives up on.
    made = texts() | {9000: "a<|endoftext|> <|endoftext|>\n", 9001: " " * 2_000_000 + "x", 9002: "x" + "\n" * 2_000_000}
    pieces = packing.pack(documents(spark, made), os.path.join(folder, "byte_bpe_50k.json")).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for doc, text in made.items():
        own = sorted(by_doc[doc], key=lambda p: p.start)
        assert sum((p.content for p in own), []) == reference.encode(text or "", add_special_tokens=False).ids + [0]
        assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist()
        assert all(p.doc_tokens == sum(q.length for q in own) for p in own)
    short = 0
    for own in by_sequence.values():
        own.sort(key=lambda p: p.offset)
        ends = np.cumsum([0, *(p.length for p in own)]).tolist()
        assert [p.offset for p in own] == ends[:-1] and ends[-1] <= packing.SEQUENCE_TOKENS
        short += ends[-1] < packing.SEQUENCE_TOKENS
    assert short <= int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_curve_visits_every_cell_by_single_steps():
    for bits, dimensions in ((3, 2), (2, 3), (2, 4)):
        grid = np.indices([1 << bits] * dimensions).reshape(dimensions, -1).T
        order = np.argsort(packing.hilbert_index(grid, bits))
        assert sorted(packing.hilbert_index(grid, bits).tolist()) == list(range(len(grid)))
        assert (np.abs(np.diff(grid[order], axis=0)).sum(axis=1) == 1).all()


def test_no_documents(spark, folder):
    path = os.path.join(folder, "byte_bpe_50k.json")
    assert packing.pack(documents(spark).limit(0), path).count() == 0
