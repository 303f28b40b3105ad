"""Counting unigram tokens without producing them.

An Aho-Corasick automaton finds every vocabulary piece in a word, and dynamic
programming keeps, for each position, the best score and the number of pieces on
the way there.  Ties and unknown characters follow the tokenizers library's
unigram model behind a meta-space split: of equal scores the longer last piece
wins, and an unknown character costs ten less than the rarest piece.
"""

from __future__ import annotations

from functools import lru_cache

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topiclens.llm.arrow import map_batches

#: Stands for the space before a word.
SPACE = "▁"
UNKNOWN_PENALTY = 10.0
#: Distinct words whose counts a worker remembers before it starts over.
REMEMBERED_WORDS = 500_000


def read_vocabulary(model_path: str) -> list[tuple[str, float]]:
    """Pieces and scores of a SentencePiece model file, in id order."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    return [(model.id_to_piece(k), model.get_score(k)) for k in range(model.get_piece_size())]


class TokenCounter(dict):
    """The number of tokens of each word, computed when first asked for.

    A vocabulary with all byte pieces spells unknown characters in bytes;
    otherwise a run of them is one token.
    """

    def __init__(self, vocabulary: list[tuple[str, float]]):
        super().__init__()
        self.pieces = ahocorasick.Automaton()
        for piece, score in vocabulary:
            if piece:
                self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY
        names = {piece for piece, _ in vocabulary}
        self.has_bytes = all(f"<0x{byte:02X}>" in names for byte in range(256))

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        count = self[word] = self.count(SPACE + word)
        return count

    def count(self, text: str) -> int:
        """The number of pieces on the best path through ``text``."""
        ending: list[list[tuple[int, float]]] = [[] for _ in range(len(text) + 1)]
        for last, match in self.pieces.iter(text):
            ending[last + 1].append(match)
        scores, counts, unknown = [0.0], [0], [False]
        for end in range(1, len(text) + 1):
            best, pieces, odd = None, 0, False
            single = False
            for length, score in sorted(ending[end], reverse=True):
                single |= length == 1
                score += scores[end - length]
                if best is None or score > best:
                    best, pieces = score, counts[end - length] + 1
            if not single and (best is None or self.unknown + scores[end - 1] > best):
                best, odd = self.unknown + scores[end - 1], True
                own = len(text[end - 1].encode()) if self.has_bytes else not unknown[end - 1]
                pieces = counts[end - 1] + own
            scores.append(best)
            counts.append(pieces)
            unknown.append(odd)
        return counts[-1]

    def count_text(self, text: str) -> int:
        """The number of tokens of a text; each space begins a new word, and so does the mark for one."""
        if not text:
            return 0
        return sum(map(self.__getitem__, text.replace(SPACE, " ").removeprefix(" ").split(" ")))


@lru_cache(maxsize=2)
def load_counter(model_path: str) -> TokenCounter:
    return TokenCounter(read_vocabulary(model_path))


def count_tokens(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_tokens`` of every row; a null or empty text has none."""

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        counter = load_counter(model_path)
        counts = [counter.count_text(text or "") for text in batch.column(1).to_pylist()]
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())], [id_col, "n_tokens"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return map_batches(docs.select(F.col(f"`{id_col}`"), F.col(f"`{text_col}`")), count,
                       f"`{id_col}` {id_type}, n_tokens long")
