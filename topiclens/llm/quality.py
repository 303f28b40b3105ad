"""Rule-based document quality, evaluated as a short-circuit cascade.

A rule looks at a text and says whether to reject it.  Rules differ in cost by
orders of magnitude, so a bounded sample of the documents measures what each
rule costs and how much it rejects, and the rules then run in order of
rejection per cost; a text stops at the first rule that rejects it.  The order
changes only the time taken: a text is kept when no rule rejects it.

A null text counts as empty, and so is rejected as too short.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topiclens.llm.arrow import map_batches, texts_of, utf8

#: ASCII white space: what separates words.
SPACE = b"\t\n\v\f\r "
#: Characters that markup and tables are full of and prose is not.
SYMBOLS = b"#*$%&|<>"
#: Bytes that continue a UTF-8 code point; leaving them out counts code points.
CONTINUATION = bytes(range(0x80, 0xC0))

#: Words in a window whose repetition counts as repeated text.
WINDOW = 8
#: Rows that rule costs and rejections are measured on.
SAMPLE_ROWS = 2000


class Text:
    """A text with the measures that rules read, each computed once when first asked for."""

    def __init__(self, data: bytes):
        self.data = data

    @cached_property
    def words(self) -> list[bytes]:
        return self.data.split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Code points inside words."""
        return len(self.data.translate(None, SPACE + CONTINUATION))

    @cached_property
    def n_symbols(self) -> int:
        return len(self.data) - len(self.data.translate(None, SYMBOLS))

    @cached_property
    def n_lines(self) -> int:
        """Lines that hold a word."""
        return sum(1 for line in self.data.split(b"\n") if line.strip())

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines that hold a word and equal an earlier line."""
        lines = [line for line in self.data.split(b"\n") if line.strip()]
        return len(lines) - len(set(lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside a window of eight words that the text holds more than once."""
        n = self.n_words - WINDOW + 1
        if n < 2:
            return 0
        codes: dict[bytes, int] = {}
        ids = np.fromiter((codes.setdefault(w, len(codes)) for w in self.words),
                          np.uint64, self.n_words)
        with np.errstate(over="ignore"):
            # Spread the small codes over 64 bits before combining a window's words.
            ids = (ids + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
            ids ^= ids >> np.uint64(29)
            windows = np.zeros(n, np.uint64)
            for k in range(WINDOW):
                windows = windows * np.uint64(0xD6E8FEB86659FD93) + ids[k:k + n]
        order = np.argsort(windows, kind="stable")
        equal = windows[order[1:]] == windows[order[:-1]]
        if not equal.any():
            return 0
        starts = np.zeros(self.n_words + 1, np.int64)
        repeated = np.zeros(n, bool)
        repeated[order[1:][equal]] = repeated[order[:-1][equal]] = True
        at = np.flatnonzero(repeated)
        starts[at] += 1
        np.subtract.at(starts, at + WINDOW, 1)
        return int(np.count_nonzero(np.cumsum(starts)))


Rule = Callable[[Text], bool]


def too_short(text: Text) -> bool:
    return text.n_words < 20


def repetitive(text: Text) -> bool:
    return 100 * text.n_repeat_words > 30 * text.n_words


def symbol_heavy(text: Text) -> bool:
    """More than one symbol for every ten words."""
    return 10 * text.n_symbols > text.n_words


def repeats_lines(text: Text) -> bool:
    """More than half of the lines are copies of earlier ones."""
    return 2 * text.n_dup_lines > text.n_lines


def stutters(text: Text) -> bool:
    """More than 30 % of the words equal the word before."""
    return 10 * sum(map(eq, text.words, text.words[1:])) > 3 * text.n_words


def odd_word_length(text: Text) -> bool:
    """A mean word length that no prose has."""
    return not 2 * text.n_words <= text.word_chars <= 15 * text.n_words


#: What every document is held against first.
BASE_RULES: dict[str, Rule] = {"too_short": too_short, "repetitive": repetitive}
#: The rest of the default rules.
RULES: dict[str, Rule] = {"symbol_heavy": symbol_heavy, "repeats_lines": repeats_lines,
                          "stutters": stutters, "odd_word_length": odd_word_length}


def measure_rules(docs: DataFrame, text_col: str, rules: dict[str, Rule],
                  sample_rows: int = SAMPLE_ROWS) -> dict[str, tuple[float, float]]:
    """Seconds per text and share rejected of each rule, on about ``sample_rows`` texts."""
    share = min(1.0, sample_rows / max(1, docs.count()))

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spent, rejected = dict.fromkeys(rules, 0.0), dict.fromkeys(rules, 0)
            for data in texts_of(batch, 0):
                for name, rule in rules.items():
                    text = Text(data)
                    began = time.perf_counter()
                    rejected[name] += rule(text)
                    spent[name] += time.perf_counter() - began
            yield pa.RecordBatch.from_pydict({
                "rule": list(rules), "seconds": list(spent.values()),
                "rejected": list(rejected.values()), "texts": [batch.num_rows] * len(rules)})

    sample = docs.select(utf8(text_col).alias("text")).sample(share, seed=1)
    found = (sample.mapInArrow(measure, "rule string, seconds double, rejected long, texts long")
             .groupBy("rule").agg(F.sum("seconds"), F.sum("rejected"), F.sum("texts")).collect())
    return {rule: (seconds / texts, rejected / texts) for rule, seconds, rejected, texts in found}


def cascade(rules: dict[str, Rule], measured: dict[str, tuple[float, float]]) -> list[Rule]:
    """The rules by falling rejection per cost; a rule that was not measured runs last."""
    def gain(name: str) -> float:
        seconds, rejected = measured.get(name, (1.0, 0.0))
        return rejected / max(seconds, 1e-9)

    return [rules[name] for name in sorted(rules, key=gain, reverse=True)]


def quality_signals(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    rules: dict[str, Rule] = RULES,
                    sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Measures and verdict of every row: ``id_col``, the measures, ``base_failed``, ``kept``.

    The base rules read measures that are reported for every text anyway; only
    texts that pass them enter the cascade of ``rules``.
    """
    steps = cascade(rules, measure_rules(docs, text_col, rules, sample_rows))
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

    def judge(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for data in texts_of(batch, 1):
            text = Text(data)
            failed = any(rule(text) for rule in BASE_RULES.values())
            rows.append((*(getattr(text, name) for name in measures), failed,
                         not failed and not any(rule(text) for rule in steps)))
        columns = [pa.array(column, pa.int64()) for column in list(zip(*rows))[:len(measures)]]
        verdicts = [pa.array(column, pa.bool_()) for column in list(zip(*rows))[len(measures):]]
        return pa.RecordBatch.from_arrays([batch.column(0), *columns, *verdicts],
                                          [id_col, *measures, "base_failed", "kept"])

    id_type = docs.schema[id_col].dataType.simpleString()
    schema = (f"`{id_col}` {id_type}, " + ", ".join(f"{name} long" for name in measures)
              + ", base_failed boolean, kept boolean")
    return map_batches(docs.select(F.col(f"`{id_col}`"), utf8(text_col)), judge, schema)


def keep_good(docs: DataFrame, text_col: str = "text",
              rules: dict[str, Rule] = BASE_RULES | RULES,
              sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text no rule rejects."""
    steps = cascade(rules, measure_rules(docs, text_col, rules, sample_rows))
    column = docs.columns.index(text_col)

    def keep(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column(column).cast(pa.binary()).to_pylist()
        good = [not any(rule(text) for rule in steps) for text in (Text(t or b"") for t in texts)]
        return batch.filter(pa.array(good, pa.bool_()))

    return map_batches(docs, keep, docs.schema)
