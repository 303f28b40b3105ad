"""Text normalisation as column expressions.

Everything here stays inside the JVM (no Python UDF), so the expressions take
part in whole-stage code generation and serve batch and streaming alike.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The six punctuation marks removed by punctuation stripping.
PUNCTUATION_PATTERN = "[,.!?:;]"

# Line terminators: CR LF, a lone CR or a lone LF.
_LINE_END = r"\r\n|\r|\n"
# Characters U+0000 to U+0020 at either end of a string, as Java's trim removes.
_EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+\z"


def base_name(path: Column) -> Column:
    """Text after the last ``/`` of a path, unchanged."""
    return F.regexp_extract(path, r"([^/]*)\z", 1)


def is_hidden_name(name: Column) -> Column:
    """True for marker and lock files, whose base name starts with ``_`` or ``.``."""
    return name.startswith("_") | name.startswith(".")


def split_lines(body: Column) -> Column:
    """Split a file body into lines at LF, CR LF or CR.

    Line ends are dropped, a final line end adds no empty line, blank lines are
    kept as empty strings and an empty body has no line.
    """
    trimmed = F.regexp_replace(body, r"(?:\r\n|\r|\n)\z", "")
    return F.when(body == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, _LINE_END))


def split_on_space(line: Column) -> Column:
    """Split a line on U+0020 only, dropping trailing empty pieces.

    Leading and inner empty pieces stay, a line without a space is one piece
    (even when empty), and a line of spaces gives an empty array.  Tabs and
    other white space stay inside pieces.
    """
    rtrimmed = F.regexp_replace(line, " +\\z", "")
    return F.when((line != "") & (rtrimmed == ""), F.array().cast("array<string>")).otherwise(
        F.split(rtrimmed, " "))


def strip_punctuation_word(word: Column) -> Column:
    """Delete the six punctuation marks anywhere, then trim U+0000-U+0020 at both ends."""
    return F.regexp_replace(F.regexp_replace(word, PUNCTUATION_PATTERN, ""), _EDGE_CONTROL, "")


def strip_punctuation(words: Column) -> Column:
    """Apply :func:`strip_punctuation_word` to each element, keeping positions."""
    return F.transform(words, strip_punctuation_word)


@lru_cache(maxsize=None)
def default_stop_words(language: str = "english") -> tuple[str, ...]:
    """The stop-word list shipped with Spark's feature transformers."""
    from pyspark.ml.feature import StopWordsRemover

    return tuple(StopWordsRemover.loadDefaultStopWords(language))


def remove_stop_words(words: Column, stop_words: tuple[str, ...] | None = None) -> Column:
    """Drop elements whose lower-case form is a stop word; others keep case, order and repeats."""
    stop = [w.lower() for w in (stop_words if stop_words is not None else default_stop_words())]
    return F.filter(words, lambda w: ~F.lower(w).isin(stop))
