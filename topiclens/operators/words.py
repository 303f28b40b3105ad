"""Word extraction from landed text.

Steps, each optional one switched by a flag and applied in this order:
lower-case lines, split on the space character, strip punctuation, drop stop
words, then one row per non-empty word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topiclens.functions.text import (
    base_name,
    default_stop_words,
    is_hidden_name,
    split_lines,
    split_on_space,
    strip_punctuation_word,
)


def file_sources(files: DataFrame) -> DataFrame:
    """``file_id, source`` with ``source`` the base name of ``path``, hidden files included."""
    return files.select("file_id", base_name(F.col("path")).alias("source"))


def visible_files(files: DataFrame) -> DataFrame:
    """Files whose base name does not start with ``_`` or ``.``, with a ``source`` column."""
    named = files.withColumn("source", base_name(F.col("path")))
    return named.where(~is_hidden_name(F.col("source")))


def file_lines(files: DataFrame, keep: tuple[str, ...] = ("file_id",)) -> DataFrame:
    """One row per line of each ``body``: ``*keep, line_no, value`` (``line_no`` from 1)."""
    return files.select(*keep, F.posexplode(split_lines(F.col("body"))).alias("_pos", "value")).select(
        *keep, (F.col("_pos") + 1).cast("int").alias("line_no"), "value")


def lowercase_lines(lines: DataFrame, column: str = "value") -> DataFrame:
    """Lower-case a text column with the locale-independent Unicode mapping."""
    return lines.withColumn(column, F.lower(F.col(column)))


def split_words(lines: DataFrame, column: str = "value", into: str = "words") -> DataFrame:
    """Replace a line column by its array of space-separated pieces."""
    return lines.withColumn(into, split_on_space(F.col(column))).drop(*([column] if column != into else []))


def flatten_words(arrays: DataFrame, column: str = "words", into: str = "word") -> DataFrame:
    """One row per non-empty element of an array column."""
    keep = [c for c in arrays.columns if c != column]
    return (arrays.select(*keep, F.explode(F.col(column)).alias(into))
            .where(F.col(into) != F.lit("")))


def extract_words(lines: DataFrame, lowercase: bool = False, strip: bool = False,
                  drop_stop_words: bool = False, stop_words: tuple[str, ...] | None = None,
                  column: str = "value") -> DataFrame:
    """Lines to one row per word, keeping the other columns; ``word`` replaces ``column``.

    Lines are split first and the pieces exploded, so punctuation stripping and
    the stop-word test run on the ``word`` column as plain expressions inside
    whole-stage code generation (array lambdas would be interpreted).  The rows
    are the same as stripping and filtering the arrays before flattening.
    Disabled steps are left out of the plan entirely.
    """
    df = lowercase_lines(lines, column) if lowercase else lines
    keep = [c for c in df.columns if c != column]
    words = df.select(*keep, F.explode(split_on_space(F.col(column))).alias("word"))
    if strip:
        words = words.withColumn("word", strip_punctuation_word(F.col("word")))
    kept = F.col("word") != F.lit("")
    if drop_stop_words:
        stop = [w.lower() for w in (stop_words if stop_words is not None else default_stop_words())]
        kept = kept & ~F.lower(F.col("word")).isin(stop)
    return words.where(kept)


def corpus_words(files: DataFrame, lowercase: bool = False, strip: bool = False,
                 drop_stop_words: bool = False, stop_words: tuple[str, ...] | None = None) -> DataFrame:
    """Words of landed files held as ``(file_id, path, body)`` rows: ``source, word``.

    Hidden files are skipped; files sharing a base name merge under one source.
    """
    lines = file_lines(visible_files(files), keep=("source",))
    return extract_words(lines.drop("line_no"), lowercase, strip, drop_stop_words, stop_words)


def transform_in_place(df: DataFrame, transformer, column: str) -> DataFrame:
    """Replace ``column`` by a feature transformer's output, keeping its name and position.

    ``transformer`` is a ``pyspark.ml`` transformer with input and output
    column parameters, such as ``Tokenizer`` or ``StopWordsRemover``.
    """
    tmp = f"__{column}_out"
    out = transformer.copy({transformer.inputCol: column, transformer.outputCol: tmp}).transform(df)
    return out.select(*[F.col(tmp).alias(column) if c == column else F.col(c) for c in df.columns])


def tokenize_in_place(df: DataFrame, column: str = "value") -> DataFrame:
    """Lower-case and split ``column`` at every single white-space character, in place."""
    from pyspark.ml.feature import Tokenizer

    return transform_in_place(df, Tokenizer(), column)
