"""Queue records: replay collapsing, decoding, validation and re-encoding.

A queue record is identified by ``(partition_id, msg_offset)``; a re-read
range of the broker shows up as identical copies of the same rows.  Payloads
are UTF-8 JSON.  Filters that only look at a record's own columns commute with
collapsing copies, so the operators here filter (decode, match) first and
collapse afterwards, shuffling only the rows that survive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topiclens.functions.messages import decode_columns, encode, one_object, payload_text
from topiclens.schemas import WORD_MESSAGE

RECORD_KEY = ["partition_id", "msg_offset"]


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per broker record.

    Copies of a record agree in every column (and so do columns derived from
    them), so collapsing whole rows gives one row per ``(partition_id,
    msg_offset)``.  Whole-row ``distinct`` runs as a hash aggregate with a
    map-side partial step; keeping one value per key instead (``dropDuplicates``
    or ``any_value``) needs a sort-based aggregate for string and array
    columns, and ``dropDuplicates`` also breaks a later ``exceptAll`` in this
    Spark version.
    """
    return records.distinct()


def decode_records(records: DataFrame, schema: T.StructType, keep: list[str] | None = None) -> DataFrame:
    """Decode ``value`` with ``schema`` beside the ``keep`` columns (the record key by default)."""
    keep = RECORD_KEY if keep is None else keep
    return decode_columns(records, keep, schema)


def _json_string_field(variant: Column, name: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(variant, f"$.{name}", "variant")) == F.lit("STRING")


def word_record_is_valid(value: Column) -> Column:
    """True when ``value`` is UTF-8 text of one JSON object whose ``source`` and
    ``word`` are JSON strings and ``word`` is not empty."""
    text = payload_text(value)
    parsed = F.try_parse_json(text)
    is_object = F.size(one_object(value, WORD_MESSAGE)) == 1
    word = F.try_variant_get(parsed, "$.word", "string")
    return F.coalesce(
        value.isNotNull() & F.is_valid_utf8(text) & parsed.isNotNull() & is_object
        & _json_string_field(parsed, "source") & _json_string_field(parsed, "word")
        & (word != F.lit("")),
        F.lit(False))


def split_word_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantine)`` for a words queue.

    ``clean`` holds valid records decoded to ``partition_id, msg_offset,
    source, word``; ``quarantine`` holds the others unchanged
    (``partition_id, msg_offset, published_at, value``).  Each record lands in
    exactly one of the two, once.
    """
    flagged = distinct_records(records).withColumn("_valid", word_record_is_valid(F.col("value")))
    clean = decode_records(flagged.where("_valid"), WORD_MESSAGE)
    quarantine = flagged.where(~F.col("_valid")).select("partition_id", "msg_offset", "published_at", "value")
    return clean, quarantine


def encode_records(decoded: DataFrame, fields: list[str]) -> DataFrame:
    """``partition_id, msg_offset, value`` with ``value`` the JSON of ``fields``."""
    return decoded.select(*RECORD_KEY, encode(*fields).alias("value"))
