"""JSON message encoding and decoding as column expressions.

Payloads are parsed with a fixed schema through Spark's JSON reader: a JSON
string gives its text with escapes resolved, another non-null JSON value keeps
its JSON text, a missing or null field is null, and text that is not one JSON
object gives nulls in every field.  Encoding writes compact JSON with fields in
schema order and omits null fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def payload_text(value: Column) -> Column:
    """A binary queue payload as UTF-8 text."""
    return value.cast("string")


def one_object(value: Column, schema: T.StructType) -> Column:
    """The payload as a struct of ``schema`` in an array; empty unless it is exactly one JSON object.

    Spark's parser stops after the first value, so text behind it would go
    unnoticed.  Here the payload is parsed as the first of two array elements,
    which only comes out as such if nothing else is around it.
    """
    options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    pair = F.from_json(F.concat(F.lit("["), payload_text(value), F.lit(",{}]")), T.ArrayType(schema), options)
    whole = F.filter(F.array(pair), lambda found: (F.size(found) == 2) & F.get(found, 0).isNotNull())
    return F.transform(whole, lambda found: F.get(found, 0))


def decode(value: Column, schema: T.StructType) -> Column:
    """Parse a payload (binary or string) into a struct of ``schema``."""
    return F.get(one_object(value if isinstance(value, Column) else F.col(value), schema), 0)


def decode_columns(df: DataFrame, keep: list[str], schema: T.StructType, value: str = "value") -> DataFrame:
    """The ``keep`` columns of ``df`` with the schema's fields decoded from its column ``value``.

    A generator parses each payload once; reading fields off a struct would parse
    it again for every field and filter.  An array with an element that is not a
    string is null, where Spark would turn the element into text.
    """
    lists = [f.name for f in schema.fields if isinstance(f.dataType, T.ArrayType)]
    found = df.select(*keep, *([value] if lists and value not in keep else []), F.inline_outer(one_object(F.col(value), schema))
                      .alias(*schema.fieldNames()))
    for name in lists:
        parsed = F.try_parse_json(payload_text(F.col(value)))
        kind = F.schema_of_variant(F.try_variant_get(parsed, f"$.{name}", "variant"))
        found = found.withColumn(name, F.when(kind.isin("ARRAY<STRING>", "ARRAY<VOID>"), F.col(name)))
    return found.select(*keep, *schema.fieldNames())


def encode(*columns: str | Column) -> Column:
    """Pack columns into one compact JSON object text, null fields left out."""
    return F.to_json(F.struct(*columns))
