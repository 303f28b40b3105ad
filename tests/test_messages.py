"""Payloads made up for the tests: only text that is one JSON object is decoded."""

import pytest
from pyspark.sql import functions as F

from topiclens.operators.records import decode_records, word_record_is_valid
from topiclens.schemas import HIT_MESSAGE, WORD_MESSAGE

GOOD = '{"source": "a", "word": "b"}'
BAD = [GOOD + " junk", GOOD * 2, f"{GOOD},{GOOD}", f"[{GOOD}]", GOOD + "]", GOOD + ",", "{'source': 'a', 'word': 'b'}",
       '{"source": "a", "word": NaN}', '{"source": "a", "wo', "null", "5", "", None]


def rows(spark, texts):
    return spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, value string").select(
        "k", F.col("value").cast("binary").alias("value"))


def test_anything_but_one_object_gives_nulls(spark):
    records = rows(spark, [GOOD, f" {GOOD}\n", *BAD])
    found = [tuple(r)[1:] for r in decode_records(records, WORD_MESSAGE, keep=["k"]).orderBy("k").collect()]
    assert found == [("a", "b")] * 2 + [(None, None)] * len(BAD)
    valid = [r[0] for r in records.orderBy("k").select(word_record_is_valid(F.col("value"))).collect()]
    assert valid == [True] * 2 + [False] * len(BAD)


@pytest.mark.parametrize("topics, expected", [
    ('["t", "u"]', ["t", "u"]), ("[]", []), ('["t", null]', ["t", None]), ('["t", 5]', None), ('[["t"]]', None),
    ('"t"', None), ('"[\\"t\\"]"', None), ("null", None)])
def test_topics_are_an_array_of_strings(spark, topics, expected):
    records = rows(spark, [f'{{"source": "a", "word": "b", "topics": {topics}}}'])
    assert decode_records(records, HIT_MESSAGE, keep=[]).first().topics == expected
