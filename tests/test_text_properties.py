"""Random lines through the text functions against a plain-Python restatement."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from topiclens.functions.text import split_lines, split_on_space, strip_punctuation

CHARS = st.sampled_from([" ", " ", "\t", "a", "B", ",", ".", "!", ";", "é", " ", "\x01", "-"])
LINES = st.lists(st.text(CHARS, max_size=12), min_size=1, max_size=30)
BODIES = st.lists(st.lists(st.sampled_from(["a", " ", "\n", "\r", "\r\n"]), max_size=10).map("".join), min_size=1, max_size=20)


def java_split(line):
    pieces = line.split(" ")
    while len(pieces) > 1 and pieces[-1] == "":
        pieces.pop()
    return [] if pieces == [""] and line != "" else pieces


def java_strip(word):
    return re.sub(r"^[\x00-\x20]+|[\x00-\x20]+\Z", "", re.sub(r"[,.!?:;]", "", word))


def py_lines(body):
    return [] if body == "" else re.split(r"\r\n|\r|\n", re.sub(r"(\r\n|\r|\n)\Z", "", body))


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=LINES)
def test_split_and_strip_match_java_rules(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    got = df.select("i", split_on_space(F.col("line")).alias("w"),
                    strip_punctuation(split_on_space(F.col("line"))).alias("s")).collect()
    for r in got:
        want = java_split(lines[r.i])
        assert r.w == want
        assert r.s == [java_strip(w) for w in want]


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(bodies=BODIES)
def test_line_split_matches_line_reader_rules(spark, bodies):
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    for r in df.select("i", split_lines(F.col("body")).alias("l")).collect():
        assert r.l == py_lines(bodies[r.i])
