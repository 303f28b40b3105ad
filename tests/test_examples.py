"""Small inline examples: word extraction, the keyword index and the four
analytics, plus edge cases (nulls, empty arrays, thresholds, zero denominators)."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from topiclens.functions.messages import decode, encode
from topiclens.operators import analytics as A
from topiclens.operators import insights as I
from topiclens.operators import lexicon as L
from topiclens.operators import words as W
from topiclens.schemas import HITS, LEXICON, WORD_MESSAGE

HIT_DDL = "source string, word string, topics array<string>"


def words_of(spark, line, **flags):
    lines = spark.createDataFrame([(line,)], "value string")
    return [r.word for r in W.extract_words(lines, **flags).collect()]


def test_split_keeps_case_and_punctuation(spark):
    assert words_of(spark, "Bake THE bread, slowly?") == ["Bake", "THE", "bread,", "slowly?"]


def test_empty_line_gives_no_words(spark):
    assert words_of(spark, "") == []


def test_lower_case(spark):
    assert words_of(spark, "Bake THE bread, slowly?", lowercase=True) == ["bake", "the", "bread,", "slowly?"]


def test_punctuation_removal_drops_lone_mark(spark):
    assert words_of(spark, "Bake , bread. slowly!", strip=True) == ["Bake", "bread", "slowly"]


def test_stop_words_ignore_case(spark):
    assert words_of(spark, "Bake the bread with THE yeast", drop_stop_words=True) == ["Bake", "bread", "yeast"]


def test_tabs_stay_inside_tokens(spark):
    assert words_of(spark, "A  b\tC ") == ["A", "b\tC"]


def test_strip_edges_and_inner_marks(spark):
    assert words_of(spark, "\tx,\t 3.14 (don't)", strip=True) == ["x", "314", "(don't)"]


def test_stop_words_keep_punctuated_forms(spark):
    assert words_of(spark, "The the cat cat THE,", drop_stop_words=True) == ["cat", "cat", "THE,"]


def test_keyword_index_inverts_with_shared_keyword(spark):
    lex = spark.createDataFrame([("tea", ["assam", "mint", "oolong"]), ("herb", ["mint", "thyme"]), ("soup", [])], LEXICON)
    got = {r.word: r.topics for r in L.keyword_index(lex).collect()}
    assert got == {"mint": ["herb", "tea"], "thyme": ["herb"], "assam": ["tea"], "oolong": ["tea"]}


def test_keyword_listed_twice_repeats_topic(spark):
    lex = spark.createDataFrame([("music", ["tempo", "chord", "tempo"]), ("art", ["tempo"])], LEXICON)
    got = {r.word: r.topics for r in L.keyword_index(lex).collect()}
    assert got["tempo"] == ["art", "music", "music"]


def test_matching_is_exact(spark):
    lex = spark.createDataFrame([("color", ["red"]), ("red", [])], LEXICON)
    words = spark.createDataFrame([("f", w) for w in ["Red", "red,", None, "red", "red"]], WORD_MESSAGE)
    hits = L.tag_keywords(words, L.keyword_index(lex))
    assert hits.count() == 2
    mentions = L.topic_mentions(words, L.topic_names(lex))
    assert mentions.count() == 2 and mentions.columns == ["source", "topic"]


def hits_df(spark, rows):
    return spark.createDataFrame(rows, HIT_DDL)


def rows(df, *cols):
    def hashable(v):
        return tuple(v) if isinstance(v, list) else v
    return Counter(tuple(hashable(r[c]) for c in (cols or df.columns)) for r in df.collect())


def membership(spark, rows_, threshold=0.6):
    return A.membership_from_hits(hits_df(spark, rows_), threshold)


def test_occurrence_counts(spark):
    h = hits_df(spark, [("menu", "mint", ["tea"])] * 3 + [("menu", "assam", None)] + [("recipe", "mint", [])] * 2)
    assert rows(A.keyword_occurrences_from_hits(h)) == Counter(
        {("menu", "mint", 3): 1, ("menu", "assam", 1): 1, ("recipe", "mint", 2): 1})


def test_membership_at_threshold(spark):
    # menu: tea 3 of 4, herb 2 of 4; recipe: herb 2 of 3, tea 1 of 3.
    m = membership(spark, [("menu", "mint", ["herb", "tea"]), ("menu", "assam", ["tea"]), ("menu", "oolong", ["tea"]),
                           ("menu", "basil", ["herb"]), ("recipe", "thyme", ["herb"]), ("recipe", "basil", ["herb"]),
                           ("recipe", "oolong", ["tea"])])
    assert rows(m) == Counter({("menu", "tea"): 1, ("recipe", "herb"): 1})


def test_topic_of_null_words_only_counts_zero(spark):
    hits = hits_df(spark, [("menu", "mint", ["herb"]), ("menu", None, ["tea"]), ("blank", None, ["tea"])])
    counts = A.source_topic_counts(A.summarize(hits))
    assert rows(counts) == Counter({("menu", "herb", 1, 1): 1, ("menu", "tea", 0, 1): 1, ("blank", "tea", 0, 0): 1})
    assert rows(A.source_topics(counts)) == Counter({("menu", "herb"): 1})
    assert rows(I.keyword_sources_outside_topic(counts)) == Counter({("tea", "menu", 0): 1, ("tea", "blank", 0): 1})


def test_sketches_count_empty_strings(spark):
    hits = hits_df(spark, [("menu", "", []), ("menu", None, []), ("", "mint", []), ("recipe", None, [])])
    assert rows(I.approx_keywords_per_source(hits)) == Counter({("menu", 1.0): 1, ("", 1.0): 1, ("recipe", 0.0): 1})
    assert rows(I.approx_word_presence(hits)) == Counter({("", 1.0): 1, ("mint", 1.0): 1})


def test_repeated_word_counts_once(spark):
    m = membership(spark, [("menu", "assam", ["tea"])] * 3 + [("menu", "thyme", ["herb"])])
    assert m.count() == 0


def test_three_of_five_is_not_above_point_six(spark):
    m = membership(spark, [("s", f"w{i}", ["t"] if i < 3 else ["u"]) for i in range(5)])
    assert rows(m) == Counter()


def test_shared_keyword_gives_two_memberships(spark):
    m = membership(spark, [("menu", "mint", ["herb", "tea"])])
    assert rows(m) == Counter({("menu", "herb"): 1, ("menu", "tea"): 1})


def test_false_positives_with_two_topics(spark):
    h = hits_df(spark, [("menu", "mint", ["herb", "tea"]), ("menu", "assam", ["tea"]), ("menu", "thyme", ["herb"]),
                        ("recipe", "oolong", ["tea"]), ("recipe", "basil", ["herb"]), ("other", "assam", ["tea"])])
    m = spark.createDataFrame([("menu", "tea"), ("menu", "herb"), ("recipe", "herb")], "source string, topic string")
    assert rows(A.false_positives(h, m)) == Counter(
        {("menu", "assam", "herb"): 1, ("menu", "thyme", "tea"): 1, ("recipe", "oolong", "herb"): 1})


def test_false_positives_keep_repeats_empty_and_skip_null_topics(spark):
    h = hits_df(spark, [("s", "a", ["x"]), ("s", "b", []), ("s", "b", []), ("s", "c", None)])
    m = spark.createDataFrame([("s", "x")], "source string, topic string")
    got = A.false_positives(h, m)
    assert rows(got) == Counter({("s", "b", "x"): 2})


def test_relevance_rates(spark):
    # Five sources; three belong to herb, two to tea.
    present = {"mint": "abc", "thyme": "cd", "assam": "e"}
    hits = hits_df(spark, [(source, word, []) for word, sources in present.items() for source in sources])
    m = spark.createDataFrame([("a", "herb"), ("c", "herb"), ("d", "herb"), ("b", "tea"), ("e", "tea")],
                              "source string, topic string")
    got = {(r.topic, r.word): tuple(r)[2:] for r in A.keyword_relevance(A.summarize(hits), m).collect()}
    want = {("herb", "mint"): (2 / 3, 1 / 3, 1 / 2), ("herb", "thyme"): (2 / 3, 1 / 3, 0.0),
            ("tea", "mint"): (1 / 2, 1 / 2, 2 / 3), ("tea", "assam"): (1 / 2, 1 / 2, 0.0)}
    assert set(got) == set(want)
    for key, rates in want.items():
        assert got[key] == pytest.approx(rates, abs=1e-9)


def test_relevance_is_null_when_every_source_is_a_member(spark):
    hits = hits_df(spark, [("s1", "a", ["t"]), ("s2", "a", ["t"])])
    summary = A.summarize(hits)
    m = A.source_topics(A.source_topic_counts(summary))
    (row,) = A.keyword_relevance(summary, m).collect()
    assert row.presence_rate_in_belonged_sources == 1.0
    assert row.presence_rate_in_non_belonged_sources is None


def test_reports_of_empty_input_are_empty(spark, tmp_path):
    from topiclens.plans.jobs import analytics_job

    out = str(tmp_path / "reports")
    analytics_job(spark, str(tmp_path / "missing"), out)
    for name in ("key-words-occurrences-nbr", "false-positive", "words-relevance"):
        assert spark.read.parquet(f"{out}/{name}").count() == 0


def test_from_lines_to_reports(spark):
    lines = spark.createDataFrame(
        [("market", "Fresh mint and thyme today"), ("market", "no oolong left herb"),
         ("kettle", "pour the assam over mint"), ("kettle", "tea")], "source string, value string")
    lex = spark.createDataFrame([("herb", ["mint", "thyme", "basil"]), ("tea", ["assam", "oolong", "mint"])], LEXICON)
    words = W.extract_words(lines)
    assert words.count() == 15
    hits = L.tag_keywords(words, L.keyword_index(lex)).select("source", "word", "topics")
    assert rows(hits) == Counter({
        ("market", "mint", ("herb", "tea")): 1, ("market", "thyme", ("herb",)): 1, ("market", "oolong", ("tea",)): 1,
        ("kettle", "assam", ("tea",)): 1, ("kettle", "mint", ("herb", "tea")): 1})
    assert rows(L.topic_mentions(words, L.topic_names(lex))) == Counter({("market", "herb"): 1, ("kettle", "tea"): 1})
    summary = A.summarize(hits)
    m = A.source_topics(A.source_topic_counts(summary))
    assert rows(m) == Counter({("market", "herb"): 1, ("market", "tea"): 1, ("kettle", "tea"): 1})
    assert rows(A.false_positives(hits, m)) == Counter({("market", "thyme", "tea"): 1, ("market", "oolong", "herb"): 1})
    assert rows(A.keyword_relevance(summary, m)) == Counter({
        ("herb", "mint", 1.0, 0.0, 1.0): 1, ("herb", "thyme", 1.0, 0.0, 0.0): 1, ("herb", "oolong", 1.0, 0.0, 0.0): 1,
        ("tea", "mint", 1.0, 0.0, None): 1, ("tea", "thyme", 0.5, 0.5, None): 1, ("tea", "oolong", 0.5, 0.5, None): 1,
        ("tea", "assam", 0.5, 0.5, None): 1})


def test_message_round_trip_and_malformed_payloads(spark):
    # Made-up payloads for the test, including deliberately broken JSON.
    texts = ['oops', '{"source":"f"}', '{"source":"f","word":5}', '{"source":"t\\tq\\"b\\\\","word":"é"}']
    df = spark.createDataFrame([(t,) for t in texts], "value string")
    got = [tuple(r) for r in df.select(decode(F.col("value"), WORD_MESSAGE).alias("m")).select("m.*").collect()]
    assert got == [(None, None), ("f", None), ("f", "5"), ('t\tq"b\\', "é")]
    hits = spark.createDataFrame([("a\u0001\"b", None, ["x", "x"]), (None, None, None), ("s", "w", [])], HITS)
    encoded = hits.select(encode("source", "word", "topics").alias("value"))
    assert [r.value for r in encoded.collect()] == [
        '{"source":"a\\u0001\\"b","topics":["x","x"]}', "{}", '{"source":"s","word":"w","topics":[]}']
    back = encoded.select(decode(F.col("value"), HITS).alias("m")).select("m.*")
    assert rows(back) == rows(hits)


def test_feature_transformer_in_place_matches_column_function(spark):
    from pyspark.ml.feature import StopWordsRemover

    from topiclens.functions.text import remove_stop_words

    df = spark.createDataFrame([(1, ["The", "cat", "THE,", "", "a", "Dog"], "x")],
                               "id int, words array<string>, tail string")
    by_transformer = W.transform_in_place(df, StopWordsRemover(), "words")
    assert by_transformer.columns == ["id", "words", "tail"]
    by_function = df.withColumn("words", remove_stop_words(F.col("words")))
    assert by_transformer.collect() == by_function.collect()


def test_null_topic_element_does_not_hide_a_false_positive(spark):
    h = hits_df(spark, [("s", "a", ["x"]), ("s", "b", ["y", None]), ("s", "c", ["x", None])])
    m = spark.createDataFrame([("s", "x")], "source string, topic string")
    got = A.false_positives(h, m)
    assert rows(got) == Counter({("s", "b", "x"): 1})
