import numpy as np
from pyspark.sql import functions as F

from topiclens.llm import repeats
from tests.llm.samples import documents, texts
from tests.test_plans import plan_of, shuffles


def expected(made, size=50):
    first = {}
    for doc in sorted(made):
        data = (made[doc] or "").encode()
        for k in range(len(data) - size + 1):
            first.setdefault(data[k:k + size], doc)
    result = {}
    for doc, text in made.items():
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for k in range(len(data) - size + 1):
            if first[data[k:k + size]] < doc:
                gone[k:k + size] = True
        runs = sum(gone[k] and not (k and gone[k - 1]) for k in range(len(data)))
        result[doc] = (bytes(b for b, g in zip(data, gone) if not g), len(data), int(gone[:-1].sum()), int(runs))
    return result


def test_matches_every_string_compared(spark):
    made = {doc: text for doc, text in texts().items() if doc != 5004}
    made |= {7000: (made[0] or "")[:49], 7001: (made[0] or "")[:50], 7002: "y" + (made[3] or "")[5:90] + "z" + (made[6] or "")[:70],
             7003: "b" * 300, 7004: "c" + "b" * 120, 7005: "b" * 500, 6999: "a " * 40}
    found = {r[0]: (bytes(r[1]), *r[2:]) for r in repeats.cut_repeats(documents(spark, made)).collect()}
    assert found == expected(made)


def test_no_rows_and_rows_without_id(spark):
    assert repeats.cut_repeats(documents(spark).limit(0)).count() == 0
    line = "the same sixty bytes or so of text in every one of these rows"
    docs = spark.createDataFrame([(None, line), (1, line), (2, line), (None, line)], "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.n_removed) for r in repeats.cut_repeats(docs).collect())
    assert found == [(0, 0), (0, 0), (1, 0), (2, len(line))]


def test_rows_that_share_an_id(spark):
    made = texts(n=40)
    rows = [(doc % 25, text or "") for doc, text in made.items() if doc != 5004]
    first = {}
    for doc, text in sorted(rows):
        data = text.encode()
        for k in range(len(data) - 49):
            first.setdefault(data[k:k + 50], doc)
    want = []
    for doc, text in rows:
        data = text.encode()
        gone = {at for k in range(len(data) - 49) if first[data[k:k + 50]] < doc for at in range(k, k + 50)}
        want.append((doc, bytes(b for k, b in enumerate(data) if k not in gone), len(gone)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted((r.doc_id, bytes(r.kept), r.n_removed) for r in repeats.cut_repeats(docs).collect()) == sorted(want)


def test_contexts_are_compared_in_one_shuffle(spark):
    passage = "a passage of text, longer than fifty bytes, that is held by several of these made-up rows"
    rows = [(1, f"one start {passage}"), (2, f"another {passage} and an end"), (2, passage), (None, passage), (3, None),
            (4, "some text that no other row holds, neither as a whole nor in part")]
    docs = (spark.createDataFrame(rows, "id long, text string").where("id is not null")
            .select("id", F.col("text").cast("binary").alias("body"), F.xxhash64("text").alias("tag")))
    contexts = docs.mapInArrow(repeats._contexts, "anchor long, context long, id long, tag long, info long")
    marks = repeats._marked(contexts.repartition("anchor"))
    assert shuffles(plan_of(marks)) == 1
    assert {r.id for r in marks.where("repeat").collect()} == {2}
    assert {r.id for r in marks.where("not repeat").collect()} == {1, 2}


def test_only_strings_that_hold_bytes_shared_beside_the_anchor_are_compared(spark):
    text = b"0123456789 made-up bytes without any repeat: the quick brown fox jumps over a lazy dog, then sleeps"
    _, _, spans, sides = repeats.anchors(text)
    hashes, none = repeats.Hashes(text), np.zeros(0, np.int64)
    every = repeats._positions(spans)
    assert every.tolist() == list(range(len(text) - 49))
    before = spans[(sides >> repeats.SIDE_BITS > 0) & (sides < repeats.SEVERAL)]
    after = spans[(sides & ((1 << repeats.SIDE_BITS) - 1) > 0) & (sides < repeats.SEVERAL)]
    left, right = repeats._starts(hashes, before, none).tolist(), repeats._starts(hashes, none, after).tolist()
    assert set(left) | set(right) == set(every.tolist())
    assert len(left) < len(every) and len(right) < len(every)
    assert repeats._starts(hashes, spans, spans).tolist() == every.tolist()
    assert repeats._starts(hashes, none, none).tolist() == []


def test_edits_near_shared_passages(spark):
    pick, alphabet = np.random.default_rng(5), np.array(list("ab cd"))
    passage = "".join(pick.choice(alphabet, 400))
    made = {}
    for doc in range(60):
        start, size = int(pick.integers(0, 300)), int(pick.integers(45, 100))
        own = ["".join(pick.choice(alphabet, int(pick.integers(0, 40)))) for _ in range(2)]
        made[doc] = own[0] + passage[start:start + size] + own[1]
    found = {r[0]: (bytes(r[1]), *r[2:]) for r in repeats.cut_repeats(documents(spark, made)).collect()}
    assert found == expected(made)
