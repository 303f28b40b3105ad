import re

from topiclens.llm import decontaminate
from tests.llm.samples import documents, texts

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(made, items):
    windows = {}
    for item, text in items:
        own = words(text)
        if not own:
            continue
        size = min(10, len(own))
        for k in range(len(own) - size + 1):
            windows.setdefault(tuple(own[k:k + size]), set()).update([] if item is None else [str(item)])
    result = {}
    for doc, text in made.items():
        own, hit, found = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(own) - size + 1):
                if (holders := windows.get(tuple(own[k:k + size]))) is not None:
                    hit |= set(range(k, k + size))
                    found |= holders
        result[doc] = (len(own), len(hit), sorted(found))
    return result


def items_from(made):
    long = words(made[5004])
    return [(1, " ".join(words(made[0])[:14])), (2, " - ".join(long[100:130]).upper()), (3, " ".join(long[120:150])),
            (4, "moss river"), (5, None), (6, "..."), (None, made[3]), (8, made[9]), (8, made[10]), (9, "a " * 15)]


def test_matches_every_window_compared(spark):
    made = texts()
    items = items_from(made)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.find_passages(documents(spark), benchmark).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found} == expected(made, items)
    assert len({tuple(r["items"]) for r in found}) > 5


def test_blocks_of_fingerprints_change_nothing(spark, monkeypatch):
    made = texts()
    items = items_from(made)[:3]
    monkeypatch.setattr(decontaminate, "BLOCK_ROWS", 7)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.find_passages(documents(spark), benchmark).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found} == expected(made, items)


def test_clean_documents_stay(spark):
    made = texts()
    benchmark = spark.createDataFrame([(1, made[2])], "item_id long, text string")
    kept = decontaminate.drop_contaminated(documents(spark), benchmark)
    clean = {doc for doc, (_, hit, _) in expected(made, [(1, made[2])]).items() if not hit}
    assert {r.doc_id for r in kept.collect()} == clean and len(clean) < len(made)
    assert decontaminate.find_passages(documents(spark), benchmark.limit(0)).where("n_hit > 0").count() == 0
    assert decontaminate.find_passages(documents(spark).limit(0), benchmark).count() == 0


def test_items_without_id_count(spark):
    made = texts()
    benchmark = spark.createDataFrame([(None, made[2])], "item_id long, text string")
    found = {r.doc_id: r for r in decontaminate.find_passages(documents(spark), benchmark).collect()}
    assert found[2].n_hit == found[2].n_words > 0 and found[2]["items"] == []
    assert 2 not in {r.doc_id for r in decontaminate.drop_contaminated(documents(spark), benchmark).collect()}


def test_rows_without_an_id_or_with_a_shared_one(spark):
    passage = " ".join(f"word{k}" for k in range(12))
    items = spark.createDataFrame([("a", passage)], "item_id string, text string")
    rows = [(None, passage, "x"), (None, "clean", "x"), (1, passage, "x"), (1, "also clean", "x"), (2, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string")
    kept = decontaminate.drop_contaminated(docs, items)
    assert kept.columns == docs.columns
    assert {tuple(r) for r in kept.collect()} == {rows[1], rows[3], rows[4]}
