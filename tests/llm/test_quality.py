import re

from topiclens.llm import quality
from tests.llm.samples import documents, texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
    counts = {w: windows.count(w) for w in set(windows)} if len(windows) < 2000 else None
    if counts is None:
        counts = {}
        for w in windows:
            counts[w] = counts.get(w, 0) + 1
    covered = {k + j for k, w in enumerate(windows) if counts[w] > 1 for j in range(8)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered),
            len(words) < 20 or 100 * len(covered) > 30 * len(words))


def test_signals_match_plain_counts(spark):
    found = {row[0]: tuple(row[1:]) for row in quality.quality_signals(documents(spark)).collect()}
    made = texts()
    assert {doc: row[:6] for doc, row in found.items()} == {d: expected(t) for d, t in made.items()}
    assert not any(kept for *_, failed, kept in found.values() if failed)
    assert found[0][6] or found[1][6] or found[2][6]


def test_order_of_rules_changes_no_verdict(spark):
    rules = quality.BASE_RULES | quality.RULES
    good = {doc for doc, text in texts().items()
            if not any(rule(quality.Text((text or "").encode())) for rule in rules.values())}
    kept = quality.keep_good(documents(spark))
    assert kept.schema == documents(spark).schema
    assert {row.doc_id for row in kept.collect()} == good
    assert quality.quality_signals(documents(spark).limit(0)).count() == 0


def test_cascade_puts_rejection_per_cost_first():
    rules = {"dear": quality.repetitive, "cheap": quality.too_short, "idle": quality.symbol_heavy}
    order = quality.cascade(rules, {"dear": (1.0, 0.5), "cheap": (0.01, 0.1), "idle": (0.01, 0.0)})
    assert order == [quality.too_short, quality.repetitive, quality.symbol_heavy]
