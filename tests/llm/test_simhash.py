import random
import re

import pytest
import xxhash

from topiclens.llm import simhash
from topiclens.llm.components import connected_components
from tests.llm.samples import documents, texts


def fingerprint(text, k=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def classes(prints):
    """Smallest id reachable over links of at most two bits, by following every pair."""
    root = {doc: doc for doc in prints}
    changed = True
    while changed:
        changed = False
        for a, x in prints.items():
            for b, y in prints.items():
                if (x ^ y).bit_count() <= 2 and root[b] < root[a]:
                    root[a], changed = root[b], True
    return root


def test_groups_match_all_pairs(spark):
    prints = {doc: fingerprint(text) for doc, text in texts().items()}
    found = simhash.near_duplicates(documents(spark), shingle_words=3).collect()
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in found} == prints
    assert {r.doc_id: r.component_id for r in found} == classes(prints)


def test_links_chain_across_segments(spark):
    prints = {0: 0, 1: 3, 2: (1 << 40) | 3, 3: (1 << 40) | (1 << 63) | 7, 4: 0xFF << 20, 5: (1 << 63) | 0xFF << 20}
    rows = [(x - (1 << 64) if x >> 63 else x,) for x in prints.values()]
    links = simhash.linked_fingerprints(spark.createDataFrame(rows, "fingerprint long"))
    groups = {r.node % (1 << 64): r.component for r in connected_components(links).collect()}
    expected = classes(prints)
    same = lambda a, b: groups[prints[a]] == groups[prints[b]]
    assert all(same(a, b) == (expected[a] == expected[b]) for a in prints for b in prints)


@pytest.mark.parametrize("limit", [1, 3, 64])
def test_links_among_fingerprints_that_share_halves(spark, monkeypatch, limit):
    monkeypatch.setattr(simhash, "ENTRY_LIMIT", limit)
    pick = random.Random(limit)
    centres = [pick.getrandbits(64) for _ in range(12)] + [0, (1 << 64) - 1]
    flipped = lambda x: x ^ sum({1 << pick.randrange(64) for _ in range(pick.randrange(5))})
    prints = dict(enumerate(sorted({flipped(pick.choice(centres)) for _ in range(260)})))
    rows = [(x - (1 << 64) if x >> 63 else x,) for x in prints.values()]
    links = simhash.linked_fingerprints(spark.createDataFrame(rows, "fingerprint long").repartition(3)).collect()
    assert all((x.a ^ x.b) % (1 << 64) in {1 << p | 1 << q for p in range(64) for q in range(64)} for x in links)
    groups = {r.node % (1 << 64): r.component
              for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    by_class, by_group = {}, {}
    for doc, least in classes(prints).items():
        by_class.setdefault(least, set()).add(prints[doc])
        by_group.setdefault(groups.get(prints[doc], (prints[doc],)), set()).add(prints[doc])
    assert sorted(map(sorted, by_class.values())) == sorted(map(sorted, by_group.values()))


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(k, k + 1) for k in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(chain).collect()}
    assert found == {k: 0 for k in range(61)} | {100: 100, 101: 100}


def test_one_document_of_each_group_stays(spark):
    prints = {doc: fingerprint(text) for doc, text in texts().items()}
    kept = simhash.keep_one_of_each(documents(spark), shingle_words=3)
    assert sorted(kept.columns) == sorted(documents(spark).columns)
    assert {r.doc_id for r in kept.collect()} == set(classes(prints).values())
    assert simhash.near_duplicates(documents(spark).limit(0)).count() == 0


def test_one_row_stays_whatever_the_ids(spark):
    one, two, three = (" ".join(f"{word}{k}" for k in range(30)) for word in ("moss", "river", "stone"))
    rows = [(None, one, 0), (None, two, 1), (7, two, 2), (7, two, 3), (9, two, 4), (7, three, 5), (None, three, 6),
            (None, "", 7), (None, None, 8)]
    kept = simhash.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string, row int")).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == sorted([(0, one), (7, two), (7, three), (0, "")])
