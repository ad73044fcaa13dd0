"""Ranked search against scores worked out document by document."""

import math
import random
import re
from collections import Counter

import pytest

from storeledger.llm import lexical_search
from storeledger.llm.lexical_search import search
from tests.llm.odd import ODD_TEXTS, documents, prose

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return Counter(re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", (text or "").translate(LOWER)))


def brute_force(texts, queries, best=20):
    docs = {i: t for i, text in enumerate(texts) if (t := terms(text))}
    n, total = len(docs), sum(sum(t.values()) for t in docs.values())
    holders = Counter(term for t in docs.values() for term in t)
    rows = []
    for item, query in enumerate(queries):
        scores = []
        for doc, found in docs.items():
            norm = 75 + 25 * sum(found.values()) * n // total
            score = sum(
                asked * math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1)))
                * (10**9 * found[t] // (1000 * found[t] + 12 * norm))
                for t, asked in terms(query).items() if t in found
            )
            if score:
                scores.append((-score, doc))
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:best], 1)]
    return rows


@pytest.mark.parametrize("block", [7, 4096])
def test_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "BLOCK_DOCUMENTS", block)
    monkeypatch.setattr(lexical_search, "BUNDLE_QUERIES", 5)
    pick = random.Random(4)
    common = ["the", "of", "und", "Ähre", "straße", "3"]

    def made(size):
        return " ".join(pick.choice(common) if pick.random() < 0.6 else pick.choice(prose(200).split()) for _ in range(size))

    texts = [made(pick.randrange(1, 80)) for _ in range(120)] + ODD_TEXTS + ["The, the-THE of_x"] * 30
    queries = [made(15) for _ in range(12)] + ["the the the", "nowhere", None, "", "ÄHRE ähre Ähre", "x"]
    asked = documents(spark, queries).withColumnRenamed("doc_id", "item_id")
    found = search(documents(spark, texts), asked.union(asked.limit(3)))
    assert sorted(map(tuple, found.collect())) == brute_force(texts, queries)


def test_empty_tables(spark):
    docs = documents(spark, ["a b", None])
    asked = docs.withColumnRenamed("doc_id", "item_id")
    assert search(docs.limit(0), asked).count() == search(docs, asked.limit(0)).count() == 0


def test_a_repeated_id_is_one_result(spark):
    docs = documents(spark, ["a b", "c"])
    asked = docs.withColumnRenamed("doc_id", "item_id").limit(1)
    assert [tuple(r)[:3] for r in search(docs.union(docs), asked).collect()] == [(0, 1, 0)]
