"""Passages of earlier documents against a search through all windows."""

import random
import tracemalloc

import numpy as np
import pytest

from storeledger.llm import repeated_spans as spans
from tests.llm.odd import ODD_TEXTS, documents, prose


def brute_force(texts, window=13):
    first, kept = {}, {}
    for doc, text in enumerate(texts):
        words = spans.WORD.findall(text or "")
        gone = set()
        for i in range(len(words) - window + 1):
            if first.setdefault(tuple(words[i : i + window]), doc) < doc:
                gone.update(range(i, i + window))
        kept[doc] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return kept


def found(spark, texts, parts=3):
    rows = spans.without_repeated_spans(documents(spark, texts).repartition(parts)).collect()
    return {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"]) for r in rows}


def passages(seed, count=120):
    """Made-up texts that share stretches of all lengths."""
    pick, shared = random.Random(seed), [prose(60, 1000 * i).split() for i in range(6)]
    texts = []
    for i in range(count):
        words = []
        for _ in range(pick.randrange(4)):
            words += prose(pick.randrange(20), 20_000 + pick.randrange(50_000)).split()
            part, at = pick.choice(shared), pick.randrange(50)
            words += part[at : at + pick.randrange(5, 40)]
        texts.append(" ".join(words))
    return texts


def test_equals_brute_force(spark):
    texts = [*passages(1), *ODD_TEXTS, "a " * 40, "a " * 30, prose(300), prose(300), " " + prose(300).replace("\n", "\t ")]
    assert found(spark, texts) == brute_force(texts)
    assert found(spark, texts[:1] * 3, 1) == brute_force(texts[:1] * 3)
    assert spans.without_repeated_spans(documents(spark, texts).limit(0)).count() == 0


@pytest.mark.parametrize("crowd", [0, 2])
def test_crowded_seeds_are_dealt_out(spark, monkeypatch, crowd):
    monkeypatch.setattr(spans, "_CROWD", crowd)
    passage = prose(20, 90_000)
    texts = [f"{prose(14, 500 * i)}\n{passage}\n{prose(14, 500 * i + 250)}" for i in range(40)] + passages(2, 40)
    assert found(spark, texts) == brute_force(texts)


def test_repeats_are_as_long_as_they_go(spark):
    base = prose(100).split()
    texts = [" ".join(base), " ".join(["x", *base[10:40], "y", *base[50:62], "z", *base[70:83]])]
    rows = spans.repeated_spans(documents(spark, texts)).collect()
    assert [(r["doc_id"], [tuple(s) for s in r["repeats"]]) for r in rows] == [(1, [(1, 30), (45, 13)])]


def test_comparing_windows_takes_little_memory_beside_them():
    rng = np.random.default_rng(5)
    n = 2_000_000
    seed, doc = rng.integers(0, 1000, n).astype(np.uint64), rng.integers(0, 9, n)
    windows = spans.Windows(seed, seed * np.uint64(3), doc, np.arange(n))
    first = np.full(1000, 9)
    np.minimum.at(first, seed.astype(int), doc)
    tracemalloc.start()
    seen = spans.repeated(windows)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.array_equal(seen, doc > first[seed.astype(int)])
    assert peak < 32 * n


def test_texts_without_repeats_are_told_apart_before_they_move(spark):
    docs = spark.range(-50_000, 50_000).withColumnRenamed("id", "doc_id")
    rows = spans.marked(docs, docs.where("doc_id % 4 = 0")).where("marked").collect()
    ids = {r["doc_id"] for r in rows}
    assert ids >= set(range(-50_000, 50_000, 4)) and len(ids) < 25_500
    nothing = docs.where("doc_id IS NULL")
    assert spans.marked(docs, nothing).where("marked").count() == 0
