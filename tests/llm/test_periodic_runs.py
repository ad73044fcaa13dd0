"""Runs of repeated words against a search through all starts and periods."""

import random

import pytest

from storeledger.llm.periodic_runs import collapse_runs, run_digests, word_runs
from tests.llm.odd import ODD_TEXTS, documents, prose


def brute_force(words, rounds=4, shortest=6):
    runs = {}
    for period in range(1, len(words) // rounds + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(shortest, rounds * period):
                runs.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in runs.items())


@pytest.mark.parametrize("signs", ["a", "ab", "abc", "abcdefgh"])
def test_random_words_equal_brute_force(signs):
    pick = random.Random(signs)
    for _ in range(400):
        words = [pick.choice(signs) for _ in range(pick.randrange(60))]
        for _ in range(pick.randrange(3)):
            unit = [pick.choice(signs) for _ in range(pick.randrange(1, 9))]
            at = pick.randrange(len(words) + 1)
            words[at:at] = (unit * 9)[: pick.randrange(len(unit) * 9)]
        assert word_runs(words) == brute_force(words)


def test_long_text_with_one_long_period():
    unit = prose(30_000).split()
    assert word_runs(["x", *unit * 4, "y"]) == [(1, 120_000, 30_000)]
    assert word_runs((unit * 4)[:-1]) == []


def test_first_period_stays(spark):
    texts = ["so buy now buy now buy now buy now buy", "a a a a a a b", "a a a a a b", *ODD_TEXTS]
    rows = {r["doc_id"]: r for r in collapse_runs(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    assert rows[0]["collapsed"] == "so buy now" and [tuple(r) for r in rows[0]["runs"]] == [(1, 9, 2)]
    assert rows[1]["collapsed"] == "a b" and rows[2]["collapsed"] == texts[2] and rows[2]["runs"] == []
    assert (rows[3]["n_words"], rows[3]["collapsed"], rows[3]["runs"]) == (0, "", [])
    assert collapse_runs(documents(spark, texts).limit(0)).count() == 0
    with pytest.raises(ValueError):
        collapse_runs(documents(spark, texts), rounds=1)


def test_digests_name_the_longest_run(spark):
    texts = ["a a a a a a b c d c d c d c d e f f f f f f f f", "x", None]
    rows = {r["doc_id"]: r for r in run_digests(documents(spark, texts)).collect()}
    assert [rows[0][c] for c in ("n_runs", "start", "length", "period", "exponent_milli")] == [3, 7, 8, 2, 4000]
    assert [rows[2][c] for c in ("n_runs", "start", "length", "period", "exponent_milli")] == [0, None, None, None, None]
    empty = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    assert rows[1]["runs_sha256"] == rows[2]["runs_sha256"] == rows[2]["collapsed_sha256"] == empty
