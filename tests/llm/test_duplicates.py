"""Removal of repeated passages and near-duplicate classes."""

from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from storeledger.llm.line_dedup import remove_repeated_passages
from storeledger.llm.near_duplicates import near_duplicate_classes, prefix_length, weakest_link
from storeledger.operators.components import connected_components
from tests.llm.odd import ODD_TEXTS, documents, prose


def test_long_passage_stays_once(spark):
    passage = " ".join(prose(60, 5000).split())
    texts = [prose(60), f"{prose(36, 100)}\n{passage}\n{prose(36, 200)}", f"{passage}\n{prose(30, 300)}", passage, None, ""]
    rows = {r["doc_id"]: r for r in remove_repeated_passages(documents(spark, texts)).collect()}
    assert [rows[i]["removed_lines"] for i in range(6)] == [0, 0, 1, 1, 0, 0]
    assert rows[1]["text"] == texts[1] and rows[2]["text"] == prose(30, 300) and rows[3]["text"] == ""
    assert rows[4]["text"] is None and rows[5]["text"] == ""


def test_copies_are_emptied_and_other_lines_kept(spark):
    long, other = prose(600), prose(600, 9000)
    texts = [long, other, long, f"{other.splitlines()[0]} changed\n" + "\n".join(other.splitlines()[1:]), *ODD_TEXTS, "\n\n\n", " \t\n "]
    rows = {r["doc_id"]: r["text"] for r in remove_repeated_passages(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    assert rows[0] == long and rows[1] == other and not rows[2].strip()
    assert "changed" in rows[3] and len(rows[3]) < len(other) / 2
    assert [rows[i] for i in range(4, len(texts))] == texts[4:]
    assert remove_repeated_passages(documents(spark, texts).limit(0)).count() == 0


def test_a_passage_repeated_within_a_document(spark):
    passage = " ".join(prose(60).split())
    row = remove_repeated_passages(documents(spark, [f"{passage}\nmid\n{passage}"])).first()
    assert row["text"] == f"{passage}\nmid" and row["removed_chunks"] == 1


@pytest.mark.parametrize(("lines", "words"), [(2, 30), (3, 20), (5, 12), (6, 10), (16, 12)])
def test_short_lines_between_different_neighbours(spark, lines, words):
    def short(n, start):
        found = prose(n * words, start).split()
        return [" ".join(found[i * words : (i + 1) * words]) for i in range(n)]

    passage = short(lines, 20_000)
    around = [(short(3, 1000 * i), short(3, 1000 * i + 500)) for i in range(1, 9)]
    texts = ["\n".join([*before, *passage, *after]) for before, after in around]
    rows = {r["doc_id"]: r for r in remove_repeated_passages(documents(spark, texts)).collect()}
    assert rows[0]["text"] == texts[0] and rows[0]["removed_lines"] == 0
    for i, (before, after) in enumerate(around[1:], 1):
        assert rows[i]["text"] == "\n".join(before + after)
        assert (rows[i]["removed_chunks"], rows[i]["removed_lines"]) == (1, lines)


def test_short_ends_of_a_passage_go_with_it(spark):
    words = prose(120, 20_000).split()
    passage = [" ".join(words[:5]), " ".join(words[5:75]), "", " ".join(words[75:80])]
    texts = ["\n".join([f"before {i}", *passage, f"after {i}"]) for i in range(3)]
    rows = {r["doc_id"]: r["text"] for r in remove_repeated_passages(documents(spark, texts)).collect()}
    assert rows == {0: texts[0], 1: "before 1\nafter 1", 2: "before 2\nafter 2"}


def test_overlapping_repeats_keep_the_first(spark):
    line = " ".join(prose(20).split())
    row = remove_repeated_passages(documents(spark, ["\n".join([line] * 9)])).first()
    assert row["text"] == "\n".join([line] * 3) and row["removed_lines"] == 6


def brute_force(texts, least=0.8):
    sets = []
    for text in texts:
        words = (text or "").split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    links, root = Counter(), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and len(sets[a] & sets[b]) >= least * len(sets[a] | sets[b]):
            links[a] += 1
            links[b] += 1
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    return [(i, root[i], links[i]) for i in range(len(texts))]


def changed(text, *places):
    words = text.split()
    for p in places:
        words[p] = f"new{p}"
    return " ".join(words)


def test_classes_equal_brute_force(spark):
    base = prose(300)
    chain = [" ".join(prose(330).split()[i * 25 : i * 25 + 230]) for i in range(5)]
    texts = [prose(300, 4000), base, base, changed(base, 10), changed(base, 10, 150), changed(base, *range(0, 300, 9)),
             *chain, "a b", "a b", "a  b", "a c", None, "", " ", *ODD_TEXTS[3:], base.replace("\n", "  ")]
    found = near_duplicate_classes(documents(spark, texts))
    assert sorted(map(tuple, found.collect())) == brute_force(texts)
    assert near_duplicate_classes(documents(spark, texts).limit(0)).count() == 0


def test_large_group_is_compared_in_parts(spark, monkeypatch):
    from storeledger.llm import near_duplicates

    monkeypatch.setattr(near_duplicates, "_PART_NODES", 8)
    base = prose(200)
    texts = [changed(base, i) for i in range(60)] + [base] * 40
    found = near_duplicate_classes(documents(spark, texts))
    assert sorted(map(tuple, found.collect())) == brute_force(texts)


def test_prefix_is_shortened_until_recall_is_reached():
    assert prefix_length(0.99, 20, 8, 0.999) == 8
    assert prefix_length(0.8, 20, 8, 0.999) == 5
    assert prefix_length(0.1, 20, 8, 0.999) == 1


def test_prefixes_stay_long_only_where_many_links_are_strong():
    assert weakest_link(0, None, 0.8) == 0.8
    assert weakest_link(20, 0.99, 0.8) == 0.8
    assert weakest_link(5000, 0.7, 0.8) == 0.8
    assert weakest_link(5000, 0.99, 0.8) == pytest.approx(0.89)


def test_pairs_just_above_the_threshold_are_found(spark):
    texts = []
    for pair in range(500):
        words = [f"w{pair}x{i}" for i in range(200)]
        # Four changed words replace 20 of 196 shingles: a similarity of 176 / 216.
        texts += [" ".join(words), changed(" ".join(words), 30, 70, 110, 150)]
    rows = near_duplicate_classes(documents(spark, texts)).collect()
    linked = sum(r["n_links"] == 1 and r["class_id"] == r["doc_id"] - r["doc_id"] % 2 for r in rows)
    assert linked >= 0.998 * len(texts)


def test_links_beside_many_strong_ones(spark, monkeypatch):
    from storeledger.llm import near_duplicates

    lengths = []
    step = near_duplicates._new_matches
    monkeypatch.setattr(near_duplicates, "_new_matches", lambda *a: lengths.append(a[1]) or step(*a))
    strong = [changed(prose(400), i) for i in range(60)]
    weak = [prose(200, 9000), changed(prose(200, 9000), 30, 70, 110, 150)]
    found = near_duplicate_classes(documents(spark, strong), recall=0.9)
    assert sorted(map(tuple, found.collect())) == brute_force(strong)
    assert lengths == [8]
    found = near_duplicate_classes(documents(spark, strong + weak))
    assert sorted(map(tuple, found.collect())) == brute_force(strong + weak)
    assert lengths == [8, 8, 5]


@pytest.mark.parametrize("n", [1, 2, 37])
def test_components_of_paths_and_stars(spark, n):
    path = [(i, i + 1) for i in range(0, n)]
    star = [(1000 + n, 1000 + i) for i in range(n)]
    edges = spark.createDataFrame([*path, *star, *path, (5000, 5000)], "node long, root long").orderBy(F.rand(3))
    roots = dict(map(tuple, connected_components(edges).collect()))
    assert roots == {i: 0 for i in range(1, n + 1)} | {1000 + i: 1000 for i in range(1, n + 1)}
