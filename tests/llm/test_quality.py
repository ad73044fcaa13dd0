"""Quality rules and the quality classifier."""

import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from storeledger.llm.quality_model import fit, fit_quality_model, held_out, quality_scores, score_documents
from storeledger.llm.quality_rules import RULES, apply_quality_rules, by_rejection_per_cost, measured, rule_verdicts
from tests.llm.odd import ODD_TEXTS, documents, prose

WORD = re.compile("[^\x20\x09-\x0d]+")


def counts(text):
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def check_counts(frame, texts):
    for row in frame.collect():
        got = tuple(row[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"))
        assert got == counts(texts[row["doc_id"]] or ""), texts[row["doc_id"]]


def test_counts_equal_brute_force(spark, sf001):
    random = np.random.default_rng(5)
    texts = [*ODD_TEXTS, "\x0b a\x0cb\r\nc d\x85e", "a b c a b c a b", "x\nx\n\nx \nx", "#*$ %&| <>"]
    texts += ["".join(random.choice(list("ab \n#"), 60)) for _ in range(200)]
    check_counts(measured(documents(spark, texts)), texts)
    whole = dict(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect())
    verdicts = rule_verdicts(spark, sf001)
    check_counts(verdicts, whole)
    assert verdicts.count() == len(whole)


def test_a_window_with_a_similar_hash_hides_no_repeat(spark):
    # The hashes of the two windows agree in their first 38 bits.
    one, other = "w145405 b c", "w521885 b c"
    texts = [f"{one} x {other} y {one}", f"{other} x {one} y {other}"]
    check_counts(measured(documents(spark, texts)), texts)


def test_rules_keep_prose_and_reject_junk(spark):
    texts = [prose(200), prose(200).upper(), " ".join(f"{w}***" for w in prose(100).split()), "the same " * 100, prose(49),
             "\n".join(["menu item"] * 5 + [prose(80)]), None]
    rows = {r["doc_id"]: r for r in apply_quality_rules(documents(spark, texts)).collect()}
    assert [rows[i]["kept"] for i in range(7)] == [True, False, False, False, False, False, False]
    assert [rows[i]["rejected_by"] for i in range(7)] == [None, "capitals", "symbols", "base", "base", "repeated_lines", "base"]
    assert apply_quality_rules(documents(spark, texts).limit(0)).count() == 0


def test_order_of_rules_does_not_change_verdicts(spark):
    texts = [prose(100, i * 100).upper() if i % 3 else prose(100, i * 100) + " #" * (i * 5) for i in range(12)]
    docs = documents(spark, texts)
    kept = {r["doc_id"]: r["kept"] for r in apply_quality_rules(docs).collect()}
    assert kept == {r["doc_id"]: r["kept"] for r in apply_quality_rules(docs, rules=RULES[::-1]).collect()}
    assert {r["doc_id"] for r in apply_quality_rules(docs, rules=()).where("kept").collect()} == set(range(12))
    first = by_rejection_per_cost(measured(documents(spark, [prose(60) + " #" * 50] * 3)))[0]
    assert first.name == "symbols"


def test_classifier_on_held_out_documents(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    scores = quality_scores(spark, sf001)
    assert scores.count() == spark.read.parquet(f"{sf001}/documents.parquet").count()
    rows = scores.where("held_out").join(labels, "doc_id").collect()
    assert sum(r["predicted"] == r["quality"] for r in rows) >= 0.95 * len(rows)
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) for r in rows)


def test_labels_of_held_out_documents_do_not_matter(spark):
    docs = documents(spark, [prose(80, i * 80) + (" ###" * 30 if i % 2 else "") for i in range(40)])
    labels = docs.select("doc_id", F.pmod(F.col("doc_id") + 1, F.lit(2)).alias("quality"))
    flipped = labels.withColumn("quality", F.when(held_out(), 1 - F.col("quality")).otherwise(F.col("quality")))
    one, two = (fit_quality_model(docs, x.where(~held_out())) for x in (labels, flipped))
    assert np.array_equal(one.weights, two.weights) and one.bias == two.bias
    scored = {r["doc_id"]: r["predicted"] for r in score_documents(docs, one).collect()}
    assert all(scored[i] == 1 - i % 2 for i in range(40))


def test_classifier_without_labels_or_texts(spark):
    docs = documents(spark, ODD_TEXTS)
    none = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, quality int")
    rows = score_documents(docs, fit_quality_model(docs, none)).collect()
    assert len(rows) == len(ODD_TEXTS) and {r["score"] for r in rows} == {0.5}
    assert fit(["a"], [1]).score("") > 0.5
