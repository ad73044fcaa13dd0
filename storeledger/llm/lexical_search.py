"""Ranked lexical search of a fixed set of queries over all documents.

Every term has an owner, by how rare it is. Bundles of queries pass from owner to
owner, the rarest terms first, and carry what their documents have scored so far;
each owner adds the contributions of its terms. Bundles meet the documents in
blocks of bounded size, so neither a common term nor a large corpus ends up in one
place. A document that can no longer reach the best of its block is let go on the
way. Scores are whole numbers and thus the same in any order of addition.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeledger.llm.tables import read_table, scratch_folder

BEST = 20
BLOCK_DOCUMENTS = 4096
BUNDLE_QUERIES = 256
# Owners by the least weight of their terms: terms in fewer than about 5 %, 22 %
# and any share of the documents.
OWNERS = (3000, 1500, 0)

# ASCII letters and digits and all other characters beyond ASCII, in UTF-8.
_TERM = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
# What a term adds per unit of its weight is below this.
_CEILING = 1_000_000

_COUNTS = "id long, length long, term string, times long"
_LISTS = ("terms", "weights", "asked", "docs", "scores")
_BUNDLES = "block int, bundle int, item_id long, " + ", ".join(f"{name} array<long>" for name in _LISTS)


def _term_counts(texts: DataFrame) -> DataFrame:
    """One row per text (``id, text``) and term, and one without a term per text;
    texts without terms have none."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
                rows, terms, times = [], [], []
                for row, text in enumerate(part.column(1).cast(pa.binary()).to_pylist()):
                    found = Counter(_TERM.findall((text or b"").lower()))
                    if found:
                        rows.append((row, sum(found.values()), len(found) + 1))
                        terms += [None, *found]
                        times += [0, *found.values()]
                row, length, size = np.array(rows, np.int64).reshape(-1, 3).T
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0).take(pa.array(np.repeat(row, size))),
                        pa.array(np.repeat(length, size)),
                        pa.array(terms, pa.binary()).cast(pa.string()),
                        pa.array(times, pa.int64()),
                    ],
                    ["id", "length", "term", "times"],
                )

    return texts.mapInArrow(counts, _COUNTS)


def _written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written and read back: computed once, and of a size that Spark knows
    when it chooses how to join."""
    path = scratch_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _owner(least: int, best: int) -> object:
    """A step that adds the contributions of the terms that weigh at least ``least``
    to the queries of a bundle, over one block of documents, and passes on the rest."""

    def add(bundle: pa.Table, postings: pa.Table) -> pa.Table:
        doc, term, part = (postings[c].to_numpy() for c in ("doc_id", "term", "part"))
        order = np.lexsort((-part, doc, term))
        doc, term, part = doc[order], term[order], part[order]
        # An id in several rows is one document, with the best count of each term.
        once = np.append(True, (doc[1:] != doc[:-1]) | (term[1:] != term[:-1]))[: len(doc)]
        doc, term, part = doc[once], term[once], part[once]
        queries = [{c: np.array(q[c], np.int64) for c in _LISTS} for q in bundle.select(_LISTS).to_pylist()]
        docs = np.unique(np.concatenate([doc, *(q["docs"] for q in queries)]))
        at = np.searchsorted(docs, doc)
        for q in queries:
            score = np.zeros(len(docs), np.int64)
            score[np.searchsorted(docs, q["docs"])] = q["scores"]
            value = q["weights"] * q["asked"]
            own = q["weights"] >= least
            starts, ends = (np.searchsorted(term, q["terms"][own], side) for side in ("left", "right"))
            for start, end, each in zip(starts, ends, value[own], strict=True):
                score[at[start:end]] += each * part[start:end]
            found = np.flatnonzero(score)
            if len(found) > best:
                to_come = int(value[~own].sum()) * _CEILING
                found = found[score[found] + to_come >= np.partition(score[found], -best)[-best]]
            if own.all():
                found = found[np.lexsort((docs[found], -score[found]))[:best]]
            q |= {c: q[c][~own] for c in ("terms", "weights", "asked")} | {"docs": docs[found], "scores": score[found]}
        lists = [pa.array([q[c] for q in queries], pa.list_(pa.int64())) for c in _LISTS]
        return pa.table([*bundle.select(["block", "bundle", "item_id"]).columns, *lists], bundle.column_names)

    return add


def _query_weights(asked: DataFrame, postings: DataFrame, n: int) -> DataFrame:
    """Each query's terms with their weight among ``n`` documents, and its bundle."""
    bundles = max(1, -(-asked.select("id").distinct().count() // BUNDLE_QUERIES))
    holders = postings.where("term > 0").groupBy("term").agg(F.count("*").alias("holders"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * n + 2) / (2 * F.col("holders") + 1)))
    bundle = F.pmod(F.xxhash64("id"), F.lit(bundles)).cast("int")
    return _written(
        asked.join(holders, "term").select("id", bundle.alias("bundle"), "term", "asked", weight.alias("weight")),
        "query-weights",
    )


def search(
    docs: DataFrame,
    queries: DataFrame,
    doc_id: str = "doc_id",
    query_id: str = "item_id",
    text_col: str = "text",
    best: int = BEST,
) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``best`` highest-scoring documents of
    each query, equal scores by ascending id; documents without any of its terms
    are no result.

    Terms are runs of ASCII letters, digits and characters beyond ASCII, in which
    only A to Z are lower-cased. A term weighs more the fewer documents hold it,
    and counts less with each repetition and in long documents. Repeated terms of
    a query count repeatedly. Null and empty texts and rows without an id take no
    part. Exact copies of a query count once; several texts under one query id are
    one query. Rows that repeat a document id are one result, but each counts in
    the statistics. Other columns are ignored."""
    texts, asked = (
        df.select(F.col(key).cast("long").alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL")
        for df, key in ((docs, doc_id), (queries, query_id))
    )
    named = _term_counts(asked.distinct()).where("term IS NOT NULL")
    named = _written(named.groupBy("id", "term").agg(F.sum("times").alias("asked")), "query-terms")
    numbers = _written(named.select("term").distinct().withColumn("number", F.monotonically_increasing_id() + 1), "terms")
    asked = named.join(numbers, "term").select("id", F.col("number").alias("term"), "asked")

    # Number 0, the row without a term, stands for the document itself.
    whole = docs.sparkSession.range(1).select(F.lit("").alias("term"), F.lit(0).cast("long").alias("number"))
    postings = _written(
        _term_counts(texts)
        .withColumn("term", F.coalesce("term", F.lit("")))
        .join(_written(numbers.union(whole), "terms"), "term")
        .select(F.col("id").alias("doc_id"), "length", F.col("number").alias("term"), "times"),
        "postings",
    )
    n, words = postings.where("term = 0").agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(1))).first()
    blocks = max(1, -(-n // BLOCK_DOCUMENTS))
    weights = _query_weights(asked, postings, n)

    block = F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int")
    parts = (
        postings.join(weights.select("bundle", "term", "weight").distinct(), "term")
        .withColumn("norm", F.expr(f"75 + (25 * length * {n}L) div {words}L"))
        .withColumn("part", F.expr("(1000000000 * times) div (1000 * times + 12 * norm)"))
        .select(block.alias("block"), F.col("bundle").alias("bundle"), "doc_id", "term", "part", "weight")
    )
    lists = weights.groupBy("bundle", "id").agg(F.collect_list(F.struct("term", "weight", "asked")).alias("terms"))
    none = F.array().cast("array<long>")
    state = lists.select(
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
        "bundle",
        F.col("id").alias("item_id"),
        F.col("terms.term").alias("terms"),
        F.col("terms.weight").alias("weights"),
        F.col("terms.asked").alias("asked"),
        none.alias("docs"),
        none.alias("scores"),
    )
    for least, above in zip(OWNERS, (None, *OWNERS), strict=False):
        own = parts.where(F.col("weight") >= least)
        own = (own if above is None else own.where(F.col("weight") < above)).drop("weight")
        state = (
            state.groupBy("block", "bundle")
            .cogroup(own.groupBy("block", "bundle"))
            .applyInArrow(_owner(least, best), _BUNDLES)
        )
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (
        state.select("item_id", F.explode(F.arrays_zip("docs", "scores")).alias("hit"))
        .select("item_id", F.col("hit.docs").alias("doc_id"), F.col("hit.scores").alias("score"))
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= best)
        .select("item_id", "rank", "doc_id", "score")
    )


def documents_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The documents closest in words to each benchmark item."""
    return search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
