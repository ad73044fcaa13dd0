"""Removal of passages that repeat across documents.

Two kinds of passages are looked for, both of whole lines. From every line on,
and up to every line, the shortest run that reaches a number of words is one, so
a longer repeat is covered from end to end whatever stands around it. Shorter
repeats are found by content-defined chunks: a document is cut where a hash of
the last lines says so, mostly alike wherever the same lines stand. Of each
passage that occurs more than once in the corpus, compared byte by byte, the first
occurrence stays. All of it is built-in column functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.llm.tables import behind_filters, read_table

# One place in so many is a candidate for a cut; of candidates in a row the first counts.
CUT_EVERY = 2
HASHED_LINES = 2
PASSAGE_WORDS = 50

_WORD = "[^ \\t-\\r]+"


def _once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _span(start: Column, count: Column) -> Column:
    return F.struct(start.cast("int").alias("start"), count.cast("int").alias("count"))


def _runs(least_words: int) -> Column:
    """Spans of the shortest runs of lines, from each line with words on and up
    to each, that have ``least_words`` words; null where the text is too short."""
    solid, words = F.col("solid_lines"), F.col("solid_words")

    def reached(following: Column) -> Column:
        none = F.struct(F.lit(0).alias("words"), F.lit(0).alias("lines"))
        return F.aggregate(
            following,
            none,
            lambda run, n: F.when(run["words"] >= least_words, run).otherwise(
                F.struct((run["words"] + n).alias("words"), (run["lines"] + 1).alias("lines"))
            ),
        )

    def onward(first: Column, k: Column) -> Column:
        run = reached(F.slice(words, k + 1, F.lit(least_words)))
        return _once(
            run, lambda r: F.when(r["words"] >= least_words, _span(first, F.get(solid, k + r["lines"] - 1) - first + 1))
        )

    def up_to(last: Column, k: Column) -> Column:
        # If the run has enough words without its last line, it is not the shortest
        # from its first line on; all others are found from there.
        before = F.least(k + 1, F.lit(least_words))
        run = reached(F.reverse(F.slice(words, k + 2 - before, before)))
        first = _once(run, lambda r: F.when(r["words"] - F.get(words, k) >= least_words, F.get(solid, k - r["lines"] + 1)))
        return _once(first, lambda i: F.when(i.isNotNull(), _span(i, last - i + 1)))

    return F.concat(F.transform(solid, onward), F.transform(solid, up_to))


def _with_passages(docs: DataFrame, cut_every: int, least_words: int) -> DataFrame:
    """``doc_id, passages``: the spans of lines of each ``text`` that are removed
    if they repeat, as structs ``start, count, hash``; null for a null text."""
    hashes, words, starts = F.col("line_hashes"), F.col("line_words"), F.col("chunk_starts")

    def long(i: Column) -> Column:
        return F.coalesce(F.get(words, i) >= least_words, F.lit(False))

    def candidate(i: Column) -> Column:
        before = F.xxhash64(*(F.get(hashes, i - k) for k in range(HASHED_LINES, 0, -1)))
        return F.pmod(before, F.lit(cut_every)) == 0

    def begins(i: Column) -> Column:
        # No cut leaves a single short line, if its neighbours are short too.
        at_edge = (i == 1) | (i == F.size(hashes) - 1)
        cut = ~at_edge & ~long(i - 2) & ~long(i + 1) & candidate(i) & ~candidate(i - 1)
        return (i == 0) | long(i) | long(i - 1) | cut

    def chunk(start: Column, k: Column) -> Column:
        """Chunks with more words consist of runs."""
        count = F.coalesce(F.get(starts, k + 1), F.size(hashes)) - start
        n_words = F.aggregate(F.slice(words, start + 1, count), F.lit(0), lambda total, n: total + n)
        return F.when((count > 1) & n_words.between(1, least_words - 1), _span(start, count))

    def hashed(all_hashes: Column) -> Column:
        return F.transform(
            F.filter("spans", lambda span: span.isNotNull()),
            lambda span: F.struct(
                span["start"].alias("start"),
                span["count"].alias("count"),
                F.xxhash64(F.slice(all_hashes, span["start"] + 1, span["count"])).alias("hash"),
            ),
        )

    lines = F.col("line_texts")
    return (
        docs.withColumn("line_texts", F.split("text", "\n"))
        .withColumns(
            {
                "line_hashes": F.transform(lines, lambda line: F.xxhash64(line)),
                "line_words": F.transform(lines, lambda line: F.regexp_count(line, F.lit(_WORD))),
            }
        )
        .withColumns(
            {
                "chunk_starts": F.filter(F.sequence(F.lit(0), F.size(hashes) - 1), begins),
                "solid_lines": F.filter(F.transform(words, lambda n, i: F.when(n > 0, i)), lambda i: i.isNotNull()),
                "solid_words": F.filter(words, lambda n: n > 0),
            }
        )
        .withColumn("spans", F.concat(_runs(least_words), F.transform(starts, chunk)))
        .select("doc_id", _once(hashes, hashed).alias("passages"))
    )


def remove_repeated_passages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    cut_every: int = CUT_EVERY,
    long_line_words: int = PASSAGE_WORDS,
) -> DataFrame:
    """``doc_id, text, removed_chunks, removed_lines`` for every row of ``docs``.

    Whole lines that together have at least ``long_line_words`` words, one line or
    many, are removed if the same bytes occur in an earlier place (by document id,
    then position), and so are shorter chunks of several lines. What stays keeps
    its order and line breaks; where a passage overlaps its own first occurrence,
    that one stays. ``removed_chunks`` counts the gaps this leaves. Blank passages
    always stay. A null text stays null. Other columns of ``docs`` are ignored;
    ids must be unique."""
    plain = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    # Places of passages whose hash repeats; no text is moved to find them. The
    # outer form has no filter on the size of ``passages``, which Spark would move
    # below the columns that it is made of and compute anew.
    places = (
        _with_passages(plain, cut_every, long_line_words)
        .select("doc_id", F.explode_outer("passages").alias("passage"))
        .select("doc_id", "passage.*")
        .where("count > 0")
    )
    repeated = places.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash")
    suspects = (
        places.join(repeated, "hash", "left_semi")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "count")).alias("suspects"))
    )
    # Texts meet the places by document, here and at the end, so they are moved
    # once; only lines of suspected passages are moved again, to be compared.
    suspected = plain.join(suspects, "doc_id", "left").select(
        "doc_id", "suspects", F.when(F.col("suspects").isNotNull(), F.split("text", "\n")).alias("lines")
    )

    def lines_of(spans: Column) -> Column:
        """The places of all lines in ``spans``, each once."""
        return F.array_distinct(
            F.flatten(F.transform(spans, lambda s: F.sequence(s["start"], s["start"] + s["count"] - 1)))
        )

    compared = _once(F.col("lines"), lambda texts: F.transform(lines_of(F.col("suspects")), lambda i: F.get(texts, i)))
    clashes = (
        suspected.select(F.explode_outer(compared).alias("line"))
        .groupBy(F.xxhash64("line").alias("hash"), "line")
        .agg(F.lit(1).alias("one"))
        .groupBy("hash")
        .agg(F.count("*").alias("n"))
        .where("n > 1")
        .agg(F.collect_list("hash").alias("clashes"))
    )

    # Passages are equal if the hashes of their lines are, and the lines too where
    # different ones share a hash.
    def content(texts: Column) -> Column:
        def passage(hashes: Column) -> Column:
            return F.transform(
                "suspects",
                lambda s: _once(
                    F.slice(hashes, s["start"] + 1, s["count"]),
                    lambda own: F.struct(
                        s["start"].alias("start"),
                        s["count"].alias("count"),
                        own.alias("hashes"),
                        F.when(
                            F.arrays_overlap(own, "clashes"),
                            F.array_join(F.slice(texts, s["start"] + 1, s["count"]), "\n"),
                        )
                        .otherwise("")
                        .alias("unsure"),
                    ),
                ),
            )

        return _once(F.transform(texts, lambda line: F.xxhash64(line)), passage)

    candidates = (
        suspected.crossJoin(F.broadcast(clashes))
        .select("doc_id", F.explode_outer(_once(F.col("lines"), content)).alias("passage"))
        .select("doc_id", "passage.*")
        .where("count > 0")
    )
    same = ["hashes", "unsure"]
    firsts = candidates.groupBy(*same).agg(F.min(F.struct("doc_id", "start")).alias("first"))
    past_first = F.when(F.col("doc_id") == F.col("first.doc_id"), F.col("first.start") + F.col("count"))
    later = (
        candidates.join(firsts, same)
        .where(F.struct("doc_id", "start") != F.col("first"))
        .select("doc_id", F.greatest("start", past_first).alias("from"), (F.col("start") + F.col("count")).alias("to"))
        .where("from < to")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct(F.col("from").alias("start"), (F.col("to") - F.col("from")).alias("count"))).alias("later"))
        .select("doc_id", F.sort_array(lines_of(F.col("later"))).alias("removed"))
    )

    def without_removed(texts: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(texts) - 1), "removed")
        return F.array_join(F.transform(kept, lambda i: F.get(texts, i)), "\n")

    removed = F.coalesce("removed", F.array().cast("array<int>"))
    gaps = _once(removed, lambda all_: F.filter(all_, lambda i, k: F.coalesce(F.get(all_, k - 1) + 1 != i, F.lit(True))))
    cleaned = plain.join(later, "doc_id", "left").select(
        "doc_id",
        F.when(F.col("removed").isNull(), F.col("text"))
        .otherwise(_once(F.split("text", "\n"), without_removed))
        .alias("text"),
        F.size(gaps).cast("long").alias("removed_chunks"),
        F.size(removed).cast("long").alias("removed_lines"),
    )
    return behind_filters(cleaned)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages that an earlier one already has."""
    return remove_repeated_passages(read_table(spark, folder, "documents"))
