"""Quality rules for documents, run as a cascade.

Counts that every document needs are taken first. The rules then form one chain
that stops at the first rejection; a sample decides their order, so that rules
that reject many documents for little work come first. All of it is built-in
column functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.llm.tables import behind_filters, read_table

LEAST_WORDS = 50
WINDOW = 3
SAMPLE_ROWS = 2000

_SPACE = " \t\n\x0b\f\r"
_GAP = "[ \\t-\\r]+"


@dataclass(frozen=True)
class Rule:
    """``rejects`` is true for a document to drop; ``cost`` is the number of
    characters or values it reads. Both are SQL over the measured columns."""

    name: str
    rejects: str
    cost: str


RULES = (
    Rule("symbols", "10 * n_symbols > n_words", "1"),
    Rule("repeated_lines", "n_dup_lines > 2 AND 10 * n_dup_lines > 3 * n_lines", "1"),
    Rule("word_length", "word_chars < 2 * n_words OR word_chars > 15 * n_words", "2"),
    Rule("capitals", "2 * length(regexp_replace(text, '[^\\\\p{Lu}]+', '')) > word_chars", "length(text)"),
    Rule("table_rows", "5 * (size(split(text, ' [|] ')) - 1) > n_words", "length(text)"),
)


def _repeated_words(words: Column, codes: Column) -> Column:
    """Places of windows whose hash and words equal those of a neighbour in
    the sorted ``codes``, structs ``hash, place``."""

    def same(code: Column, other: Column) -> Column:
        equal = code["hash"] == other["hash"]
        for i in range(WINDOW):
            equal &= F.get(words, code["place"] + i) == F.get(words, other["place"] + i)
        return F.coalesce(equal, F.lit(False))

    repeated = F.filter(codes, lambda c, k: same(c, F.get(codes, k - 1)) | same(c, F.get(codes, k + 1)))
    return F.transform(repeated, lambda c: c["place"])


def measured(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, text, n_words, word_chars, n_symbols, n_lines, n_dup_lines,
    n_repeat_words`` for every row of ``docs``.

    Words are runs of anything but spaces and tab to carriage return. Lines
    count if they have a word, and are repeated if an earlier line is equal.
    Repeated words lie in a three-word window that occurs at least twice. A null
    text is an empty one, and all its counts are 0. Other columns are ignored."""
    text, words, codes = F.col("text"), F.col("words"), F.col("codes")
    trimmed = F.btrim("text", F.lit(_SPACE))
    no_words = F.array().cast("array<string>")

    def code(place: Column) -> Column:
        hashed = F.xxhash64(*(F.get(words, place + i) for i in range(WINDOW)))
        return F.struct(hashed.alias("hash"), place.alias("place"))

    last_window = F.size("words") - WINDOW
    no_codes = F.array().cast("array<struct<hash: bigint, place: int>>")
    places = F.col("places")
    covered = F.transform(
        places, lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get(places, k + 1) - p, F.lit(WINDOW)))
    )
    counted = (
        docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
        .withColumn("words", F.when(trimmed == "", no_words).otherwise(F.split(trimmed, _GAP)))
        .withColumn("lines", F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(_SPACE)) != ""))
        .withColumn(
            "codes",
            F.sort_array(
                F.when(last_window < 0, no_codes).otherwise(F.transform(F.sequence(F.lit(0), last_window), code))
            ),
        )
        .withColumn("places", F.sort_array(_repeated_words(words, codes)))
        .select(
            "doc_id",
            text,
            F.size("words").cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace("text", "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            F.size("lines").cast("long").alias("n_lines"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            F.aggregate(covered, F.lit(0).cast("long"), lambda total, n: total + n).alias("n_repeat_words"),
        )
    )
    return behind_filters(counted)


def by_rejection_per_cost(sample: DataFrame, rules: tuple[Rule, ...] = RULES) -> list[Rule]:
    """The rules in the order that rejects most for the least work on ``sample``."""
    if not rules:
        return []
    rates = sample.agg(
        *(F.avg(F.expr(r.rejects).cast("int")).alias(f"rate_{i}") for i, r in enumerate(rules)),
        *(F.avg(F.expr(r.cost)).alias(f"cost_{i}") for i, r in enumerate(rules)),
    ).first()
    value = [(rates[f"rate_{i}"] or 0) / max(rates[f"cost_{i}"] or 1, 1e-9) for i in range(len(rules))]
    return [rules[i] for i in sorted(range(len(rules)), key=lambda i: -value[i])]


def apply_quality_rules(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    rules: tuple[Rule, ...] = RULES,
    least_words: int = LEAST_WORDS,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """The counts of ``measured`` with ``base_failed``, ``kept`` and
    ``rejected_by``, the first rule that rejects the document.

    ``base_failed``: fewer than ``least_words`` words, or more than half of them
    in repeated windows. Such documents are not kept and reach no rule. The
    sample (about ``sample_rows`` rows from all over ``docs``) only orders the rules;
    which documents are kept does not depend on it."""
    counted = measured(docs, id_col, text_col).withColumn(
        "base_failed", (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    )
    share = min(1.0, sample_rows / max(docs.count(), 1))
    sample = measured(docs.sample(share, seed=7), id_col, text_col)
    rejected_by = F.when(F.col("base_failed"), "base")
    for rule in by_rejection_per_cost(sample, rules):
        rejected_by = rejected_by.when(F.expr(rule.rejects), rule.name)
    return counted.withColumn("rejected_by", rejected_by).withColumn("kept", F.col("rejected_by").isNull())


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's counts and whether the quality rules keep it."""
    return apply_quality_rules(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rejected_by",
    )
