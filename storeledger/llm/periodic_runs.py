"""Runs of repeated words: phrases said over and over, such as "buy now buy now
buy now buy now".

A word that occurs too rarely to stand in every round of a run cannot be part of
one, so it splits its text. The pieces are counted anew and split again until
nothing changes; in ordinary prose next to nothing is left. The pieces that are
left are scanned for words that recur at one lag.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A run holds its period at least so often and has at least so many words.
ROUNDS = 4
RUN_WORDS = 6

WORD = re.compile("[^ \t-\r]+")


def frequent_segments(codes: np.ndarray, rounds: int, shortest: int) -> list[tuple[int, int]]:
    """The stretches of ``codes``, at least ``shortest`` long, in which every
    value occurs ``rounds`` times or more within the stretch itself."""
    stable, open_ = [], [(0, len(codes))]
    while open_:
        start, end = open_.pop()
        if end - start < shortest:
            continue
        _, value, counts = np.unique(codes[start:end], return_inverse=True, return_counts=True)
        rare = np.flatnonzero(counts[value] < rounds)
        if len(rare):
            cuts = np.concatenate([[start - 1], rare + start, [end]])
            wide = np.flatnonzero(np.diff(cuts) > shortest)
            open_ += zip((cuts[wide] + 1).tolist(), cuts[wide + 1].tolist(), strict=True)
        else:
            stable.append((start, end))
    return sorted(stable)


def lag_scan(codes: np.ndarray, rounds: int, shortest: int) -> list[tuple[int, int, int]]:
    """``start, length, period`` of every run in one segment.

    Lags are scanned an octave at a time. Inside a run, a window at least as long
    as the period recurs first after exactly one period; so a stretch of places
    whose next equal window is ``lag`` away is a run with this smallest period."""
    runs, size, width = [], len(codes), 1
    _, window = np.unique(codes, return_inverse=True)
    while max(shortest, rounds * (width // 2 + 1)) <= size:
        order = np.argsort(window, kind="stable")
        again = window[order[1:]] == window[order[:-1]]
        lag = np.zeros(len(window) + 2, np.int64)
        lag[order[:-1][again] + 1] = np.diff(order)[again]
        lag[(lag > width) | (2 * lag <= width)] = 0
        for start, end in pairwise(np.flatnonzero(np.diff(lag)).tolist()):
            period = int(lag[start + 1])
            length = end - start - 1 + period + width
            if period and length >= max(shortest, rounds * period):
                runs.append((start, length, period))
        if 2 * width > size:
            break
        _, window = np.unique(window[:-width] * size + window[width:], return_inverse=True)
        width *= 2
    return runs


def word_runs(words: list[str], rounds: int = ROUNDS, shortest: int = RUN_WORDS) -> list[tuple[int, int, int]]:
    """``start, length, period`` of every run in ``words``, by start and period."""
    if len(words) < shortest:
        return []
    number = dict(zip(dict.fromkeys(words), count()))
    codes = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    return sorted(
        (start + at, length, period)
        for start, end in frequent_segments(codes, rounds, shortest)
        for at, length, period in lag_scan(codes[start:end], rounds, shortest)
    )


def collapse_runs(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    rounds: int = ROUNDS,
    shortest: int = RUN_WORDS,
) -> DataFrame:
    """``doc_id, n_words, runs, collapsed`` for every row of ``docs``.

    A run is a stretch of at least ``shortest`` words that holds its smallest
    period at least ``rounds`` (two or more) times and that no neighbouring word
    goes on with; ``runs`` lists ``start, length, period`` in words. ``collapsed``
    has each run's first period only, words joined by one space. Null, empty and
    blank texts have no words and no runs. Repeated rows are treated one by one;
    other columns are ignored."""
    if rounds < 2:
        raise ValueError("a run repeats its period at least twice")

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, texts, sizes = [], [], []
            for text in batch.column(1).to_pylist():
                words = WORD.findall(text or "")
                runs = word_runs(words, rounds, shortest)
                sizes.append(len(words))
                found.append(runs)
                if runs:
                    depth = np.zeros(len(words) + 1, np.int64)
                    for start, length, period in runs:
                        depth[start + period] += 1
                        depth[start + length] -= 1
                    words = [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]
                texts.append(" ".join(words))
            run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(found, pa.list_(run)), pa.array(texts, pa.string())],
                ["doc_id", "n_words", "runs", "collapsed"],
            )

    plain = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return plain.mapInArrow(
        collapse,
        "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string",
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document its number of runs, the longest one (of equal ones the first,
    then that of the smallest period) and digests of all runs and of the text
    without them."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return (
        collapse_runs(docs)
        .withColumn("longest", longest)
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            (-F.col("longest.col2")).alias("start"),
            F.col("longest.length").alias("length"),
            (-F.col("longest.col3")).alias("period"),
            F.expr("1000 * longest.length div -longest.col3").alias("exponent_milli"),
            F.sha2(listed, 256).alias("runs_sha256"),
            F.sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )
