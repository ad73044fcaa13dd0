"""Removal of word passages that an earlier document has, found by seed and extend.

The seed of every window of words is its short run of words with the lowest hash,
so equal windows have equal seeds, and neighbouring windows mostly share one.
Documents meet on their seeds; from each shared seed the match is extended to both
sides, window by window, as far as an earlier document has the same words. Matches
that touch are merged into the longest repeats.

A passage may stand in a great many documents. Windows that repeat within one
batch of documents are settled there and don't move. Seeds that still are frequent
in a batch, with ever new words around them, are dealt out window by window.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.llm.groups import whole_groups
from storeledger.llm.hashing import mixed, word_hashes
from storeledger.llm.periodic_runs import WORD
from storeledger.llm.tables import read_table, scratch_folder
from storeledger.session import frozen

WINDOW = 13
SEED_WORDS = 5
# Seeds that more rows of one batch than this share are dealt out by their windows.
_CROWD = 64
# About so many windows are sorted at a time.
_SORTED = 500_000
# Windows are compared by their seed (64 bits) and these bytes of their own hash.
_PRINT_BYTES = 5
# Documents with repeats are marked in so many bits, 8 MB in all.
_MARKS = 1 << 26

_SEEDS = "key long, doc_id long, start int, prints binary, seed long, words int"
_SETTLED = "doc_id long, start int, words int, seed long, print long"


def _runs(hashes: np.ndarray, words: int) -> np.ndarray:
    """One hash per run of ``words`` words."""
    found = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for i in range(words):
        found = found * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + len(found)]
    return mixed(found)


def window_seeds(hashes: np.ndarray, window: int, seed_words: int) -> np.ndarray:
    """For each window of ``window`` words the place of its seed: the run of
    ``seed_words`` words with the lowest hash, of equal ones the first."""
    seeds = _runs(hashes, seed_words)
    size = max(0, len(hashes) - window + 1)
    lowest, at = seeds[:size].copy(), np.arange(size)
    for i in range(1, window - seed_words + 1):
        other = seeds[i : i + size]
        lower = other < lowest
        lowest[lower] = other[lower]
        at[lower] = np.flatnonzero(lower) + i
    return at


class Windows(NamedTuple):
    """Windows of words: seed, own hash, document and place."""

    seed: np.ndarray
    print: np.ndarray
    doc: np.ndarray
    start: np.ndarray


def repeated(windows: Windows) -> np.ndarray:
    """Whether a smaller document among them has the same window.

    Equal windows have equal seeds, so the windows are compared in parts by their
    seed: what sorting takes beside the windows themselves stays small."""
    found = np.zeros(len(windows.seed), bool)
    parts = len(found) // _SORTED + 1
    part = (windows.seed.view(np.uint64) % np.uint64(parts)).astype(np.uint16) if parts > 1 else np.zeros(len(found), np.uint16)
    for i in range(parts):
        chosen = np.flatnonzero(part == i)
        found[chosen] = _repeated(Windows(*(c[chosen] for c in windows)))
    return found


def _repeated(windows: Windows) -> np.ndarray:
    order = np.lexsort((windows.print, windows.seed))
    seed, print_ = windows.seed[order], windows.print[order]
    starts = np.flatnonzero(np.append(True, (seed[1:] != seed[:-1]) | (print_[1:] != print_[:-1])))
    if not len(order):
        return np.zeros(0, bool)
    doc = windows.doc[order]
    first = np.repeat(np.minimum.reduceat(doc, starts), np.diff(np.append(starts, len(doc))))
    found = np.empty(len(doc), bool)
    found[order] = doc > first
    return found


def _spans(doc: np.ndarray, start: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbouring windows, in order, as document, start and number of words."""
    new = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + 1))[: len(doc)])
    return doc[new], start[new], np.diff(np.append(new, len(doc))) + window - 1


def _binary(parts: np.ndarray, starts: np.ndarray) -> pa.Array:
    """The rows of ``parts`` (bytes) joined from each of ``starts`` to the next."""
    offsets = np.append(starts, len(parts)).astype(np.int32) * parts.shape[1]
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(parts.tobytes())])


def _batch(schema: str, rows: int, **columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    """``columns`` in the order and types of ``schema``; the others are null."""
    types = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    fields = [field.split() for field in schema.split(", ")]
    arrays = [
        (c if isinstance(c := columns[name], pa.Array) else pa.array(c).cast(types[kind]))
        if name in columns
        else pa.nulls(rows, types[kind])
        for name, kind in fields
    ]
    return pa.RecordBatch.from_arrays(arrays, [name for name, _ in fields])


def _seed_rows(window: int, seed_words: int) -> object:
    """A task that reads texts and gives one row per seed and document, with the
    hashes of the windows around it; and the repeats within the batch."""

    def read(ids: pa.Array, texts: pa.Array) -> Windows:
        seeds, prints, docs = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)], []
        for doc, text in zip(ids.to_pylist(), texts, strict=True):
            hashes = word_hashes(text.as_py() or "")
            if doc is not None and len(hashes) >= window:
                seeds.append(_runs(hashes, seed_words)[window_seeds(hashes, window, seed_words)])
                prints.append(_runs(hashes, window))
                docs.append(doc)
        sizes = np.array([len(s) for s in seeds[1:]], np.int64)
        # One column after the other, so that only one is held twice.
        seed = np.concatenate(seeds)
        seeds.clear()
        print_ = np.concatenate(prints)
        prints.clear()
        start = np.arange(len(seed)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return Windows(seed, print_, np.repeat(np.array(docs, np.int64), sizes), start)

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            windows = read(*batch.columns)
            known = repeated(windows)
            doc, start, words = _spans(windows.doc[known], windows.start[known], window)
            yield _batch(_SEEDS, len(doc), key=mixed(doc.astype(np.uint64)).view(np.int64), doc_id=doc, start=start, words=words)

            columns = list(windows)
            del windows
            seed, prints, doc, start = (columns.pop(0)[~known] for _ in range(4))
            new = np.append(True, (seed[1:] != seed[:-1]) | (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + 1))
            new = np.flatnonzero(new[: len(seed)])
            rows = _binary(prints.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_PRINT_BYTES], new)
            seed, doc, start = seed[new], doc[new], start[new]
            values, at, counts = np.unique(seed, return_inverse=True, return_counts=True)
            crowded = counts > _CROWD
            # A row without a document tells the seed's own group that it is crowded.
            yield _batch(_SEEDS, crowded.sum(), key=values[crowded].view(np.int64))
            for many in (False, True):
                chosen = np.flatnonzero(crowded[at] == many)
                key = mixed(seed[chosen] ^ doc[chosen].astype(np.uint64)) if many else seed[chosen]
                more = {"seed": seed[chosen].view(np.int64)} if many else {}
                yield _batch(
                    _SEEDS, len(chosen), key=key.view(np.int64), doc_id=doc[chosen], start=start[chosen],
                    prints=rows.take(pa.array(chosen)), **more,
                )

    return seeds


def _settle(window: int) -> object:
    """A task that compares the windows around each seed, given rows sorted by key.
    Those of crowded seeds are passed on one by one."""

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([held, table]) if held is not None else table
            key = table.column("key").to_numpy()
            last = int(np.searchsorted(key, key[-1]))
            yield table.slice(0, last)
            held = table.slice(last)
        if held is not None:
            yield held

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole(batches):
            done = table.filter(pc.is_valid(table["words"])).combine_chunks()
            yield _batch(_SETTLED, len(done), **{c: done[c].to_numpy() for c in ("doc_id", "start", "words")})

            crowded = table["key"].filter(pc.is_null(table["doc_id"])).to_numpy()
            rows = table.filter(pc.is_valid(table["prints"]))
            key, alone = rows["key"].to_numpy(), rows["seed"].is_null().to_numpy()
            passed = ~alone | np.isin(key, crowded)
            neighbours = np.append(False, key[1:] == key[:-1])[: len(key)]
            chosen = np.flatnonzero(passed | neighbours | np.append(neighbours[1:], False)[: len(key)])
            rows, passed = rows.take(pa.array(chosen)), passed[chosen]
            seed = pc.coalesce(rows["seed"], rows["key"]).to_numpy()
            prints = rows["prints"].to_pylist()
            sizes = np.array([len(p) // _PRINT_BYTES for p in prints], np.int64)
            at = np.repeat(np.arange(len(sizes)), sizes)
            wide = np.zeros((len(at), 8), np.uint8)
            wide[:, :_PRINT_BYTES] = np.frombuffer(b"".join(prints), np.uint8).reshape(-1, _PRINT_BYTES)
            place = np.arange(len(at)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            windows = Windows(
                seed[at], wide.view("<i8")[:, 0], rows["doc_id"].to_numpy()[at], rows["start"].to_numpy()[at] + place
            )
            on = passed[at]
            seed, print_, doc, start = (c[on] for c in windows)
            yield _batch(_SETTLED, len(doc), doc_id=doc, start=start, seed=seed, print=print_)
            windows = Windows(*(c[~on] for c in windows))
            known = repeated(windows)
            doc, start, words = _spans(windows.doc[known], windows.start[known], window)
            yield _batch(_SETTLED, len(doc), doc_id=doc, start=start, words=words)

    return settle


def _longest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Overlapping and touching spans of a document merged; one row each."""
    for rows in whole_groups(batches, ["doc_id"]):
        start, end = rows["start"], np.maximum.accumulate(rows["start"] + rows["words"])
        new = np.append(True, start[1:] > end[:-1])
        first, last = start[new], end[np.append(new[1:], True)]
        spans = pa.StructArray.from_arrays([pa.array(first, pa.int32()), pa.array(last - first, pa.int32())], ["start", "words"])
        yield pa.RecordBatch.from_arrays(
            [pa.array(rows["doc_id"][:1]), pa.ListArray.from_arrays([0, len(spans)], spans)], ["doc_id", "repeats"]
        )


def repeated_spans(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW, seed_words: int = SEED_WORDS
) -> DataFrame:
    """``doc_id, repeats`` for each document of which an earlier one, by id, has a
    passage of ``window`` words or more: the longest such passages as ``start,
    words``, counted in words. Passages repeated only within a document don't count.

    Null, empty and short texts and rows without an id have no row; ids must be
    unique. Other columns of ``docs`` are ignored."""
    plain = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    seeds = plain.mapInArrow(_seed_rows(window, seed_words), _SEEDS)
    by_seed = seeds.repartition("key").sortWithinPartitions("key")
    settled = frozen(by_seed.mapInArrow(_settle(window), _SETTLED))

    single = settled.where("seed IS NOT NULL")
    ends = single.groupBy("seed", "print").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    shared = frozen(ends.where("first < last").drop("last"))
    more = single.join(shared, ["seed", "print"]).where("doc_id > first").select("doc_id", "start", F.lit(window).alias("words"))
    spans = settled.where("words IS NOT NULL").select("doc_id", "start", "words").union(more)
    return (
        spans.repartition("doc_id")
        .sortWithinPartitions("doc_id", "start")
        .mapInArrow(_longest, "doc_id long, repeats array<struct<start: int, words: int>>")
    )


def marked(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` with ``marked``: true for each whose doc_id is in ``found``, and for few others.

    The ids set bits in a map of bounded size that every task holds, so no text moves for it."""
    place = F.pmod(F.xxhash64("doc_id"), F.lit(_MARKS)) + 1
    part, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    marks = found.groupBy(part.alias("part")).agg(F.bitmap_construct_agg(bit).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", (F.shiftright(bit, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    is_set = F.coalesce(F.getbit(byte, bit.bitwiseAND(7).cast("int")) == 1, F.lit(False))
    return docs.join(F.broadcast(marks), part == F.col("part"), "left").select(*docs.columns, is_set.alias("marked"))


def without_repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options: int) -> DataFrame:
    """``doc_id, n_words, n_removed, repeats, kept`` for every row of ``docs``:
    the passages of :func:`repeated_spans` and the words outside them, joined by
    one space. Null and blank texts give an empty one."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, removed, kept = [], [], []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                words = WORD.findall(text or "")
                totals.append(len(words))
                for span in reversed(spans or ()):
                    del words[span["start"] : span["start"] + span["words"]]
                removed.append(totals[-1] - len(words))
                kept.append(" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), batch.column(2), pa.array(kept, pa.string())],
                ["doc_id", "n_words", "n_removed", "repeats", "kept"],
            )

    # Only texts with repeats move to meet them; the others stay where they are read.
    path = scratch_folder(docs.sparkSession, "repeated-spans")
    repeated_spans(docs, id_col, text_col, **options).write.parquet(path)
    repeats = docs.sparkSession.read.schema("doc_id long, repeats array<struct<start: int, words: int>>").parquet(path)
    plain = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    texts = marked(plain, repeats)
    whole = texts.where("NOT marked").select("doc_id", "text", F.lit(None).cast(repeats.schema["repeats"].dataType).alias("repeats"))
    others = texts.where("marked").drop("marked").join(repeats.hint("merge"), "doc_id", "left")
    return whole.union(others).mapInArrow(
        cut, "doc_id long, n_words long, n_removed long, repeats array<struct<start: int, words: int>>, kept string"
    )


def documents_without_repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of words, of removed words, and a digest of the rest."""
    kept = without_repeated_spans(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
