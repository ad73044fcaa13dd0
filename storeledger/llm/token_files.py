"""Token-id files in ORC.

Documents are range-partitioned by id, so files and the stripes in them hold
ascending, disjoint id ranges. ORC keeps the ids run-length encoded, with row
indexes and a Bloom filter on the document id: a reader of few documents skips
files, stripes and row groups, and a reader of all splits large files by stripe.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeledger.llm.tables import read_table, scratch_folder
from storeledger.llm.tokens import default_tokenizer, text_encoder

END_OF_TEXT = 2


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int = END_OF_TEXT,
) -> None:
    """Write ``doc_id, n_tokens, ids`` of every row to a new folder of ORC files.

    A null or empty text has the end id alone. Rows with a null document id
    come first; repeated rows are written as often as they occur. Other columns
    of ``docs`` are ignored. The text is moved to its place before it is
    tokenised, as it is smaller than its ids."""

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(tokenizer)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            ids = [np.append(encode(t or ""), np.uint32(end_id)).astype(np.int32) for t in texts]
            sizes = np.array([len(x) for x in ids], dtype=np.int32)
            offsets = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
            flat = np.concatenate(ids) if ids else np.empty(0, np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes), lists], ["doc_id", "n_tokens", "ids"])

    (
        docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(encoded, "doc_id long, n_tokens int, ids array<int>")
        .write.option("compression", "zstd")
        .option("orc.bloom.filter.columns", "doc_id")
        .orc(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, n_tokens, ids`` of every written document, with the ``file``
    and the ``position`` it was read from."""
    return spark.read.orc(path).select(
        "doc_id",
        F.col("n_tokens").cast("long").alias("n_tokens"),
        "ids",
        F.input_file_name().alias("file"),
        F.monotonically_increasing_id().alias("position"),
    )


def with_starts(documents: DataFrame, sizes: DataFrame) -> DataFrame:
    """Add ``start``, the number of ids in all documents before this one.

    ``sizes`` holds ``n_tokens, doc_id, file`` of all written documents. Only
    one row per file is ordered as a whole; within files, each orders its own."""
    before = Window.orderBy(F.col("first_id").asc_nulls_first(), "file").rowsBetween(Window.unboundedPreceding, -1)
    files = (
        sizes.groupBy("file")
        .agg(F.sum("n_tokens").alias("file_tokens"), F.min("doc_id").alias("first_id"))
        .select("file", F.coalesce(F.sum("file_tokens").over(before), F.lit(0)).alias("file_start"))
    )
    within = Window.partitionBy("file").orderBy("doc_id", "position").rowsBetween(Window.unboundedPreceding, 0)
    return documents.join(files, "file").withColumn(
        "start", F.col("file_start") + F.sum("n_tokens").over(within) - F.col("n_tokens")
    )


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("ids")
        values = ids.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
        ends = ids.offsets.to_numpy()
        sums = [zlib.crc32(values[a:b].tobytes()) for a, b in zip(ends[:-1], ends[1:], strict=True)]
        kept = [batch.column(c) for c in ("doc_id", "n_tokens", "file", "position")]
        yield pa.RecordBatch.from_arrays(
            [*kept, pa.array(sums, pa.int64())], ["doc_id", "n_tokens", "file", "position", "ids_crc32"]
        )


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents' token files, read them back and return where each
    document starts, its number of ids and their checksum."""
    path = scratch_folder(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), path, default_tokenizer())
    written = read_token_files(spark, path)
    checked = written.mapInArrow(
        _checksums, "doc_id long, n_tokens long, file string, position long, ids_crc32 long"
    )
    return with_starts(checked, written).select("doc_id", "start", "n_tokens", "ids_crc32")
