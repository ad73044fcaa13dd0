"""Packing of documents into training sequences without padding.

Each document's tokens are cut into pieces whose lengths are powers of two, as
many full-length pieces as fit and then the binary digits of the rest. A piece
is a sequence of its own, so no sequence crosses documents and none needs
padding; sequences of one length form the buckets that batches are drawn from.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.llm.tables import read_table, scratch_folder
from storeledger.llm.tokens import default_tokenizer, text_encoder

END_OF_DOCUMENT = 1
SEQUENCE_TOKENS = 2048


def binary_lengths(tokens: int, longest: int) -> list[int]:
    """``tokens`` as a sum of powers of two of at most ``longest``, largest first."""
    full, rest = divmod(tokens, longest)
    return [longest] * full + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int = END_OF_DOCUMENT,
    longest: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """One row per piece: ``doc_id, start, length, ids`` (little-endian 32-bit
    token ids), ``doc_tokens, sequence_id, offset``.

    Every document ends with ``end_id``, so a null or empty text still has one
    piece of one token. Repeated rows are packed as often as they occur. Other
    columns of ``docs`` are ignored. ``longest`` must be a power of two.
    Partition and order of the input fix ``sequence_id``, so a task that runs
    again numbers its sequences as before."""
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(tokenizer)
        for batch in batches:
            rows: list[tuple] = []
            for doc, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ids = np.append(encode(text or ""), np.uint32(end_id)).astype("<u4")
                start = 0
                for length in binary_lengths(len(ids), longest):
                    rows.append((doc, start, length, ids[start : start + length].tobytes(), len(ids)))
                    start += length
            columns = zip(*rows, strict=True) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, _PIECE_TYPES, strict=True)], names=_PIECE_NAMES
            )

    return (
        docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
        .mapInArrow(pieces, "doc_id long, start long, length long, ids binary, doc_tokens long")
        .withColumn("sequence_id", F.monotonically_increasing_id())
        .withColumn("offset", F.lit(0).cast("long"))
    )


_PIECE_NAMES = ["doc_id", "start", "length", "ids", "doc_tokens"]
_PIECE_TYPES = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64()]


def write_buckets(pieces: DataFrame, path: str) -> None:
    """Write packed sequences with one folder per length, ready to be batched."""
    pieces.write.partitionBy("length").parquet(path)


def in_buckets(pieces: DataFrame) -> DataFrame:
    """``pieces`` from buckets in the shared checkpoint folder: each of the files
    behind the result holds sequences of one length."""
    spark = pieces.sparkSession
    path = scratch_folder(spark, "sequences")
    write_buckets(pieces, path)
    return spark.read.schema(pieces.schema).parquet(path).select(*pieces.columns)


def piece_digests(pieces: DataFrame) -> DataFrame:
    """The pieces with a checksum in place of their token ids."""
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed training set."""
    return piece_digests(in_buckets(pack_documents(read_table(spark, folder, "documents"), default_tokenizer())))
