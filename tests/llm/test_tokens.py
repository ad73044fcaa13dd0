"""Byte pairs, packing and token files against the tokenizers library."""

import json
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from storeledger.llm.byte_pairs import BytePairs, decode_texts, encode_texts
from storeledger.llm.packing import binary_lengths, pack_documents, packed_documents, piece_digests, write_buckets
from storeledger.llm.tables import scratch_folder
from storeledger.llm.token_files import read_token_files, token_file_index, with_starts, write_token_files
from storeledger.llm.tokens import default_tokenizer, text_encoder
from tests.llm.odd import ODD_TEXTS, documents, prose

TEXTS = [*ODD_TEXTS, prose(400), prose(3000), prose(400)]


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_encoders_agree_with_the_library(library):
    signs = "aab thé  \n\t'sreLL 01,.<|endoftext|>ßñ😀中　\x85\xa0​\x1c١²"
    pick = random.Random(3)
    texts = ["".join(pick.choice(signs) for _ in range(pick.randrange(50))) for _ in range(2000)]
    pairs, encode = BytePairs(default_tokenizer()), text_encoder(default_tokenizer())
    for text in [*texts, "<|endoftext|>x<|endoftext|>", "ab" * 1500, " " * 300 + "x"]:
        ids = library(text)
        assert np.frombuffer(pairs.encode(text), "<u4").tolist() == ids
        assert encode(text).tolist() == ids
        assert pairs.decode(pairs.encode(text)) == text


def test_decoding_part_of_a_character():
    with open(default_tokenizer(), encoding="utf-8") as f:
        first_byte = json.load(f)["model"]["vocab"]["ä"]  # stands for byte E4, with which "中" begins
    assert BytePairs(default_tokenizer()).decode(np.array([first_byte], "<u4").tobytes()) == "�"


def test_round_trip_of_a_table(spark, library):
    decoded = decode_texts(encode_texts(documents(spark, TEXTS), default_tokenizer()), default_tokenizer())
    rows = {r["doc_id"]: r for r in decoded.collect()}
    assert len(rows) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        assert rows[i]["text"] == (text or "")
        assert np.frombuffer(rows[i]["ids"], "<u4").tolist() == library(text)
    assert decode_texts(encode_texts(documents(spark, TEXTS).limit(0), default_tokenizer()), default_tokenizer()).count() == 0


def test_binary_lengths():
    for tokens in range(1, 200):
        lengths = binary_lengths(tokens, 16)
        assert sum(lengths) == tokens and all(x & (x - 1) == 0 and x <= 16 for x in lengths)
        assert lengths == sorted(lengths, reverse=True)


def test_packed_documents_come_from_buckets(spark, sf001):
    files = packed_documents(spark, sf001).select("length", F.input_file_name().alias("file")).distinct().collect()
    assert len({r["length"] for r in files}) > 5
    assert len({r["file"] for r in files}) == len(files)


def test_packing_covers_every_token_once(spark, library):
    pieces = pack_documents(documents(spark, TEXTS), default_tokenizer(), longest=256)
    rows = pieces.collect()
    assert len({r["sequence_id"] for r in rows}) == len(rows)
    for i, text in enumerate(TEXTS):
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["start"])
        ids = [*library(text), 1]
        assert [r["start"] for r in own] == np.cumsum([0, *(r["length"] for r in own)])[:-1].tolist()
        assert np.frombuffer(b"".join(r["ids"] for r in own), "<u4").tolist() == ids
        assert all(r["doc_tokens"] == len(ids) and r["offset"] == 0 for r in own)
    digests = {(r["doc_id"], r["start"]): r["ids_crc32"] for r in piece_digests(pieces).collect()}
    assert all(digests[r["doc_id"], r["start"]] == zlib.crc32(r["ids"]) for r in rows)
    path = scratch_folder(spark, "buckets")
    write_buckets(pieces, path)
    assert spark.read.parquet(path).where("length = 256").count() == sum(r["length"] == 256 for r in rows)
    assert pack_documents(documents(spark, TEXTS).limit(0), default_tokenizer()).count() == 0
    with pytest.raises(ValueError):
        pack_documents(documents(spark, TEXTS), default_tokenizer(), longest=100)


def test_token_files_keep_order_and_ids(spark, library):
    path = scratch_folder(spark, "test-tokens")
    write_token_files(documents(spark, TEXTS).repartition(3), path, default_tokenizer())
    written = read_token_files(spark, path)
    rows = sorted(with_starts(written, written).collect(), key=lambda r: r["doc_id"])
    start = 0
    for row, text in zip(rows, TEXTS, strict=True):
        assert row["ids"] == [*library(text), 2]
        assert (row["start"], row["n_tokens"]) == (start, len(row["ids"]))
        start += len(row["ids"])
    assert written.where("doc_id = 3").count() == 1
    empty = scratch_folder(spark, "test-tokens")
    write_token_files(documents(spark, TEXTS).limit(0), empty, default_tokenizer())
    assert spark.read.schema("doc_id long, n_tokens int, ids array<int>").orc(empty).count() == 0


def test_whole_tables(spark, sf001, library):
    texts = dict(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect())
    index = sorted(token_file_index(spark, sf001).collect())
    assert [r["doc_id"] for r in index] == sorted(texts)
    start = 0
    for row in index[:200]:
        ids = np.array([*library(texts[row["doc_id"]]), 2], "<u4")
        assert tuple(row) == (row["doc_id"], start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    pieces = packed_documents(spark, sf001).groupBy("doc_id").sum("length").collect()
    assert dict(map(tuple, pieces)) == {r["doc_id"]: r["n_tokens"] for r in index}
