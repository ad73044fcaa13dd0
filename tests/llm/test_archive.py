"""The web archive: exact records, copies stored once, damage found."""

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from storeledger.llm.archive import read_archive, record_bytes, write_archive
from storeledger.llm.tables import scratch_folder

LONG = "<p>é" + "x" * 200
# Made-up pages: copies, short copies, an empty and a null page, odd addresses.
PAGES = [
    (5, "http://a/5", LONG),
    (2, "http://a/2", LONG),
    (9, None, LONG),
    (3, "http://a/3\r\nWARC-Type: revisit", "short"),
    (4, "http://a/4", "short"),
    (6, "http://a/6", ""),
    (7, "http://a/7", None),
    (-1, "http://a/-1", "y" * 100),
    (8, "http://a/8", "y" * 100),
]


def archived(spark, pages):
    path = scratch_folder(spark, "test-archive")
    write_archive(pages.withColumn("digest", F.lit("x")).withColumn("payload", F.lit(1)), path)
    return path


def test_records_are_rebuilt(spark):
    path = archived(spark, spark.createDataFrame(PAGES, "page_id long, url string, html string"))
    rows = {r["page_id"]: r for r in read_archive(spark, path).withColumn("record", record_bytes()).collect()}
    assert len(rows) == len(PAGES)
    revisits = {5: 2, 9: 2, 8: -1}
    for page, url, html in PAGES:
        row, payload = rows[page], (html or "").encode()
        assert bytes(row["payload"]) == payload
        assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert row["refers_to"] == revisits.get(page)
        assert row["record_type"] == ("revisit" if page in revisits else "response")
        assert ("WARC-Target-URI" in row["header"]) == (url is not None)
        header, _, rest = bytes(row["record"]).partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert version == "WARC/1.1" and len(fields) == len(lines)
        assert {"WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length"} <= set(fields)
        assert dt.datetime.strptime(fields["WARC-Date"], "%Y-%m-%dT%H:%M:%SZ") <= dt.datetime.now(dt.UTC).replace(tzinfo=None)
        assert int(fields["Content-Length"]) == len(rest) - 4
        assert ("WARC-Profile" in fields) == ("WARC-Refers-To" in fields) == (page in revisits)
        assert rest == (b"" if page in revisits else payload) + b"\r\n\r\n"
    assert spark.read.parquet(f"{path}/payloads").count() == 4


def test_pages_without_id_and_with_a_date(spark):
    pages = [(1, "u", LONG, dt.datetime(2024, 5, 6, 7, 8, 9)), (None, "u", "other", None)]
    path = scratch_folder(spark, "test-archive")
    write_archive(spark.createDataFrame(pages, "page_id long, url string, html string, seen timestamp"), path, date_col="seen")
    (row,) = read_archive(spark, path).collect()
    assert "WARC-Date: 2024-05-06T" in row["header"]


def test_empty_archive(spark):
    path = archived(spark, spark.createDataFrame([], "page_id long, url string, html string"))
    assert read_archive(spark, path).count() == 0


def test_damaged_payload_fails_the_read(spark):
    path = archived(spark, spark.createDataFrame(PAGES[:1], "page_id long, url string, html string"))
    spark.read.parquet(f"{path}/payloads").withColumn("payload", F.lit(b"other")).write.parquet(f"{path}-2/payloads")
    spark.read.parquet(f"{path}/headers").write.parquet(f"{path}-2/headers")
    with pytest.raises(Exception, match="damaged payload"):
        read_archive(spark, f"{path}-2").collect()
