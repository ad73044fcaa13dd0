"""A content-addressed web archive.

Payload bytes are stored once under their SHA-256, apart from the exact WARC
header of every record. A record is rebuilt by joining its header to the payload
that its digest names, so copies of a page cost one header each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.llm.tables import read_table, scratch_folder

SMALLEST_SHARED = 100
_CRLF = "\r\n"
# How a revisit is known to be one: its payload has the digest of an earlier one.
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _header(lines: list[tuple[str, Column]]) -> Column:
    """A WARC header; fields whose value is null are left out."""
    fields = [F.concat(F.lit(f"{name}: "), value) for name, value in lines]
    return F.concat(F.array_join(F.array(F.lit("WARC/1.1"), *fields), _CRLF), F.lit(_CRLF * 2))


def write_archive(
    pages: DataFrame,
    path: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    date_col: str | None = None,
    smallest_shared: int = SMALLEST_SHARED,
) -> None:
    """Write ``payloads`` (digest, payload) and ``headers`` (page_id, header,
    digest) below a new folder.

    Among pages with equal payloads of at least ``smallest_shared`` bytes the
    smallest id is a response and the others revisit it; smaller payloads are
    responses all. A null html is an empty payload, a null url has no target
    line, line breaks in a url become spaces. ``date_col`` is the time of capture, a
    timestamp; without it, or where it is null, that is the time of writing. Ids must
    be unique, and pages without one are left out. Other columns of ``pages`` are
    ignored. Only ids and digests meet in the search for
    copies, and they are combined before they are moved."""
    now = F.current_timestamp()
    captured = F.coalesce(F.col(date_col), now) if date_col else now
    records = pages.where(F.col(id_col).isNotNull()).select(
        F.date_format(F.to_utc_timestamp(captured, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        F.col(id_col).cast("long").alias("page_id"),
        F.regexp_replace(F.col(url_col).cast("string"), "[\r\n]+", " ").alias("url"),
        F.encode(F.coalesce(F.col(html_col), F.lit("")), "UTF-8").alias("payload"),
    ).withColumns({"digest": F.sha2("payload", 256), "size": F.octet_length("payload")})
    firsts = records.groupBy("digest").agg(F.min("page_id").alias("first_id"))

    revisit = (F.col("size") >= smallest_shared) & (F.col("page_id") != F.col("first_id"))
    header = _header(
        [
            ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
            ("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col("page_id"), F.lit(">"))),
            ("WARC-Date", F.col("date")),
            ("WARC-Target-URI", F.col("url")),
            ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
            ("WARC-Refers-To", F.when(revisit, F.concat(F.lit("<urn:page:"), F.col("first_id"), F.lit(">")))),
            ("WARC-Profile", F.when(revisit, _SAME_PAYLOAD)),
            ("Content-Type", F.lit("text/html; charset=utf-8")),
            ("Content-Length", F.when(revisit, 0).otherwise(F.col("size")).cast("string")),
        ]
    )
    (
        records.select("page_id", "date", "url", "digest", "size")
        .join(firsts, "digest")
        .select("page_id", header.alias("header"), "digest")
        .write.parquet(f"{path}/headers")
    )
    first_ids = firsts.select(F.col("first_id").alias("page_id"))
    records.join(first_ids, "page_id", "left_semi").select("digest", "payload").write.parquet(f"{path}/payloads")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record: ``page_id, header, payload, payload_bytes, payload_digest,
    record_type, refers_to``.

    The digest and size are taken from the stored bytes, and a payload whose
    bytes do not match the digest it is stored under fails the read. A revisit
    has the payload of the record it refers to."""
    stored = spark.read.parquet(f"{path}/payloads").withColumns(
        {"payload_digest": F.sha2("payload", 256), "payload_bytes": F.octet_length("payload").cast("long")}
    )
    verified = stored.withColumn(
        "payload_digest",
        F.when(F.col("payload_digest") == F.col("digest"), F.col("payload_digest")).otherwise(
            F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest")))
        ),
    )

    def field(name: str, pattern: str) -> Column:
        return F.regexp_extract("header", f"{_CRLF}{name}: {pattern}{_CRLF}", 1)

    return (
        spark.read.parquet(f"{path}/headers")
        .join(verified, "digest")
        .select(
            "page_id",
            "header",
            "payload",
            "payload_bytes",
            "payload_digest",
            field("WARC-Type", "(\\w+)").alias("record_type"),
            F.nullif(field("WARC-Refers-To", "<urn:page:(-?\\d+)>"), F.lit("")).cast("long").alias("refers_to"),
        )
    )


def record_bytes() -> Column:
    """The exact WARC record of a row of ``read_archive``: header, its own
    content (none for a revisit) and the closing blank lines."""
    content = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.lit(b""))
    return F.concat(F.encode("header", "UTF-8"), content, F.lit(b"\r\n\r\n"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archive back and return each record's type,
    payload size and digest, and the record that a revisit refers to."""
    path = scratch_folder(spark, "archive")
    write_archive(read_table(spark, folder, "pages"), path)
    return read_archive(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
