"""Writers: table sets replaced all together, CSV export, JDBC publishing.

A :class:`TableSet` is a folder of tables that are replaced together. Each
run writes a complete new version under ``versions/<id>/<table>``; only when
every table is written is one row appended to the ``_commits`` log. Readers
take the newest committed version, so a failed or stopped run leaves the
previous tables readable and unchanged, and a rerun never mixes versions.
Old versions stay on disk until an operator prunes them.
"""

from __future__ import annotations

import datetime as _dt
import json
import os
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType, TimestampType

from storeledger.session import path_exists


COMMIT_SCHEMA = StructType([
    StructField("version", StringType()),
    StructField("committed_at", TimestampType()),
    StructField("source", StringType()),
    StructField("tables", ArrayType(StringType())),
    StructField("schemas", ArrayType(StringType())),
])


class TableSet:
    def __init__(self, spark: SparkSession, root: str, parallel_writes: int = 8):
        self.spark = spark
        self.root = root.rstrip("/")
        self.parallel_writes = parallel_writes

    @property
    def commits_path(self) -> str:
        return f"{self.root}/_commits"

    def version_path(self, version: str, table: str | None = None) -> str:
        base = f"{self.root}/versions/{version}"
        return base if table is None else f"{base}/{table}"

    def _commits(self) -> list:
        """Commit records, newest first (one row per run, so the log stays small)."""
        if not path_exists(self.spark, self.commits_path):
            return []
        log = self.spark.read.schema(COMMIT_SCHEMA).parquet(self.commits_path)
        return sorted(log.collect(), key=lambda r: (r["committed_at"], r["version"]), reverse=True)

    def latest(self) -> str | None:
        """Newest committed version."""
        commits = self._commits()
        return commits[0]["version"] if commits else None

    def source(self) -> str | None:
        """What the newest committed version was built from."""
        commits = self._commits()
        return commits[0]["source"] if commits else None

    def current(self, source: str) -> str | None:
        """The newest version, if it was built from ``source``. An older version
        of the same source does not count: readers would not see it."""
        commits = self._commits()
        return commits[0]["version"] if commits and commits[0]["source"] == source else None

    def write(
        self,
        tables: dict[str, DataFrame],
        source: str = "",
        partition_by: dict[str, list[str]] | None = None,
        derived: Callable[[dict[str, DataFrame]], dict[str, DataFrame]] | None = None,
    ) -> str:
        """Write every table into a new version, then commit it. ``derived`` gives
        further tables of the version, made from the written ones."""
        partition_by, tables = partition_by or {}, dict(tables)
        stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        version = f"{stamp}-{uuid.uuid4().hex[:8]}"

        def write_one(name: str) -> None:
            writer = tables[name].write.mode("overwrite")
            if partition_by.get(name):
                writer = writer.partitionBy(*partition_by[name])
            writer.parquet(self.version_path(version, name))

        # Tables are independent, so their write jobs are submitted together;
        # the scheduler interleaves their tasks over the executors.
        with ThreadPoolExecutor(max_workers=min(self.parallel_writes, max(1, len(tables)))) as pool:
            list(pool.map(write_one, list(tables)))
        if derived:
            written = {t: self.spark.read.schema(df.schema).parquet(self.version_path(version, t)) for t, df in tables.items()}
            more = derived(written)
            tables |= more
            for name in more:
                write_one(name)
        record = self.spark.range(1).select(
            F.lit(version).alias("version"),
            F.current_timestamp().alias("committed_at"),
            F.lit(source).alias("source"),
            F.array(*[F.lit(t) for t in tables]).alias("tables"),
            F.array(*[F.lit(tables[t].schema.json()) for t in tables]).alias("schemas"),
        )
        record.coalesce(1).write.mode("append").parquet(self.commits_path)
        return version

    def read(self, version: str | None = None) -> dict[str, DataFrame]:
        """The tables of a committed version (default: the newest), read with
        the schemas recorded at commit, so no file footer is inspected."""
        commits = [c for c in self._commits() if version is None or c["version"] == version]
        if not commits:
            raise FileNotFoundError(f"no committed tables under {self.root}")
        rec = commits[0]
        out = {}
        for name, schema in zip(rec["tables"], rec["schemas"]):
            struct = StructType.fromJson(json.loads(schema))
            out[name] = self.spark.read.schema(struct).parquet(self.version_path(rec["version"], name))
        return out


CSV_OPTIONS = {
    "header": "true",
    "dateFormat": "yyyy-MM-dd",
    "escape": '"',
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "nullValue": "",
    "emptyValue": '""',
}


def write_csv(df: DataFrame, path: str) -> None:
    """One header CSV folder: ISO dates, decimals as stored, nulls as empty
    fields, empty text as a quoted empty string, fields with commas, quotes
    or line breaks quoted, quotes doubled."""
    writer = df.write.mode("overwrite")
    for k, v in CSV_OPTIONS.items():
        writer = writer.option(k, v)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a folder written by :func:`write_csv` back with a declared schema."""
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("dateFormat", "yyyy-MM-dd")
        .option("escape", '"')
        .option("multiLine", "true")
        .option("encoding", "UTF-8")
        .option("mode", "FAILFAST")
        # An unquoted empty field is null and a quoted one ("") is empty text;
        # a null marker that never occurs keeps the two apart.
        .option("nullValue", "\u0000")
        .csv(path)
    )


JDBC_ENV = ("STORELEDGER_JDBC_URL", "STORELEDGER_JDBC_USER", "STORELEDGER_JDBC_PASSWORD", "STORELEDGER_JDBC_DRIVER")


def jdbc_from_env(env=os.environ) -> tuple[str, dict] | None:
    """JDBC url and connection properties from the environment, or None."""
    url = env.get("STORELEDGER_JDBC_URL")
    if not url:
        return None
    props = {}
    for key, name in (("user", JDBC_ENV[1]), ("password", JDBC_ENV[2]), ("driver", JDBC_ENV[3])):
        if env.get(name):
            props[key] = env[name]
    return url, props


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 8,
) -> DataFrame:
    """A database table, read in ``num_partitions`` parallel ranges of an
    integer ``partition_column`` when one is given (else in one query)."""
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(
        url, table, column=partition_column, lowerBound=lower_bound, upperBound=upper_bound,
        numPartitions=num_partitions, properties=properties,
    )


def publish_jdbc(tables: dict[str, DataFrame], url: str, properties: dict, num_partitions: int = 8) -> None:
    """Copy tables into a relational database, replacing each table.

    Writes run in parallel over ``num_partitions`` connections in batches;
    the database must accept that many concurrent sessions.
    """
    for name, df in tables.items():
        df.repartition(num_partitions).write.option("batchsize", 10000).option("truncate", "true").jdbc(
            url, name, mode="overwrite", properties=properties
        )
