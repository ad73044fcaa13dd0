"""Incremental, exactly-once load of the sales fact from streams of raw rows.

Basket lines and basket headers arrive as two file streams in any split and
order; a line may come before its header and any row may come again. Each
micro-batch is handled in ``foreachBatch``:

1. its raw rows are landed in staging, in a folder of their own per epoch and
   range of basket ids;
2. every basket that the batch touches is recomputed from all its staged rows
   with the batch fact logic (:func:`storeledger.operators.facts.fact_sales`):
   duplicates count once, lines wait until their header is staged, and a late
   line spreads the basket discount anew. Only the ranges that hold touched
   baskets are read, so a batch of new baskets costs the same however long the
   load has been running;
3. the recomputed baskets are written as the epoch's own part of the fact.

A reader takes each basket from the newest epoch that has it. No step changes
files of another epoch, so a crash can lose nothing, and a replayed epoch, for
which the stream's checkpoint records the same files, replaces only itself.
``compact`` merges the parts of the fact and of staging into one each; readers and
later batches use them once they are complete.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType, IntegerType, LongType, StringType, StructField, StructType

from storeledger.operators import facts
from storeledger.operators.common import task_count
from storeledger.schemas import raw_schema
from storeledger.session import path_exists
from storeledger.sources.sinks import TableSet

LINE_COLS = [f.name for f in raw_schema("sales_details").fields]
HEADER_COLS = [f.name for f in raw_schema("sales_transactions").fields]

FACT_SCHEMA = StructType(
    [
        StructField("detail_id", LongType()),
        StructField("transaction_id", LongType()),
        StructField("date_key", IntegerType()),
        StructField("product_id", LongType()),
        StructField("customer_id", LongType()),
        StructField("store_id", LongType()),
        StructField("channel", StringType()),
        StructField("quantity", IntegerType()),
        *(
            StructField(c, DecimalType(14, 2))
            for c in ("gross_revenue", "discount", "net_revenue", "cost", "gross_profit")
        ),
    ]
)
_EPOCH = StructField("epoch", LongType())
_ID_RANGE = StructField("id_range", LongType())
_STAGED = {"lines": "sales_details", "headers": "sales_transactions"}

# Basket ids per folder of staging.
RANGE_BASKETS = 1_000_000
# Batches after which the parts are merged.
MERGE_EVERY = 50


class IncrementalSalesLoad:
    """Upserts fact_sales rows by detail_id as raw lines and headers stream in."""

    def __init__(
        self,
        spark: SparkSession,
        lines_path: str,
        headers_path: str,
        customers: DataFrame,
        target_root: str,
        max_files_per_trigger: int | None = None,
        range_baskets: int = RANGE_BASKETS,
        merge_every: int = MERGE_EVERY,
    ):
        self.spark = spark
        self.lines_path = lines_path
        self.headers_path = headers_path
        self.customers = customers
        self.root = target_root.rstrip("/")
        self.max_files = max_files_per_trigger
        self.range_baskets = range_baskets
        self.merge_every = merge_every

    def _source(self, path: str, table: str) -> DataFrame:
        reader = self.spark.readStream.schema(raw_schema(table))
        if self.max_files:
            reader = reader.option("maxFilesPerTrigger", self.max_files)
        return reader.parquet(path)

    def _stream(self) -> DataFrame:
        none = {t: F.lit(None).cast(raw_schema(t)) for t in ("sales_details", "sales_transactions")}
        lines = self._source(self.lines_path, "sales_details").select(
            F.struct(*LINE_COLS).alias("line"), none["sales_transactions"].alias("header")
        )
        headers = self._source(self.headers_path, "sales_transactions").select(
            none["sales_details"].alias("line"), F.struct(*HEADER_COLS).alias("header")
        )
        return lines.unionByName(headers)

    def _read(self, name: str, schema: StructType) -> DataFrame:
        """Everything written below ``name`` with its epoch; empty before the first."""
        schema = StructType([*schema.fields, _EPOCH])
        if not path_exists(self.spark, f"{self.root}/{name}"):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}")

    def _merged(self) -> tuple[int, dict[str, DataFrame]]:
        """The merged tables and the epoch up to which they stand for all parts."""
        merged = TableSet(self.spark, f"{self.root}/compacted")
        until = merged.source()
        return (-1, {}) if until is None else (int(until), merged.read())

    def _parts(self, name: str, folder: str, schema: StructType) -> DataFrame:
        """All rows of a table with their epoch, merged ones with that of the merge."""
        until, merged = self._merged()
        parts = self._read(folder, schema).where(F.col("epoch") > until)
        return parts.unionByName(merged[name].withColumn("epoch", F.lit(until).cast("long"))) if merged else parts

    def _staged(self, name: str) -> DataFrame:
        return self._parts(name, f"staging/{name}", StructType([*raw_schema(_STAGED[name]).fields, _ID_RANGE]))

    def staged_rows(self, name: str, touched: DataFrame, until: int) -> DataFrame:
        """The ``lines`` or ``headers`` of the ``touched`` baskets that have arrived
        up to an epoch, from the folders of their ranges alone."""
        ranges = [r[0] for r in touched.select(self._id_range()).distinct().collect()]
        return (
            self._staged(name)
            .where(F.col("id_range").isin(ranges) & (F.col("epoch") <= until))
            .drop("epoch", "id_range")
            .join(touched, "transaction_id", "left_semi")
        )

    def _id_range(self) -> Column:
        return F.expr(f"transaction_id DIV {self.range_baskets}").alias("id_range")

    def process_batch(self, batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        try:
            lines = batch.where("line IS NOT NULL").select("line.*")
            headers = batch.where("header IS NOT NULL").select("header.*")
            for name, rows in (("lines", lines), ("headers", headers)):
                # By id, so that a task writes to few folders.
                staged = rows.select("*", self._id_range()).repartitionByRange("transaction_id")
                staged.write.mode("overwrite").partitionBy("id_range").parquet(f"{self.root}/staging/{name}/epoch={epoch_id}")
            touched = lines.select("transaction_id").union(headers.select("transaction_id")).dropna().distinct()
            # Customers are looked up on reading, so that one who is added later
            # counts for earlier baskets too.
            # The batch's own rows are at hand; only those of earlier batches are looked up,
            # or all if the merged parts have this batch already.
            until = epoch_id if self._merged()[0] >= epoch_id else epoch_id - 1
            known = [
                rows.unionByName(self.staged_rows(name, touched, until)) for name, rows in (("lines", lines), ("headers", headers))
            ]
            fresh = facts.fact_sales(*known, customers=None, tasks=task_count(batch))
            fresh.write.mode("overwrite").parquet(f"{self.root}/fact/epoch={epoch_id}")
        finally:
            batch.unpersist()

    def start(self, available_now: bool = True) -> StreamingQuery:
        writer = self._stream().writeStream.foreachBatch(self.process_batch).option(
            "checkpointLocation", f"{self.root}/_stream_checkpoint"
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
        return writer.start()

    def run_until_caught_up(self) -> DataFrame:
        q = self.start(available_now=True)
        q.awaitTermination()
        if q.exception():
            raise q.exception()
        if self._newest_epoch() - self._merged()[0] >= self.merge_every:
            self.compact()
        return self.read()

    def _newest_epoch(self) -> int:
        """The last epoch that has written baskets; -1 before the first."""
        newest = self._read("fact", FACT_SCHEMA).agg(F.max("epoch")).first()[0]
        return -1 if newest is None else newest

    def _newest(self) -> DataFrame:
        """Each basket's rows from the newest epoch that has it."""
        parts = self._parts("fact", "fact", FACT_SCHEMA)
        if parts.select("epoch").distinct().count() < 2:
            return parts
        newest = parts.groupBy("transaction_id").agg(F.max("epoch").alias("epoch"))
        return parts.join(newest, ["transaction_id", "epoch"])

    def compact(self) -> None:
        """Merge all parts, so that readers and later batches need not look through
        many. Run it while no batch is being loaded; a load that has caught up does
        so by itself after every ``merge_every`` batches."""
        until = self._newest_epoch()
        if until < 0:
            return
        staged = {
            name: self._staged(name).where(F.col("epoch") <= until).drop("epoch").repartitionByRange("transaction_id")
            for name in _STAGED
        }
        TableSet(self.spark, f"{self.root}/compacted").write(
            {"fact": self._newest().select(*facts.FACT_SALES_COLUMNS), **staged},
            source=str(until),
            partition_by={name: ["id_range"] for name in _STAGED},
        )

    def read(self) -> DataFrame:
        """The loaded fact (empty before the first basket is complete)."""
        fact = self._newest().select(*facts.FACT_SALES_COLUMNS)
        return facts.with_known_customers(fact, self.customers).select(*facts.FACT_SALES_COLUMNS)
