"""Monthly sales per store, kept current from a stream of till messages.

Each message holds a whole basket as it is at that time; the one sent last counts,
in whatever order they arrive. A micro-batch finds the baskets that it changes,
takes what they counted so far off the stored sums of their months, and adds what
they count now. Only months with changes are written.

Every epoch writes its own part: the changed baskets and the new sums of the
changed months. Readers take the newest part of each. A batch that runs again after
a crash reads the parts before its own and replaces only itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.functions.dates import date_from_key
from storeledger.operators import facts
from storeledger.operators.common import task_count
from storeledger.schemas import TILL_MESSAGES
from storeledger.session import path_exists

_COUNTS = "baskets long, units long, revenue decimal(24,2), profit decimal(24,2)"
_BASKETS = f"transaction_id long, sent_at timestamp_ntz, message_id long, store_id long, month date, {_COUNTS}, epoch long"
_MONTHS = f"store_id long, month date, {_COUNTS}, epoch long"
_MEASURES = ("baskets", "units", "revenue", "profit")
# The epoch of the sums that the load starts from.
_START = -1


def message_baskets(messages: DataFrame) -> DataFrame:
    """What the newest message of each basket counts in its store and month; a
    voided basket, or one without complete lines, counts nothing."""
    order = F.struct("sent_at", "message_id")
    newest = messages.groupBy("transaction_id").agg(F.max_by(F.struct(*[c for c in messages.columns if c != "transaction_id"]), order).alias("m"))
    newest = newest.select("transaction_id", "m.*")
    lines = (
        newest.where("NOT coalesce(is_void, false)")
        .select("transaction_id", F.posexplode("lines").alias("detail_id", "line"))
        .select("transaction_id", "detail_id", "line.*")
        .where("quantity IS NOT NULL AND unit_price IS NOT NULL AND unit_cost IS NOT NULL")
    )
    fact = facts.fact_sales(lines, newest, customers=None, copies=False, tasks=task_count(messages))
    counted = fact.groupBy("transaction_id").agg(
        F.lit(1).cast("long").alias("baskets"),
        F.sum("quantity").alias("units"),
        F.sum("net_revenue").alias("revenue"),
        F.sum("gross_profit").alias("profit"),
        F.max("date_key").alias("date_key"),
    )
    month = F.trunc(date_from_key("date_key"), "month").cast("date")
    return newest.select("transaction_id", "sent_at", "message_id", "store_id").join(counted, "transaction_id", "left").select(
        "transaction_id", "sent_at", "message_id", "store_id", month.alias("month"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in _MEASURES],
    )


class LiveStoreSales:
    """Monthly store sales over ``baskets`` (the basket table) and the till messages
    that arrive under ``messages_path``."""

    def __init__(self, spark: SparkSession, messages_path: str, baskets: DataFrame, target_root: str, max_files_per_trigger: int | None = None):
        self.spark = spark
        self.messages_path = messages_path
        self.root = target_root.rstrip("/")
        self.max_files = max_files_per_trigger
        month = F.trunc(date_from_key("date_key"), "month").cast("date")
        self.known = baskets.select(
            "transaction_id", "store_id", month.alias("month"), F.lit(1).cast("long").alias("baskets"), "units",
            F.col("net_revenue").alias("revenue"), F.col("gross_profit").alias("profit"),
        )

    def _read(self, name: str, schema: str, before: int | None = None) -> DataFrame:
        if not path_exists(self.spark, f"{self.root}/{name}"):
            return self.spark.createDataFrame([], schema)
        parts = self.spark.read.schema(schema).parquet(f"{self.root}/{name}")
        return parts if before is None else parts.where(F.col("epoch") < before)

    def _months(self, before: int | None = None) -> DataFrame:
        """The newest sums of every month."""
        parts = self._read("months", _MONTHS, before)
        newest = parts.groupBy("month").agg(F.max("epoch").alias("newest")).withColumnRenamed("month", "of")
        current = F.col("month").eqNullSafe(F.col("of")) & (F.col("epoch") == F.col("newest"))
        return parts.join(newest, current).select("store_id", "month", *_MEASURES)

    def _write(self, df: DataFrame, name: str, epoch: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/{name}/epoch={epoch}")

    def process_batch(self, batch: DataFrame, epoch: int) -> None:
        columns = ["transaction_id", "sent_at", "message_id", "store_id", "month", *_MEASURES]
        fresh = message_baskets(batch)
        ids = fresh.select("transaction_id")
        # What each basket counts so far: its newest message, else its export.
        told = self._read("baskets", _BASKETS, epoch).select(columns).join(ids, "transaction_id", "left_semi")
        exported = self.known.join(ids, "transaction_id", "left_semi")
        newest = F.max_by(F.struct(*columns[1:]), F.struct(F.col("sent_at").isNotNull(), "sent_at", "message_id"))
        before = told.unionByName(exported, allowMissingColumns=True).groupBy("transaction_id").agg(newest.alias("old"))
        later = F.struct("sent_at", "message_id") > F.struct("old.sent_at", "old.message_id")
        changed = fresh.join(before, "transaction_id", "left").where(F.col("old.sent_at").isNull() | later)
        self._write(changed.select(columns), "baskets", epoch)

        written = self.spark.read.schema(_BASKETS).parquet(f"{self.root}/baskets/epoch={epoch}")
        added = written.select("store_id", "month", *_MEASURES)
        removed = written.select("transaction_id").join(before, "transaction_id").select("old.store_id", "old.month", *[(-F.col(f"old.{c}")).alias(c) for c in _MEASURES])
        changes = added.union(removed).where("baskets <> 0")
        months = changes.select(F.col("month").alias("of")).distinct()
        stored = self._months(epoch).join(months, F.col("month").eqNullSafe(F.col("of")), "left_semi")
        # A month without sales left keeps its rows of zeros, which stand for it.
        sums = stored.union(changes).groupBy("store_id", "month").agg(*[F.sum(c).alias(c) for c in _MEASURES])
        self._write(sums.select("store_id", "month", *_typed()), "months", epoch)

    def run_until_caught_up(self) -> DataFrame:
        """Take in all messages that have arrived; the monthly sales after them."""
        if not path_exists(self.spark, f"{self.root}/months/epoch={_START}/_SUCCESS"):
            sums = self.known.groupBy("store_id", "month").agg(*[F.sum(c).alias(c) for c in _MEASURES])
            self._write(sums.select("store_id", "month", *_typed()), "months", _START)
        reader = self.spark.readStream.schema(TILL_MESSAGES)
        if self.max_files:
            reader = reader.option("maxFilesPerTrigger", self.max_files)
        query = (
            reader.parquet(self.messages_path)
            .writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", f"{self.root}/_stream_checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        return self.read()

    def read(self) -> DataFrame:
        """One row per store and month with sales."""
        return self._months().where("baskets > 0")


def _typed() -> list:
    return [F.expr(f"CAST({name} AS {kind})").alias(name) for name, kind in (c.split(" ") for c in _COUNTS.split(", "))]
