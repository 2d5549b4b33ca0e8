"""Keeps the grading yield of every receipt line up to date while receipts, grading
sessions and weighings arrive, in any order.

Receipt lines meet the sessions of their lot in a join of two streams. Either side may
come first and however late, so both are remembered, in RocksDB. Weighings are summed
per session by a stream of their own; every batch appends the sums it changed with its
batch number, and the newest sum of a session is the valid one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lotwise.functions.scalar import exact, percent
from lotwise.streaming.packing_output import ROCKSDB, STATE_STORE
from lotwise.streaming.scoring import read_table_stream

PAIRS = "grn_item_id long, session_id long, plant_lot_number string, quantity double, crate_weight double"
SUMS = ("weight", "readings")


def graded_lines(lines: DataFrame, sessions: DataFrame) -> DataFrame:
    """Each receipt line with each grading session of its lot; of streams or tables."""
    return (lines.select("grn_item_id", "plant_lot_number", "quantity")
            .join(sessions.select("session_id", "lot_name", "crate_weight"), F.col("plant_lot_number") == F.col("lot_name"))
            .select("grn_item_id", "session_id", "plant_lot_number", "quantity", "crate_weight"))


def session_sums(readings: DataFrame) -> DataFrame:
    """Weight and number of weighed crate readings per grading session."""
    return readings.groupBy("session_id").agg(F.sum(exact("weight")).alias("weight"), F.count("crates").alias("readings"))


def start_yield(spark: SparkSession, folder: str, run: str, files_per_batch: int | None = None) -> list[StreamingQuery]:
    """Take in what has arrived in ``folder`` since the last start with the same ``run``."""
    def save(changed: DataFrame, batch: int) -> None:
        # A batch that is repeated after a stop adds the same sums again, with the same number.
        changed.withColumn("batch", F.lit(batch)).write.mode("append").parquet(f"{run}/sums")

    def stream(name: str) -> DataFrame:
        return read_table_stream(spark, folder, name, files_per_batch)

    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:  # the queries keep the settings they start with
        pairs = (graded_lines(stream("grn_items"), stream("pp_grading")).writeStream.format("parquet").outputMode("append")
                 .option("path", f"{run}/pairs").option("checkpointLocation", f"{run}/checkpoint-pairs"))
        sums = (session_sums(stream("pp_grading_readings")).writeStream.outputMode("update").foreachBatch(save)
                .option("checkpointLocation", f"{run}/checkpoint-sums"))
        return [writer.trigger(availableNow=True).start() for writer in (pairs, sums)]
    finally:
        spark.conf.set(STATE_STORE, before)


def current_yield(spark: SparkSession, run: str) -> DataFrame:
    """The yield of every receipt line and grading session by what has arrived so far."""
    newest = F.max_by(F.struct(*SUMS), "batch").alias("newest")
    sums = (spark.read.schema("session_id long, weight decimal(32,6), readings long, batch long").parquet(f"{run}/sums")
            .groupBy("session_id").agg(newest).select("session_id", "newest.*"))
    net = F.col("weight") - exact("crate_weight") * F.col("readings")
    return spark.read.schema(PAIRS).parquet(f"{run}/pairs").join(sums, "session_id", "left").select(
        "grn_item_id", "session_id", "plant_lot_number", F.floor(net).cast("long").alias("hl_weight"),
        percent(net.cast("double"), "quantity").alias("grading_yield"))
