"""Keeps cartons and packed weight per production unit and hour up to date.

The stream remembers every carton it has counted, however long ago, so a repeated
delivery changes nothing and late cartons still count in their own hour. That
memory grows with the cartons; it lies in RocksDB on the executors' disks and is
saved with the stream's checkpoint. Every batch appends the hours it changed with
its batch number; the newest row of an hour is the valid one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lotwise.streaming.scoring import read_table_stream

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
FIGURES = ("cartons", "weight", "light_cartons")


def hourly_output(readings: DataFrame) -> DataFrame:
    """Cartons, their weight and those under their limit, per unit and hour.

    Readings that agree in every column are one carton."""
    # Cut without a time zone, whose clock changes would move an hour.
    hour = F.expr("created_at - make_dt_interval(0, 0, minute(created_at), extract(second from created_at))")
    return (readings.dropDuplicates().groupBy("unit_id", hour.alias("hour"))
            .agg(F.count("*").alias("cartons"), F.sum("weight").alias("weight"),
                 F.count_if(F.col("weight") < F.col("weight_limit")).alias("light_cartons")))


def start_output(spark: SparkSession, folder: str, run: str, files_per_batch: int | None = None) -> StreamingQuery:
    """Count the cartons that have arrived in ``folder`` since the last start with the same ``run``."""
    def save(changed: DataFrame, batch: int) -> None:
        # A batch that is repeated after a stop adds the same rows again, with the same number.
        changed.withColumn("batch", F.lit(batch)).write.mode("append").parquet(f"{run}/hours")

    readings = read_table_stream(spark, folder, "pp_packing_master_readings", files_per_batch)
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:  # the query keeps the settings it starts with
        return (hourly_output(readings).writeStream.outputMode("update").foreachBatch(save)
                .option("checkpointLocation", f"{run}/checkpoint").trigger(availableNow=True).start())
    finally:
        spark.conf.set(STATE_STORE, before)


def current_output(spark: SparkSession, run: str) -> DataFrame:
    """The valid row of every unit and hour."""
    newest = F.max_by(F.struct(*FIGURES), "batch").alias("newest")
    return spark.read.parquet(f"{run}/hours").groupBy("unit_id", "hour").agg(newest).select("unit_id", "hour", "newest.*")
