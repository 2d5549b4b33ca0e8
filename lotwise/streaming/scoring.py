"""Score stage tables as they arrive, with bounds fitted beforehand in batch.

The stream reads new Parquet files of one table from a folder (with the
table's declared schema), scores every row on its own with the fitted bounds
as literals (a stateless projection, so no state store is involved), and
appends the scored rows to a Parquet sink. The sink's commit log and the
query's checkpoint make the output exactly-once: a stopped stream restarted on
the same checkpoint resumes after the last committed batch, with no lost or
doubled rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lotwise.operators.bounds import Bound
from lotwise.operators.scoring import score_columns
from lotwise.plans import rules as R
from lotwise.plans.anomalies import SCORED_KEYS
from lotwise.plans.stages import with_features
from lotwise.sources.tables import SCHEMAS


def read_table_stream(spark: SparkSession, folder: str, name: str,
                      files_per_batch: int | None = None) -> DataFrame:
    """New files of table ``name`` under ``folder``, as a streaming DataFrame with the
    declared schema: ``{name}.parquet``, a file or a folder of part files, and any
    ``{name}-*.parquet`` that arrive beside it."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder.rstrip('/')}/{name}{{,-*}}.parquet")


def scored_stream(stream: DataFrame, dataset: str, bounds: Sequence[Bound]) -> DataFrame:
    """The per-table scoring projection applied to a stream."""
    mine = [b for b in bounds if b.dataset == dataset]
    return score_columns(with_features(dataset, stream), mine, SCORED_KEYS[dataset],
                         R.features_of(R.TABLE_RULES, dataset))


def start_scoring(spark: SparkSession, folder: str, dataset: str, bounds: Sequence[Bound],
                  sink: str, checkpoint: str, available_now: bool = True,
                  processing_time: str | None = None) -> StreamingQuery:
    """Start the scoring stream; ``available_now`` processes what has arrived
    and stops, otherwise it runs on a ``processing_time`` trigger."""
    scored = scored_stream(read_table_stream(spark, folder, dataset), dataset, bounds)
    writer = (scored.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", sink))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=processing_time or "1 minute"))
    return writer.start()


def run_until_caught_up(spark: SparkSession, folder: str, dataset: str, bounds: Sequence[Bound],
                        sink: str, checkpoint: str) -> DataFrame:
    """Score everything that has arrived, then return the sink as a table."""
    query = start_scoring(spark, folder, dataset, bounds, sink, checkpoint)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"scoring stream failed: {query.exception()}")
    return spark.read.parquet(sink)
