"""Sinks: CSV and JSON reports, the thresholds table and the ranking history.

Every writer writes to a folder the caller names. The ranking history is an
append-only table of snapshots: a snapshot becomes visible only once a small
commit record names it, so a run that stops half-way leaves nothing a reader
sees, and re-running the same snapshot id after it committed does not add it
twice. Nothing is ever deleted.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def write_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as CSV files with a header row into a new folder ``path``."""
    df.write.mode("errorifexists").option("header", True).csv(path)
    return path


def read_csv_report(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a CSV report written by :func:`write_csv`; with ``schema`` (a
    ``StructType`` or DDL string) the columns get their types, otherwise text."""
    reader = spark.read.option("header", True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def append_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 1000,
                properties: dict | None = None) -> None:
    """Append rows to a database table over JDBC, ``batch_size`` rows per
    statement batch; each partition commits its rows in one transaction."""
    writer = (df.write.format("jdbc").option("url", url).option("dbtable", table)
              .option("batchsize", batch_size).option("isolationLevel", "READ_COMMITTED"))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.mode("append").save()


def as_records(df: DataFrame) -> DataFrame:
    """Records for JSON: timestamps and dates as text, NaN and infinities as NULL."""
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        kind = field.dataType.typeName()
        if kind in ("timestamp", "timestamp_ntz"):
            # Cut from the text form, which keeps clock times that the session's zone skips.
            text = c.cast("string")
            c = F.concat(F.substring(text, 1, 10), F.lit("T"), F.substring(text, 12, 8), F.lit("."),
                         F.rpad(F.substring(text, 21, 6), 6, "0"))
        elif kind == "date":
            c = F.date_format(c, "yyyy-MM-dd")
        elif kind in ("double", "float"):
            c = F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(None)).otherwise(c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def write_records(df: DataFrame, path: str) -> str:
    """Write JSON lines (NULL fields kept) into a new folder ``path``."""
    as_records(df).write.mode("errorifexists").option("ignoreNullFields", False).json(path)
    return path


def write_table(df: DataFrame, path: str) -> str:
    """Write a Parquet table into a new folder ``path``."""
    df.write.mode("errorifexists").parquet(path)
    return path


def write_version(df: DataFrame, base: str) -> DataFrame:
    """Make ``df`` the current version of the table at ``base``.

    Each version goes to its own folder and becomes current through a commit
    record written after it, so earlier versions are never deleted and a run
    that stops half-way leaves the previous version current. Returns the rows
    of the new version.
    """
    version = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
    return append_snapshot(df, base, version)


def read_latest(spark: SparkSession, base: str) -> DataFrame:
    """The current (most recently committed) version of a table written by
    :func:`write_version`."""
    done = _commits(spark, base)
    if done is None:
        raise FileNotFoundError(f"no committed version under {base}")
    latest = done.orderBy(F.col("committed_at").desc(), F.col("snapshot").desc()).first()
    return read_snapshot(spark, base, latest["snapshot"])


def _commits(spark: SparkSession, history: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{history}/_commits")
    except AnalysisException:
        return None


def append_snapshot(df: DataFrame, history: str, snapshot_id: str) -> DataFrame:
    """Append ``df`` to the history as snapshot ``snapshot_id``; return its rows.

    The rows go to a fresh attempt folder; once they are written, one commit
    record (a single small file) makes the attempt visible. If the snapshot id
    is already committed, nothing is written and the committed rows are
    returned.
    """
    spark = df.sparkSession
    done = _commits(spark, history)
    if done is not None and done.where(F.col("snapshot") == snapshot_id).limit(1).count():
        return read_snapshot(spark, history, snapshot_id)
    attempt = uuid.uuid4().hex
    folder = f"{history}/snapshot={snapshot_id}/attempt={attempt}"
    df.write.mode("errorifexists").parquet(folder)
    record = spark.createDataFrame(
        [(snapshot_id, attempt, _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None))],
        "snapshot string, attempt string, committed_at timestamp_ntz")
    record.coalesce(1).write.mode("append").parquet(f"{history}/_commits")
    return read_snapshot(spark, history, snapshot_id)


def read_history(spark: SparkSession, history: str) -> DataFrame:
    """All committed snapshots, each with its ``snapshot`` id column.

    Only the first committed attempt of a snapshot id counts.
    """
    done = _commits(spark, history)
    if done is None:
        raise FileNotFoundError(f"no committed snapshot under {history}")
    first = (done.groupBy("snapshot")
             .agg(F.min_by("attempt", F.struct("committed_at", "attempt")).alias("attempt")))
    data = spark.read.option("basePath", history).parquet(f"{history}/snapshot=*/attempt=*")
    return data.join(F.broadcast(first), ["snapshot", "attempt"], "left_semi").drop("attempt")


def read_snapshot(spark: SparkSession, history: str, snapshot_id: str) -> DataFrame:
    return read_history(spark, history).where(F.col("snapshot") == snapshot_id).drop("snapshot")
