"""Helpers the text operators share: row keys, checkpoints, batches and words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwise.session import work_dir

# Words are runs of ASCII letters and digits and of any character beyond ASCII;
# A-Z count as a-z. On UTF-8 bytes this is one byte-for-byte translation.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
    for b in range(256))


def column(name: str) -> Column:
    """The column of that exact name, dots and backticks included."""
    return F.col("`" + name.replace("`", "``") + "`")


def whole_row(df: DataFrame) -> Column:
    """All columns of a row as one struct, safe from clashes with added columns."""
    return F.struct(*[column(c) for c in df.columns])


def row_key(id_column: str, text_column: str) -> Column:
    """What identifies a document: its id, rows without one last, and its text.

    Rows that agree in both are repeats of one document.
    """
    return F.struct(column(id_column).isNull().alias("unnamed"), column(id_column).alias("id"),
                    F.xxhash64(column(text_column)).alias("text_hash"))


def settled(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, so that later steps neither
    recompute it nor depend on the executor that made it."""
    work_dir(df.sparkSession)
    return df.checkpoint()


def placed(df: DataFrame, order: list[Column], group: str | None = None) -> DataFrame:
    """``df`` with each row's ``place`` in that order, from 0 within its group, and the
    group's ``total``; without ``group`` all rows are one.

    Rows are sorted over all partitions and counted per partition, so that no task
    holds a whole group, and equal rows may be split between tasks.
    """
    rows = settled(df.withColumn("row_number", F.monotonically_increasing_id()))  # breaks ties
    keys = [*([F.col(group).asc_nulls_first()] if group else []), *order, F.col("row_number")]
    numbered = settled(rows.repartitionByRange(*keys).sortWithinPartitions(*keys)).withColumn(
        "at", F.monotonically_increasing_id())
    member = F.col(group) if group else F.lit(0)
    part = F.shiftright("at", 33)  # the number of the partition
    runs = (numbered.groupBy(member.alias("run_of"), part.alias("run_part"))
            .agg(F.min("at").alias("run_start"), F.count("*").alias("n")))
    whole = Window.partitionBy("run_of")
    before = F.sum("n").over(whole.orderBy("run_part").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")
    runs = runs.withColumn("run_before", before).withColumn("total", F.sum("n").over(whole)).drop("n")
    return numbered.join(runs, (part == F.col("run_part")) & member.eqNullSafe(F.col("run_of"))).select(
        *df.columns, (F.col("run_before") + F.col("at") - F.col("run_start")).alias("place"), "total")


def slices(texts: pd.Series, limit: int = 2 << 20) -> Iterator[slice]:
    """Cut a batch into runs of rows of about ``limit`` characters (one row at least)."""
    start, held = 0, 0
    for i, text in enumerate(texts):
        held += len(text) if text else 0
        if held >= limit:
            yield slice(start, i + 1)
            start, held = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


def groups(frames: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Runs of rows with equal keys from sorted batches, a run across batches as one."""
    rest: list[pd.DataFrame] = []
    for frame in frames:
        if not len(frame):
            continue
        values = frame[keys].to_numpy()
        cuts = [0, *(np.flatnonzero((values[1:] != values[:-1]).any(1)) + 1), len(frame)]
        if rest and (rest[-1][keys].to_numpy()[-1] != values[0]).any():
            yield pd.concat(rest)
            rest = []
        for a, b in zip(cuts[:-2], cuts[1:-1]):
            yield pd.concat([*rest, frame.iloc[a:b]])
            rest = []
        rest.append(frame.iloc[cuts[-2]:])
    if rest:
        yield pd.concat(rest)


def encoded(texts: pd.Series) -> list[bytes]:
    """UTF-8 bytes of each text; a missing text is empty."""
    return [text.encode() if text else b"" for text in texts]


_BASE, _SEGMENT = np.uint64(0x9E3779B97F4A7C15), 1 << 20
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, ``n`` at least."""
    if len(_powers["up"]) < n:
        for name, base in (("up", int(_BASE)), ("down", pow(int(_BASE), -1, 1 << 64))):
            table = np.full(n, base, np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table)
    return _powers["up"], _powers["down"]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all their bits depend on each other."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of ``texts`` in order, and each text's word count.

    The hash of a word is a polynomial in its bytes, taken from running sums over
    the whole batch, so no Python object is made per word.
    """
    blob = b" ".join([*texts, b""]).translate(WORD_BYTES)
    hashes, starts_at, at = [], [], 0
    while at < len(blob):
        end = at + _SEGMENT
        if end < len(blob):
            cut = blob.rfind(b" ", at, end)
            end = (cut if cut > at else blob.find(b" ", end)) + 1
        part = np.frombuffer(blob, np.uint8, min(end, len(blob)) - at, at)
        up, down = _power_tables(len(part) + 1)
        edge = np.diff(np.concatenate(([0], part != 32, [0])).astype(np.int8))
        first, last = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        sums = np.concatenate(([np.uint64(0)], np.cumsum(part * up[:len(part)], dtype=np.uint64)))
        hashes.append(mixed((sums[last] - sums[first]) * down[first]))
        starts_at.append(first + at)
        at = end
    ends = np.cumsum([len(t) + 1 for t in texts])
    starts = np.concatenate(starts_at) if starts_at else np.empty(0, np.int64)
    before = np.searchsorted(starts, ends)
    return (np.concatenate(hashes) if hashes else np.empty(0, np.uint64),
            np.diff(np.concatenate(([0], before))))
