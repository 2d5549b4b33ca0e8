"""Draws documents that resemble a target corpus, by importance resampling.

Runs of words are hashed into buckets by their CRC-32. Each text is scanned once,
with its words joined by single spaces, and the running CRC before and after
every word is kept. The CRC of any run of words follows from the two at its ends:
the earlier one, moved on by the length of the run, cancels out, since a CRC is
linear over the field of two elements.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import accumulate
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.llm.texts import WORD_BYTES, column, encoded, placed, settled, slices

FEATURED = "n_words long, buckets binary"


@cache
def _moves(k: int) -> np.ndarray:
    """What each byte of a CRC becomes after 2**k zero bytes: four tables of 256 entries."""
    if k == 0:
        values = np.arange(256, dtype=np.uint32)
        for _ in range(8):
            values = np.where(values & 1, values >> 1 ^ np.uint32(0xEDB88320), values >> 1)
        shifted = np.arange(256, dtype=np.uint32)
        return np.stack([values, shifted, shifted << 8, shifted << 16])
    return moved_once(_moves(k - 1), k - 1)


def moved_once(crc: np.ndarray, k: int) -> np.ndarray:
    """CRCs moved on by 2**k bytes."""
    low, second, third, high = _moves(k)
    return low[crc & 255] ^ second[crc >> 8 & 255] ^ third[crc >> 16 & 255] ^ high[crc >> 24]


def moved(crc: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRCs moved on by as many bytes as ``lengths`` say, one power of two after the other."""
    crc = crc.copy()
    for k in range(int(lengths.max(initial=0)).bit_length()):
        on = np.flatnonzero(lengths >> k & 1)
        crc[on] = moved_once(crc[on], k)
    return crc


def feature_hashes(texts: list[bytes], longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """CRC-32 of every run of 1 to ``longest`` words joined by a space, the number of the
    text that each belongs to, and the word counts of the texts.

    The running CRC goes on from text to text; only runs inside one are taken.
    """
    split = [text.translate(WORD_BYTES).split() for text in texts]
    counts = np.array([len(words) for words in split], np.int64)
    words = [word for part in split for word in part]
    after = np.fromiter(accumulate(words, lambda crc, word: crc32(word, crc32(b" ", crc)), initial=0), np.uint32, len(words) + 1)
    start = moved_once(after[:-1] ^ np.uint32(0xFFFFFFFF), 0) ^ _moves(0)[0][32] ^ np.uint32(0xFFFFFFFF)  # one space on
    ends = np.cumsum([len(word) + 1 for word in words], dtype=np.int64)  # in the joined text
    owner = np.repeat(np.arange(len(texts)), counts)
    last = np.cumsum(counts)[owner] if len(words) else owner
    hashes, owners = [], []
    for n in range(1, longest + 1):
        first = np.flatnonzero(np.arange(len(words)) + n <= last)
        final = first + n - 1
        length = ends[final] - ends[first] + np.fromiter(map(len, words), np.int64, len(words))[first]
        hashes.append(after[final + 1] ^ moved(start[first], length))
        owners.append(owner[first])
    return np.concatenate(hashes), np.concatenate(owners), counts


def _featured(texts: Column, longest: int, n_buckets: int) -> Column:
    """Word count and the bucket of every feature of a text, as unsigned 32-bit numbers."""
    def features(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words, buckets = [], []
            for s in slices(batch):
                hashes, owner, counts = feature_hashes(encoded(batch.iloc[s]), longest)
                found = (hashes % np.uint32(n_buckets)).astype("<u4")[np.argsort(owner, kind="stable")]
                cuts = np.cumsum(np.bincount(owner, minlength=len(counts)))[:-1]
                words += counts.tolist()
                buckets += [part.tobytes() for part in np.split(found, cuts)]
            yield pd.DataFrame({"n_words": words, "buckets": buckets})

    return F.pandas_udf(features, FEATURED).asNondeterministic()(texts)


def bucket_counts(featured: DataFrame, n_buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket. Tasks count their own; only
    one number a bucket reaches the driver."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(n_buckets, np.int64)
        for frame in batches:
            for buckets in frame["buckets"]:
                total += np.bincount(np.frombuffer(buckets, "<u4"), minlength=n_buckets)
        yield pd.DataFrame({"bucket": np.flatnonzero(total), "n": total[total > 0]})

    out = np.zeros(n_buckets, np.int64)
    for r in featured.select("buckets").mapInPandas(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[r["bucket"]] = r["n"]
    return out


def resampled(docs: DataFrame, target: DataFrame, id_column: str = "doc_id", text_column: str = "text",
              target_column: str = "text", longest: int = 1, n_buckets: int = 10_000, percent: int = 10,
              least_words: int = 20, seed: int = 2024) -> DataFrame:
    """Score every row of ``docs`` by how much likelier its words are in ``target``, and draw some.

    Features are the runs of 1 to ``longest`` words, each in one of ``n_buckets``. The
    ``weight`` is the mean of their buckets' gains: 1,000 times the logarithm of how
    much more frequent a bucket is in the target. ``score`` adds Gumbel noise that
    depends on ``seed`` and the id alone, so taking the highest scores draws without
    replacement in proportion to the weights. Of the rows with ``least_words`` or more,
    ``percent`` in a hundred are drawn and have a ``rank`` from 1.

    Returns one row per row: ``id``, ``n_features``, ``weight``, ``score``, ``rank``. A missing
    text has no words, and a text without words has weight 0. Rows without an id
    share one noise and come last among equal scores; equal ones come in any order.
    """
    featured = settled(docs.select(column(id_column).alias("id"), _featured(column(text_column), longest, n_buckets).alias("f"))
                       .select("id", "f.*"))
    own = bucket_counts(featured, n_buckets)
    wanted = bucket_counts(target.select(_featured(column(target_column), longest, n_buckets).alias("f")).select("f.*"), n_buckets)
    gains = np.floor(1000 * np.log((wanted + 1) * float(own.sum() + n_buckets)
                                   / ((own + 1) * float(wanted.sum() + n_buckets)))).astype(np.int64)

    def mean_gain(batches: pd.Series) -> pd.Series:
        found = [np.frombuffer(buckets, "<u4") for buckets in batches]
        return pd.Series([int(gains[b].sum()) // len(b) if len(b) else 0 for b in found], dtype=np.int64)

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(-1000 * F.log(-F.log(chance)))
    scored = settled(featured.select("id", "n_words", (F.octet_length("buckets") / 4).cast("long").alias("n_features"),
                                     F.pandas_udf(mean_gain, "long")("buckets").alias("weight"))
                     .withColumn("score", F.col("weight") + noise))
    long_enough = F.col("n_words") >= least_words
    ranked = placed(scored.where(long_enough), [F.col("score").desc(), F.col("id").asc_nulls_last()])
    rank = F.when(F.col("place") < F.floor(percent * F.col("total") / 100), F.col("place") + 1)
    names = ("id", "n_features", "weight", "score")
    return ranked.select(*names, rank.alias("rank")).union(
        scored.where(~long_enough).select(*names, F.lit(None).cast("long").alias("rank")))
