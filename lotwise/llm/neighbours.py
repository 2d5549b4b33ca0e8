"""Finds nearest neighbours through one-bit codes of randomly rotated vectors.

A vector of length 1 is rotated at random, and only the sign of each coordinate is
kept, as a packed bit. Divided by a correction scalar, the product of a query with
those signs estimates their cosine without bias, and the error has a known spread.
Vectors whose estimate, plus that error, reaches the best found so far are compared
exactly; the others are left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lotwise.llm.texts import column
from lotwise.session import fresh_dir

# Bits of a code for each coordinate: more bits, narrower errors.
BITS = 2
# Width of the error bound in standard deviations. A vector is missed if its estimate is further off.
CONFIDENCE = 3.0
# Numbers of all queries that are held by the workers at once.
BLOCK_NUMBERS = 1 << 19
# Queries and vectors compared in one piece, pairs compared exactly at once.
TILE, PAIRS = 512, 1 << 15


@cache
def rotation(size: int) -> np.ndarray:
    """Orthonormal rows that spread vectors of ``size`` numbers over ``BITS`` times as many, the same on every machine."""
    wide = -(-size * BITS // 8) * 8
    return np.linalg.qr(np.random.default_rng(size).standard_normal((wide, wide)))[0][:size].astype(np.float32)


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors divided by their lengths. Scaling by a power of two first is exact and keeps squares finite."""
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(1, keepdims=True))[1])
    return scaled / np.sqrt((scaled * scaled).sum(1, keepdims=True))


def codes(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed signs of each rotated vector, and the vector's product with its own code."""
    turned = unit(vectors).astype(np.float32) @ rotation(vectors.shape[1])
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(1) / np.sqrt(turned.shape[1], dtype=np.float32)


def estimates(queries: np.ndarray, bits: np.ndarray, fit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated cosines of queries of length 1 with coded vectors, and each vector's error bound."""
    turned = queries.astype(np.float32) @ rotation(queries.shape[1])
    signs = np.unpackbits(bits, axis=1).astype(np.float32) * 2 - 1
    wide = signs.shape[1]
    error = CONFIDENCE * np.sqrt(np.maximum(1 - fit * fit, 0) / (fit * fit * max(wide - 1, 1)))
    return (turned @ signs.T) / (fit * np.sqrt(wide, dtype=np.float32)), error + np.float32(1e-5)


class Nearest:
    """The ``k`` best matches so far of some queries with vectors of one size."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, unit(queries), k
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)
        self.scores = np.full((len(ids), k), -np.inf)

    def _compare(self, query: np.ndarray, vector: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Take pairs of queries and vectors into the best matches, by their exact cosines."""
        other = self.ids[query] != ids[vector]
        query, vector = query[other], vector[other]
        for at in range(0, len(query), PAIRS):
            q, v = query[at:at + PAIRS], vector[at:at + PAIRS]
            score = np.einsum("ij,ij->i", self.queries[q], vectors[v])
            which, of = np.unique(q, return_inverse=True)
            of = np.concatenate((np.repeat(np.arange(len(which)), self.k), of))
            score = np.concatenate((self.scores[which].ravel(), score))
            found = np.concatenate((self.found[which].ravel(), ids[v]))
            order = np.lexsort((found, -score, of))
            first = np.searchsorted(of[order], np.arange(len(which)))
            best = order[first[:, None] + np.arange(self.k)]
            self.scores[which], self.found[which] = score[best], found[best]

    def add(self, ids: np.ndarray, vectors: np.ndarray, bits: np.ndarray, fit: np.ndarray) -> None:
        """Search some more vectors."""
        # Of equal vectors only those with the smallest ids can be among the best; one more
        # than wanted, as a query may be one of them.
        order = np.lexsort((ids, *vectors.T))
        same = np.concatenate(([False], (vectors[order[1:]] == vectors[order[:-1]]).all(1)))
        place = np.arange(len(order)) - np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))
        kept = order[place <= self.k]
        ids, vectors, bits, fit = ids[kept], unit(vectors[kept]), bits[kept], fit[kept]
        for at in range(0, len(self.ids), TILE):
            tile = slice(at, at + TILE)
            near, error = estimates(self.queries[tile], bits, fit)
            upper = near + error
            if len(ids) > self.k:  # the likeliest ones first, so that most others need no comparison
                likely = np.argpartition(-near, self.k, axis=1)[:, :self.k + 1]
                np.put_along_axis(upper, likely, -np.inf, axis=1)
                self._compare(at + np.repeat(np.arange(len(near)), self.k + 1), likely.ravel(), ids, vectors)
            query, vector = np.nonzero(upper >= self.scores[tile, -1:])
            self._compare(query + at, vector, ids, vectors)

    def matches(self) -> pd.DataFrame:
        """All matches found, as query_id, vec_id and score."""
        held = np.isfinite(self.scores)
        return pd.DataFrame({"query_id": np.repeat(self.ids, held.sum(1)), "vec_id": self.found[held], "score": self.scores[held]})


def _usable(vector: Column) -> Column:
    """Vectors that have a direction."""
    return (F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
            & F.exists(vector, lambda x: x != 0))


def _coded(batches: pd.Series) -> pd.DataFrame:
    out = pd.DataFrame({"bits": [b""] * len(batches), "fit": np.zeros(len(batches), np.float32)})
    sizes = batches.map(len)
    for size in sizes.unique():
        at = np.flatnonzero(sizes == size)
        bits, fit = codes(np.stack(batches.iloc[at].to_numpy()))
        out.loc[at, "bits"] = pd.Series([b.tobytes() for b in bits], index=at, dtype=object)
        out.loc[at, "fit"] = fit
    return out


def write_index(vectors: DataFrame, path: str, id_column: str = "vec_id", vector_column: str = "embedding") -> None:
    """Store the ids, vectors and codes of all usable rows in a new folder."""
    rows = vectors.select(column(id_column).cast("long").alias("id"), column(vector_column).cast("array<double>").alias("vector"))
    (rows.where(F.col("id").isNotNull() & _usable(F.col("vector")))
     .withColumn("code", F.pandas_udf(_coded, "bits binary, fit float")("vector")).write.parquet(path))


def _searcher(block: Broadcast, k: int):
    """The function that finds the best matches of a block of queries in each partition."""
    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best: dict[int, Nearest] = {}
        for size in {len(v) for _, v in block.value}:
            own = [(i, v) for i, v in block.value if len(v) == size]
            best[size] = Nearest(np.array([i for i, _ in own], np.int64), np.array([v for _, v in own], float), k)
        for frame in frames:
            sizes = frame["vector"].map(len)
            for size in set(sizes) & set(best):
                part = frame[sizes == size]
                best[size].add(part["id"].to_numpy(np.int64), np.stack(part["vector"].to_numpy()),
                               np.frombuffer(b"".join(part["bits"]), np.uint8).reshape(len(part), -1), part["fit"].to_numpy())
        yield from (b.matches() for b in best.values())

    return search


def nearest(vectors: DataFrame, queries: Column, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding",
            path: str | None = None) -> DataFrame:
    """The ``k`` rows whose vectors have the largest cosine with each query's, as
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the exact cosine.

    ``queries`` is a condition on the id, named ``id``. All other rows are candidates;
    of equal scores the smaller id comes first. Rows without an id, and vectors that
    are missing, all zero or hold missing or infinite numbers take no part; vectors
    of another size than the query's are no candidates. Of queries that repeat an id
    the smallest vector counts.

    The codes are stored under ``path``, a new folder, by default in the shared work
    folder. Queries are read in blocks of a bounded size; every block is compared
    with all rows where these lie.
    """
    spark = vectors.sparkSession
    path = path or fresh_dir(spark, "neighbours")
    write_index(vectors, f"{path}/index", id_column, vector_column)
    index = spark.read.parquet(f"{path}/index")
    asked, block, held, blocks = index.where(queries).groupBy("id").agg(F.min("vector").alias("vector")), [], 0, 0

    def search() -> None:
        shared = spark.sparkContext.broadcast(block)
        (index.select("id", "vector", "code.*").mapInPandas(_searcher(shared, k), "query_id long, vec_id long, score double")
         .write.parquet(f"{path}/matches/block={blocks}"))
        shared.destroy()

    for row in asked.toLocalIterator():
        block.append((row["id"], row["vector"]))
        held += len(row["vector"])
        if held >= BLOCK_NUMBERS:
            search()
            block, held, blocks = [], 0, blocks + 1
    if block or not blocks:
        search()
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    found = spark.read.schema("query_id long, vec_id long, score double").parquet(f"{path}/matches/block=*")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
