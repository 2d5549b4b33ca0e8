"""Packs tokenised documents into rows of equal length for training.

Documents are cut into pieces of at most one row, without losing a token, and the
pieces are put, longest first, into the row that they fill best. A segment tree
over the free places finds that row. The id matrices are stored in the shared
work folder and read back as rows.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from lotwise.llm.pieces import default_model, read_bytes
from lotwise.llm.texts import column
from lotwise.session import fresh_dir

# How this kind of vocabulary splits a text before it merges bytes.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
PACKED = ("ids binary, n_tokens int, cumulative_lengths array<int>, position_resets array<int>, "
          "doc_ids array<bigint>, doc_offsets array<int>")
# A stored matrix: the ids of all its rows in one piece, and one entry a row in the other columns.
STORED = ("ids binary, n_tokens array<int>, cumulative_lengths array<array<int>>, position_resets array<array<int>>, "
          "doc_ids array<array<bigint>>, doc_offsets array<array<int>>")
# Tokens that are packed together, about.
MATRIX_TOKENS = 1 << 20


class FreePlaces:
    """Rows by their number of free places, with a segment tree over those numbers."""

    def __init__(self, length: int):
        self.base = 1 << length.bit_length()
        self.held = [0] * (2 * self.base)  # rows below each node
        self.rows: list[list[int]] = [[] for _ in range(length + 1)]

    def _change(self, free: int, by: int) -> None:
        node = free + self.base
        while node:
            self.held[node] += by
            node //= 2

    def add(self, row: int, free: int) -> None:
        self.rows[free].append(row)
        self._change(free, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the row with the fewest free places that still holds
        ``size``, with that number; None if no row does."""
        node = size + self.base
        if not self.held[node]:
            while node > 1 and (node % 2 or not self.held[node + 1]):
                node //= 2
            if node <= 1:
                return None
            node += 1
            while node < self.base:
                node = 2 * node if self.held[2 * node] else 2 * node + 1
        free = node - self.base
        self._change(free, -1)
        return self.rows[free].pop(), free


def pack(sizes: np.ndarray, length: int) -> list[list[int]]:
    """Rows of piece numbers: best fit, longest pieces first. No piece is longer than a row."""
    rows: list[list[int]] = []
    places = FreePlaces(length)
    for piece in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[piece])
        row, free = places.take(size) or (len(rows), length)
        if row == len(rows):
            rows.append([])
        rows[row].append(piece)
        if free > size:
            places.add(row, free - size)
    return rows


Piece = tuple[int | None, int, np.ndarray]  # document, offset in its tokens, ids


def packed_matrix(pieces: list[Piece], length: int, padding: int, last: bool) -> tuple[pd.DataFrame, list[Piece]]:
    """Some pieces as a matrix in the form of ``STORED``, and the pieces left for the next one.

    Best fit leaves one row at most half empty or more; unless this matrix is the
    ``last``, the pieces of that row wait.
    """
    sizes = np.array([len(ids) for _, _, ids in pieces], np.int64)
    rows, rest = pack(sizes, length), []
    if not last:
        rest = [pieces[p] for row in rows if 2 * sizes[row].sum() <= length for p in row]
        rows = [row for row in rows if 2 * sizes[row].sum() > length]
    matrix = np.full((len(rows), length), padding, pieces[0][2].dtype)
    ends = [np.cumsum(sizes[row]).tolist() for row in rows]
    for k, row in enumerate(rows):
        matrix[k, :ends[k][-1]] = np.concatenate([pieces[p][2] for p in row])
    stored = (matrix.tobytes(), [e[-1] for e in ends], [[0, *e] for e in ends], [[0, *e[:-1]] for e in ends],
              [[pieces[p][0] for p in row] for row in rows], [[pieces[p][1] for p in row] for row in rows])
    return pd.DataFrame([stored] if rows else [], columns=["ids", "n_tokens", "cumulative_lengths", "position_resets",
                                                           "doc_ids", "doc_offsets"]), rest


def write_packed(docs: DataFrame, path: str, length: int = 2048, ranks_path: str | None = None,
                 id_column: str = "doc_id", text_column: str = "text") -> None:
    """Store the packed id matrices of ``docs`` in a new folder, in the form of ``STORED``.

    Each task packs the documents it reads, about a million tokens at once, and
    hands what fills no row on to its next matrix.
    """
    spark = docs.sparkSession
    file = spark.sparkContext.broadcast(read_bytes(spark, ranks_path or default_model("byte_bpe_50k.tiktoken")))

    def matrices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file.value.splitlines())}
        library = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        end = max(ranks.values()) + 1
        kind = np.dtype("<u2" if end < 1 << 16 else "<u4")
        pieces, held = [], 0
        for frame in batches:
            for name, text in zip(frame["doc_id"], frame["text"]):
                ids = np.array([*library.encode_ordinary(text or ""), end], kind)
                pieces += [(None if name is None else int(name), at, ids[at:at + length]) for at in range(0, len(ids), length)]
                held += len(ids)
                if held >= MATRIX_TOKENS:
                    matrix, pieces = packed_matrix(pieces, length, end, last=False)
                    held = sum(len(ids) for _, _, ids in pieces)
                    yield matrix
        if pieces:
            yield packed_matrix(pieces, length, end, last=True)[0]

    # As text, ids keep all their digits beside missing ones.
    (docs.select(column(id_column).cast("long").cast("string").alias("doc_id"), column(text_column).alias("text"))
     .mapInPandas(matrices, STORED).write.parquet(path))


def read_packed(spark: SparkSession, path: str) -> DataFrame:
    """The rows of all matrices that :func:`write_packed` stored, in the form of ``PACKED``."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                matrix = batch.slice(k, 1)
                ids, others = matrix.column(0)[0].as_py(), [c.flatten() for c in matrix.columns[1:]]
                width = len(ids) // len(others[0])
                parts = pa.array([ids[at:at + width] for at in range(0, len(ids), width)], pa.binary())
                yield pa.RecordBatch.from_arrays([parts, *others], names=matrix.schema.names)

    return spark.read.schema(STORED).parquet(path).mapInArrow(rows, PACKED)


def pack_documents(docs: DataFrame, length: int = 2048, ranks_path: str | None = None,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Rows of ``length`` token ids, each made of whole segments, stored and read back.

    ``ids`` is one row of the id matrix (little-endian, two bytes an id if the
    vocabulary allows, else four), ``n_tokens`` its length without padding;
    segment i reaches from ``cumulative_lengths[i]`` to ``[i + 1]`` and positions
    restart at ``position_resets``. It comes from document ``doc_ids[i]``, from its
    token ``doc_offsets[i]`` on. Every document ends with the end-of-text token, so
    missing and empty texts have that one; strings of special tokens in a text are
    ordinary text. The default file of merge ranks is ``byte_bpe_50k.tiktoken`` in the
    tokenizer folder; the end-of-text token gets the first id after its own.
    """
    path = fresh_dir(docs.sparkSession, "packed")
    write_packed(docs, path, length, ranks_path, id_column, text_column)
    return read_packed(docs.sparkSession, path)
