"""SentencePiece encoding that keeps track of where each piece comes from.

The model's compiled character map normalises the text by longest prefixes and
records the source of every character. Pieces are projected through that record
to byte spans of the original text.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.llm.character_map import SPACE, CharacterMap
from lotwise.llm.texts import column, slices, whole_row

ENCODED = "ids binary, ends binary, decoded string"


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """A small file's content from the driver's disk or any storage that Spark reads."""
    if "://" not in path:
        with open(path, "rb") as file:
            return file.read()
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()["content"])


def default_model(name: str) -> str:
    """A file of the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class PieceEncoder:
    """One model with the ids of the text parts seen lately."""

    KEPT = 200_000

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.map = CharacterMap(model)
        pieces = [self.library.id_to_piece(i) for i in range(self.library.get_piece_size())]
        self.is_byte = np.array([self.library.is_byte(i) for i in range(len(pieces))])
        value = np.array([int(p[1:-1], 16) if b else 0 for p, b in zip(pieces, self.is_byte)])
        self.continues = self.is_byte & (value >= 0x80) & (value < 0xC0)
        hidden = [self.library.is_control(i) for i in range(len(pieces))]
        self.length = np.array([0 if h else len(p) for p, h in zip(pieces, hidden)])
        # Where no piece joins a word to the next, words can be encoded one by one.
        by_word = not any(SPACE in p.lstrip(SPACE) for p in pieces)
        self.part = re.compile(f"{SPACE}+[^{SPACE}]*") if by_word and self._plain() else None
        self.seen: dict[str, bytes] = {}

    def _plain(self) -> bool:
        """Whether normalising only marks spaces, so that a part may be encoded from its marked form."""
        sample = "a éﬁ½  Ａ①é \t\n"
        return self.map.normalise(sample)[0] == SPACE + sample.replace(" ", SPACE)

    def ids(self, normalised: str, text: str) -> np.ndarray:
        """Piece ids of a text, as the library's ``encode`` gives them."""
        if self.part is None:
            return np.array(self.library.encode(text), np.uint32)
        parts = self.part.findall(normalised)
        new = [p for p in dict.fromkeys(parts) if p not in self.seen]
        if new:
            if len(self.seen) > self.KEPT:
                self.seen.clear()
                new = list(dict.fromkeys(parts))
            # The library puts one mark in front by itself; it has no text for a mark alone.
            for part, ids in zip(new, self.library.encode([p[1:] for p in new], num_threads=1)):
                self.seen[part] = array("I", ids if len(part) > 1 else [self.library.piece_to_id(SPACE)]).tobytes()
        return np.frombuffer(b"".join([self.seen[p] for p in parts]), np.uint32)

    def ends(self, ids: np.ndarray, source: np.ndarray, text: str) -> np.ndarray:
        """The end of each piece as a byte position in the original text.

        A piece starts where the one before ends. Bytes of one character end where
        it starts, but for the last.
        """
        last = np.ones(len(ids), bool)
        last[:-1] = ~self.continues[ids[1:]]
        length = np.where(self.is_byte[ids], last, self.length[ids])
        data = np.frombuffer(text.encode(), np.uint8)
        byte_at = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        return byte_at[source[np.cumsum(length)]].astype(np.uint32)

    def encode(self, texts: list[str]) -> pd.DataFrame:
        """Ids, piece ends and decoded text of each text, with begin and end ids."""
        rows, begin, end = [], self.library.bos_id(), self.library.eos_id()
        for text in texts:
            normalised, source = self.map.normalise(text)
            inner = self.ids(normalised, text)
            ends = self.ends(inner, source, text) if len(inner) else np.empty(0, np.uint32)
            size = len(text.encode())
            rows.append((np.concatenate(([begin], inner, [end])).astype("<u4"),
                         np.concatenate(([0], ends, [size])).astype("<u4")))
        decoded = self.library.decode([ids.tolist() for ids, _ in rows], num_threads=1) if rows else []
        return pd.DataFrame({"ids": [i.tobytes() for i, _ in rows], "ends": [e.tobytes() for _, e in rows],
                             "decoded": decoded})


def encode_pieces(docs: DataFrame, model_path: str | None = None, text_column: str = "text") -> DataFrame:
    """Every row of ``docs`` as ``row`` with ``encoded``, a struct of ``ids`` and ``ends``
    (little-endian unsigned 32-bit numbers) and the ``decoded`` text.

    ``ids`` start with the begin id and stop with the end id. Piece i covers the
    original bytes from ``ends[i - 1]`` to ``ends[i]``. A missing text is empty. The
    default model is ``piece_bpe_32k.model`` in the tokenizer folder.
    """
    spark = docs.sparkSession
    model = spark.sparkContext.broadcast(read_bytes(spark, model_path or default_model("piece_bpe_32k.model")))

    @F.pandas_udf(ENCODED)
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = PieceEncoder(model.value)
        for texts in batches:
            parts = [encoder.encode(texts.iloc[s].fillna("").tolist()) for s in slices(texts)]
            yield pd.concat(parts, ignore_index=True) if parts else encoder.encode([])

    return docs.select(whole_row(docs).alias("row"), encode.asNondeterministic()(column(text_column)).alias("encoded"))
