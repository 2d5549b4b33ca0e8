"""Counts tokens under byte-level BPE without building token lists.

Pre-tokens lie one after another in one array of symbols. In every step each of
them applies its own lowest-ranked pair at all its places at once, until no pair
is left anywhere.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from lotwise.llm.pieces import default_model, read_bytes
from lotwise.llm.texts import slices

# Splits text into contractions, words, numbers, marks and white space.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# A single space between two words or marks always starts a pre-token.
PART = re.compile(r" (?<=\S )(?=\S)")
NONE = np.int64(1) << 62


def byte_letters() -> list[str]:
    """The letter that stands for each byte in vocabularies of this kind: printable
    characters for themselves, the others in order from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class BytePairs:
    """A tokenizer file's vocabulary and merge ranks, with the text parts seen lately."""

    KEPT = 400_000

    def __init__(self, tokenizer: bytes):
        spec = json.loads(tokenizer)
        rule = spec["pre_tokenizer"]
        if spec["model"]["type"] != "BPE" or rule["type"] != "ByteLevel" or rule["add_prefix_space"] or spec["normalizer"]:
            raise ValueError("not a byte-level BPE tokenizer without prefix space and normalizer")
        vocabulary = spec["model"]["vocab"]
        self.first = np.array([vocabulary[c] for c in byte_letters()], np.int64)
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        pairs = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in merges], np.int64)
        order = np.argsort(pairs, kind="stable")
        self.pairs, self.ranks = pairs[order], order.astype(np.int64)
        self.results = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        # Their strings inside a text are one token each; where two fit, the first in the file.
        names = [t["content"] for t in spec["added_tokens"]]
        self.special = re.compile("|".join(map(re.escape, names))) if names else None
        self.seen: dict[str | tuple[str], int] = {}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.ranks[at], NONE)

    def merge(self, tokens: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Symbols of all pre-tokens in order, and how many each has."""
        size = np.array([len(t) for t in tokens], np.int64)
        symbol = self.first[np.frombuffer(b"".join(tokens), np.uint8)]
        owner = np.repeat(np.arange(len(tokens)), size)
        rank = np.full(len(symbol), NONE)  # of the pair that starts here
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        rank[inner] = self._rank(symbol[inner], symbol[inner + 1])
        done = []
        while len(symbol):
            start = np.flatnonzero(np.diff(owner, prepend=-1))
            length = np.diff(np.append(start, len(owner)))
            lowest = np.repeat(np.minimum.reduceat(rank, start), length)
            active = lowest < NONE
            if not active.all():
                done.append((owner[~active], symbol[~active]))
                owner, symbol, rank, lowest = owner[active], symbol[active], rank[active], lowest[active]
                if not len(symbol):
                    break
            hit = rank == lowest
            # In a row of equal pairs that overlap, every other one merges, from the left.
            place = np.arange(len(hit))
            row = place - np.maximum.accumulate(np.where(hit & ~np.concatenate(([False], hit[:-1])), place, 0))
            merged = np.flatnonzero(hit & (row % 2 == 0))
            symbol[merged] = self.results[rank[merged]]
            keep = np.ones(len(symbol), bool)
            keep[merged + 1] = False
            changed = np.zeros(len(symbol), bool)
            changed[merged] = True
            owner, symbol, rank, changed = owner[keep], symbol[keep], rank[keep], changed[keep]
            changed[:-1] |= changed[1:]
            at = np.flatnonzero(changed)
            after = np.minimum(at + 1, len(symbol) - 1)
            rank[at] = np.where((after > at) & (owner[after] == owner[at]), self._rank(symbol[at], symbol[after]), NONE)
        if not done:
            return np.empty(0, np.int64), size * 0
        owner, symbol = (np.concatenate(x) for x in zip(*done))
        return symbol[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(tokens))

    def _learn(self, parts: list) -> None:
        """Remember the number of tokens of new parts of texts."""
        pieces = [PRE_TOKEN.findall(p[0] if isinstance(p, tuple) else " " + p) for p in parts]
        number: dict[str, int] = {}
        used = [number.setdefault(t, len(number)) for piece in pieces for t in piece]
        sizes = self.merge([t.encode() for t in number])[1]
        total = np.concatenate(([0], np.cumsum(sizes[used])))
        self.seen.update(zip(parts, np.diff(total[np.cumsum([0, *map(len, pieces)])]).tolist()))

    def counts(self, texts: list[str]) -> list[int]:
        """Number of tokens of each text."""
        if len(self.seen) > self.KEPT:
            self.seen.clear()
        split, specials = [], []
        for text in texts:
            runs = self.special.split(text) if self.special else [text]
            parts: list = []
            for run in filter(None, runs):
                head, *rest = PART.split(run)
                parts.append((head,))  # has no space in front
                parts += rest
            split.append(parts)
            specials.append(len(runs) - 1)
        new = {p for parts in split for p in parts if p not in self.seen}
        if new:
            self._learn(list(new))
        return [sum(map(self.seen.__getitem__, parts)) + n for parts, n in zip(split, specials)]


def token_count(spark: SparkSession, text: Column, tokenizer_path: str | None = None) -> Column:
    """Number of tokens of a text under a byte-level BPE tokenizer file.

    No begin, end or other special tokens are added; their strings inside a text
    count as one token each. A missing or empty text has none. The default file is
    ``byte_bpe_50k.json`` in the tokenizer folder.
    """
    model = spark.sparkContext.broadcast(read_bytes(spark, tokenizer_path or default_model("byte_bpe_50k.json")))

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pairs = BytePairs(model.value)
        for texts in batches:
            found = [n for s in slices(texts) for n in pairs.counts(texts.iloc[s].fillna("").tolist())]
            yield pd.Series(np.array(found, np.int64))

    return count.asNondeterministic()(text)
