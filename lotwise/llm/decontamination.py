"""Finds passages of benchmark items inside training documents.

Documents are read in shards. Each shard gets a suffix array over its words, in
which the window of words at the start of every item suffix is binary-searched, each
distinct one once. That yields all places that share a window with an item. Documents
and items that do are then sorted together by their whole suffixes, where the longest
verbatim match of a place stands next to it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.llm.texts import WORD_BYTES, column, encoded, row_key, slices, whole_row
from lotwise.session import fresh_dir

FOUND = ("n_words long, hit array<int>, items array<string>, "
         "longest_words int, longest_start int, longest_item string")
# Characters of item text held by the workers at once; more items mean more such blocks.
BLOCK_CHARS = 8 << 20


class ItemSuffixes:
    """The words of some items, numbered from 1, and the distinct windows that their suffixes begin with.

    ``owner`` lists the items of window i from ``owned[i]`` to ``owned[i + 1]``.
    """

    def __init__(self, items: list[tuple[str | None, str]], window: int):
        self.vocabulary: dict[bytes, int] = {}
        self.names, self.window = [name for name, _ in items], window
        self.held, seen = [], {}
        flat, start, need, owners = [], [], [], []
        for k, (_, text) in enumerate(items):
            words = np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1)
                              for w in text.encode().translate(WORD_BYTES).split()], np.int32)
            length = min(window, len(words))
            for at in range(len(words) - length + 1 if length else 0):
                number = seen.setdefault(words[at:at + length].tobytes(), len(start))
                if number == len(start):
                    start.append(len(flat) + at)
                    need.append(length)
                    owners.append([])
                if not owners[number] or owners[number][-1] != k:
                    owners[number].append(k)
            flat += words.tolist()
            self.held.append(words)
        self.words, self.start, self.need = np.array(flat, np.int32), np.array(start, np.int64), np.array(need, np.int64)
        self.owner = np.array([k for own in owners for k in own], np.int64)
        self.owned = np.cumsum([0, *map(len, owners)])


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``words`` sorted by the ``depth`` words from there on, by doubling."""
    rank, step = words.astype(np.int64), 1
    order = np.argsort(rank, kind="stable")
    while step < depth:
        after = np.zeros_like(rank)
        after[:-step] = rank[step:] + 1
        pair = rank * (rank.max(initial=0) + 2) + after
        order = np.argsort(pair, kind="stable")
        sorted_pairs = pair[order]
        rank[order] = np.cumsum(np.concatenate(([0], sorted_pairs[1:] != sorted_pairs[:-1])))
        step *= 2
    return order


def search(words: np.ndarray, order: np.ndarray, items: ItemSuffixes) -> tuple[np.ndarray, np.ndarray]:
    """For every item window the range of ``order`` whose suffixes begin with it.

    All are searched together; each further word narrows their ranges by two binary
    searches.
    """
    depth = int(items.need.max(initial=0))
    padded = np.concatenate((words, np.zeros(depth, words.dtype)))
    low = np.zeros(len(items.start), np.int64)
    high = np.full(len(items.start), len(order), np.int64)
    for d in range(depth):
        at = np.flatnonzero((d < items.need) & (low < high))
        wanted, bounds = items.words[items.start[at] + d], []
        for above in (False, True):
            lo, hi = low[at], high[at]
            while (open_ := lo < hi).any():
                middle = (lo + hi) // 2
                seen = padded[order[np.minimum(middle, len(order) - 1)] + d]
                right = open_ & ((seen <= wanted) if above else (seen < wanted))
                lo, hi = np.where(right, middle + 1, lo), np.where(open_ & ~right, middle, hi)
            bounds.append(lo)
        low[at], high[at] = bounds
    return low, high


def _expanded(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every number from low to high of each range, with the range it comes from."""
    sizes = np.maximum(high - low, 0)
    which = np.repeat(np.arange(len(low)), sizes)
    return which, np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + low[which]


def longest_matches(items: list[np.ndarray], docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every place in ``docs`` how many words from there on stand in an item too, which
    of the ``items`` that is, and at which word the place begins.

    All suffixes are sorted together, by doubling; the longest match is with the nearest
    item suffix before or after. How far two suffixes agree follows from their ranks at
    each doubling. Zeros match nothing.
    """
    text = np.concatenate([*[np.append(words, 0) for words in items], docs, [0]]).astype(np.int64)
    border = sum(len(words) + 1 for words in items)
    ends = np.flatnonzero(text == 0)
    text[ends] = -1 - np.arange(len(ends))
    ranks, step = [np.unique(text, return_inverse=True)[1]], 1
    while step < max(map(len, items)):
        after = np.zeros_like(ranks[-1])
        after[:-step] = ranks[-1][step:] + 1
        ranks.append(np.unique(ranks[-1] * (len(text) + 1) + after, return_inverse=True)[1])
        step *= 2
    order = np.argsort(ranks[-1], kind="stable")
    place, is_item = np.arange(len(text)), order < border
    before = np.maximum.accumulate(np.where(is_item, place, -1))
    behind = np.minimum.accumulate(np.where(is_item, place, len(text))[::-1])[::-1]
    at = np.flatnonzero(~is_item)
    best, item = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
    for nearest in (before[at], behind[at]):
        found = (nearest >= 0) & (nearest < len(text))
        a, b = order[at], order[np.clip(nearest, 0, len(text) - 1)]
        length = np.zeros(len(at), np.int64)
        for k in range(len(ranks) - 1, -1, -1):
            same = ranks[k][np.minimum(a + length, len(text) - 1)] == ranks[k][np.minimum(b + length, len(text) - 1)]
            length += np.where(found & same, 1 << k, 0)
        item = np.where(length > best, b, item)
        best = np.maximum(best, length)
    firsts = np.cumsum([0, *[len(words) + 1 for words in items]])
    return best, np.searchsorted(firsts, item, side="right") - 1, order[at] - border


def scan_shard(texts: list[bytes], items: ItemSuffixes) -> pd.DataFrame:
    """One row per text as in ``FOUND``."""
    known, counts = items.vocabulary.get, []
    numbers = []
    for text in texts:
        words = text.translate(WORD_BYTES).split()
        counts.append(len(words))
        numbers.append(np.fromiter(map(known, words, repeat(0)), np.int32, len(words)))
        numbers.append(np.zeros(1, np.int32))  # no match reaches from one document into the next
    words = np.concatenate(numbers) if numbers else np.zeros(0, np.int32)
    first = np.cumsum([0, *(n + 1 for n in counts)])
    # A match is a run of words that items have, so shorter runs need no place in the array.
    edge = np.diff(np.concatenate(([0], words > 0, [0])).astype(np.int8))
    begin, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    long_enough = end - begin >= items.need.min(initial=1 << 30)
    _, kept = _expanded(begin[long_enough], end[long_enough] + 1)
    run_words = words[kept]
    order = suffix_array(run_words, int(items.need.max(initial=0)))
    low, high = search(run_words, order, items) if len(kept) else (np.zeros(0, int),) * 2
    window, place = _expanded(low, high)
    at = kept[order[place]]  # word position in the shard
    out = pd.DataFrame({"n_words": np.array(counts, np.int64), "hit": [[]] * len(texts), "items": [[]] * len(texts),
                        "longest_words": 0, "longest_start": None, "longest_item": None})
    if not len(at):
        return out
    length = items.need[window]
    cover = np.zeros(len(words) + 1, np.int64)
    np.add.at(cover, at, 1)
    np.add.at(cover, at + length, -1)
    covered = np.flatnonzero(np.cumsum(cover))
    hits = np.split(covered, np.searchsorted(covered, first[1:-1]))
    # Each distinct window of a document once, then its items.
    doc = np.searchsorted(first, at, side="right") - 1
    pairs = np.unique(doc * len(items.need) + window)
    pair, entry = _expanded(items.owned[pairs % len(items.need)], items.owned[pairs % len(items.need) + 1])
    owners = np.unique(np.stack((pairs[pair] // len(items.need), items.owner[entry]), 1), axis=0)
    named: dict[int, set[str]] = {}
    for d, o in owners.tolist():
        named.setdefault(d, set()).update([] if items.names[o] is None else [items.names[o]])
    # Matches of whole windows, and those of items that are shorter than one.
    used, hit_docs = np.unique(owners[:, 1]), np.array(sorted(named))
    parts = [words[first[d]:first[d + 1]] for d in hit_docs]
    size, item, where = longest_matches([items.held[o] for o in used], np.concatenate(parts))
    whole = size >= items.window
    _, from_doc = _expanded(first[hit_docs], first[hit_docs + 1])
    short = length < items.window
    found = pd.DataFrame({"at": np.concatenate((from_doc[where[whole]], at[short])),
                          "size": np.concatenate((size[whole], length[short])),
                          "item": np.concatenate((used[item[whole]], items.owner[items.owned[window[short]]]))})
    found["doc"] = np.searchsorted(first, found["at"].to_numpy(), side="right") - 1
    best = found.sort_values(["doc", "size", "at"], ascending=[True, False, True]).drop_duplicates("doc")
    for d, start, n, o in best[["doc", "at", "size", "item"]].itertuples(index=False):
        out.at[d, "hit"] = (hits[d] - first[d]).astype(np.int32)
        out.at[d, "items"] = sorted(named[d])
        out.at[d, "longest_words"] = n
        out.at[d, "longest_start"] = int(start - first[d])
        out.at[d, "longest_item"] = items.names[o]
    return out


def _blocks(benchmark: DataFrame, id_column: str, text_column: str) -> Iterator[list[tuple[str | None, str]]]:
    """Items in blocks of bounded size, streamed through the driver."""
    block, held, sent = [], 0, False
    rows = benchmark.select(column(id_column).cast("string"), column(text_column)).where(column(text_column).isNotNull())
    for name, text in rows.toLocalIterator():
        block.append((name, text))
        held += len(text)
        if held >= BLOCK_CHARS:
            yield block
            block, held, sent = [], 0, True
    if block or not sent:
        yield block


def _scanner(block: Broadcast):
    """The function that searches a text column for the items of one block."""
    @F.pandas_udf(FOUND)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        items = ItemSuffixes(*block.value)
        for texts in batches:
            parts = [scan_shard(encoded(texts.iloc[s]), items) for s in slices(texts, 8 << 20)]
            yield pd.concat(parts, ignore_index=True) if parts else scan_shard([], items)

    return scan.asNondeterministic()


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", item_column: str = "item_id",
                      item_text: str = "text", window: int = 10, id_column: str = "doc_id") -> DataFrame:
    """Every row of ``docs`` as ``row`` with ``found``, what it shares with the items of ``benchmark``.

    ``found`` has ``n_words``; ``hit``, the positions of words inside any shared window of
    ``window`` words; ``items``, the ids of the items with such windows, sorted; the longest
    verbatim match in words, its first word and an item that holds it. An item of
    fewer words is one window; one without words matches nothing, nor does a
    missing text. Items without an id count in ``hit`` only. Words are runs of
    letters and digits, regardless of the case of A-Z.

    Items are read in blocks of bounded size. A benchmark of several blocks is searched
    block by block, each one's matches are stored, and a document's are put together.
    """
    spark, text = benchmark.sparkSession, column(text_column)
    blocks = _blocks(benchmark, item_column, item_text)
    block, following = next(blocks), next(blocks, None)
    if following is None:
        return docs.select(whole_row(docs).alias("row"), _scanner(spark.sparkContext.broadcast((block, window)))(text).alias("found"))
    path, number, key = fresh_dir(spark, "matches"), 0, row_key(id_column, text_column)
    while block is not None:
        shared = spark.sparkContext.broadcast((block, window))
        found = docs.select(key.alias("key"), _scanner(shared)(text).alias("f")).select("key", "f.*")
        # The first block also says how many words each document has.
        found.where("true" if number == 0 else "size(hit) > 0").write.parquet(f"{path}/block={number}")
        shared.destroy()
        block, following, number = following, next(blocks, None), number + 1
    longest = F.max(F.struct("longest_words", (-F.col("longest_start")).alias("start"), "longest_item"))
    merged = spark.read.parquet(path).groupBy("key").agg(
        F.max("n_words").alias("n_words"), F.array_distinct(F.flatten(F.collect_list("hit"))).alias("hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"), longest.alias("longest"))
    merged = merged.select(F.col("key.id").alias("id"), F.col("key.text_hash").alias("text_hash"), F.struct(
        "n_words", "hit", "items", "longest.longest_words", (-F.col("longest.start")).alias("longest_start"),
        "longest.longest_item").alias("found"))
    rows = docs.select(whole_row(docs).alias("row"), key.alias("key"))
    same = F.col("key.id").eqNullSafe(F.col("id")) & F.col("key.text_hash").eqNullSafe(F.col("text_hash"))
    return rows.join(merged, same).select("row", "found")


def without_benchmarks(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", window: int = 10,
                       id_column: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that share no window of words with a benchmark item."""
    found = benchmark_matches(docs, benchmark, text_column, window=window, id_column=id_column)
    return found.where(F.size("found.hit") == 0).select("row.*")
