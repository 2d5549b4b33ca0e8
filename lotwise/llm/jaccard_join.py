"""Joins documents whose sets of five-word shingles have a high Jaccard similarity.

Candidates come from a MinHash LSH forest: each of its trees sorts documents into
a prefix trie of their signatures, and documents that meet in a node are
candidates. The matched prefix starts at full depth and is shortened, hash by
hash, until pairs at the similarity threshold are found with the target recall.
All candidates of a node are then compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.llm.components import components
from lotwise.llm.texts import column, encoded, groups, mixed, row_key, settled, slices, whole_row, word_hashes

SHINGLE = 5
TREES, DEPTH, RECALL = 20, 12, 0.999
# Members of a trie node, and shingles of them all, that are compared in one piece;
# larger nodes are cut into such blocks.
BLOCK, BLOCK_SHINGLES = 400, 4_000_000


def prefix_length(threshold: float, recall: float = RECALL, trees: int = TREES, depth: int = DEPTH) -> int:
    """The longest prefix at which a pair at the threshold meets in some tree with
    the target recall. Shorter prefixes find all that longer ones do, and more."""
    length = depth
    while length > 1 and 1 - (1 - threshold ** length) ** trees < recall:
        length -= 1
    return length


def shingles(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingle hashes of all texts in order, each text's number of them, and 16
    bytes per text that are equal for equal sequences of words.

    A text of one to four words has one shingle, of all its words.
    """
    words, counts = word_hashes(texts)
    first = np.cumsum(counts) - counts
    owner = np.repeat(np.arange(len(counts)), counts)
    place = (np.arange(len(words)) - first[owner]).astype(np.uint64)
    sums = [np.bincount(owner[:0], minlength=len(counts)).astype(np.uint64) for _ in range(2)]
    filled = np.flatnonzero(counts)
    for k, total in enumerate(sums):
        if len(words):
            total[filled] = np.add.reduceat(mixed(words + (place + np.uint64(k + 1)) * np.uint64(0xD6E8FEB86659FD93)),
                                            first[filled])
    sizes = np.where(counts >= SHINGLE, counts - SHINGLE + 1, np.minimum(counts, 1))
    start = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(first, sizes)
    padded = np.concatenate((words, np.zeros(SHINGLE, np.uint64)))
    last = np.repeat(first + counts, sizes)
    out = np.zeros(len(start), np.uint64)
    for k in range(SHINGLE):
        out = mixed(out + np.where(start + k < last, padded[start + k], np.uint64(0)) + np.uint64(k))
    return out, sizes, np.stack(sums, 1)


def _sketcher(threshold: float):
    length = prefix_length(threshold)
    factors = np.random.default_rng(11).integers(1, 1 << 63, (TREES, length), np.uint64) * np.uint64(2) + np.uint64(1)

    @F.pandas_udf("content binary, size long, labels array<long>")
    def sketch(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        """A text's content hash, its number of shingles and its node in every tree;
        hash and nodes are null without words."""
        for texts in batches:
            contents, counts, labels = [], [], []
            for s in slices(texts, 1 << 20):
                hashes, sizes, same = shingles(encoded(texts.iloc[s]))
                filled = np.flatnonzero(sizes)
                starts = (np.cumsum(sizes) - sizes)[filled]
                nodes = np.zeros((len(sizes), TREES), np.uint64)
                for t in range(TREES if len(filled) else 0):
                    for factor in factors[t]:
                        nodes[filled, t] = mixed(nodes[filled, t] + np.minimum.reduceat(hashes * factor, starts))
                contents += [same[i].tobytes() if n else None for i, n in enumerate(sizes)]
                labels += [node if n else None for node, n in zip(nodes.view(np.int64), sizes)]
                counts += sizes.tolist()
            yield pd.DataFrame({"content": contents, "size": counts, "labels": labels})

    return sketch.asNondeterministic()


def similar(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which sets have a Jaccard similarity of ``threshold`` or more, as a matrix.

    Common elements are counted by products of membership matrices, over the
    elements that two sets or more have, some thousands at a time.
    """
    size = np.array([len(s) for s in sets], np.int64)
    rows = np.repeat(np.arange(len(sets)), size)
    _, element, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[element] > 1
    rank = np.cumsum(count > 1) - 1
    rows, element = rows[shared], rank[element[shared]]
    order = np.argsort(element, kind="stable")
    rows, element = rows[order], element[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    step = 4096
    for low in range(0, int(element[-1]) + 1 if len(element) else 0, step):
        part = slice(*np.searchsorted(element, (low, low + step)))
        member = np.zeros((len(sets), step), np.float32)
        member[rows[part], element[part] - low] = 1
        common += member @ member.T
    common = common.astype(np.int64)  # exact: counts stay far below 2**24
    return common >= threshold * (size[:, None] + size[None, :] - common) - 1e-9


def _verifier(threshold: float):
    def verify(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Links of each member of a tile and one link towards its group's first member."""
        for tile in groups(frames, ["tree", "node", "low", "high"]):
            tile = tile.drop_duplicates("content").reset_index(drop=True)
            tree, low, high = (int(tile.at[0, c]) for c in ("tree", "low", "high"))
            link = similar([np.frombuffer(s, np.uint64) for s in tile["shingles"]], threshold)
            block, labels = tile["block"].to_numpy(), np.stack(tile["labels"].to_numpy())
            if low != high:  # pairs inside one block have a tile of their own
                link &= block[:, None] != block[None, :]
            np.fill_diagonal(link, False)
            # A pair that met in an earlier tree was counted there.
            new = link.copy()
            for t in range(tree):
                new &= labels[:, None, t] != labels[None, :, t]
            group = np.arange(len(tile))
            while True:
                lower = np.minimum(group, np.where(link, group[None, :], len(tile)).min(1))
                if (lower == group).all():
                    break
                group = lower
            linked = link.any(1)
            if linked.any():
                yield pd.DataFrame({"content": tile["content"][linked], "n_links": new.sum(1)[linked],
                                    "other": tile["content"].to_numpy()[group[linked]]})

    return verify


def shingle_sets(texts: pd.Series) -> pd.Series:
    """The distinct shingles of each text as sorted 64-bit numbers."""
    out = []
    for s in slices(texts, 1 << 20):
        hashes, sizes, _ = shingles(encoded(texts.iloc[s]))
        out += [np.unique(part).tobytes() for part in np.split(hashes, np.cumsum(sizes)[:-1])]
    return pd.Series(out, dtype=object)


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    threshold: float = 0.8) -> DataFrame:
    """One row per row of ``docs``: ``key`` (see :func:`row_key`), ``class_key``,
    ``copy_key``, ``n_links`` and ``n_copies``.

    ``n_links`` counts the other texts whose shingles are ``threshold`` similar or
    more, ``n_copies`` the rows with the same words, this one included.
    ``copy_key`` is the first of those rows, ``class_key`` the first row that links
    lead to. Words are compared as runs of letters and digits, regardless of the
    case of A-Z. Texts without words are alone in their class.
    """
    sketched = settled(docs.select(row_key(id_column, text_column).alias("key"),
                                   _sketcher(threshold)(column(text_column)).alias("s")).select("key", "s.*"))
    # One representative for all rows with the same words.
    texts = settled(sketched.where("content is not null").groupBy("content")
                    .agg(F.min("key").alias("copy_key"), F.count("*").alias("n_copies"),
                         F.min("size").alias("size"), F.min("labels").alias("labels")))
    nodes = texts.select("content", "size", F.posexplode("labels").alias("tree", "node"))
    # A node with the same members as one of an earlier tree has nothing new to compare.
    crowded = settled(nodes.groupBy("tree", "node")
                      .agg(F.count("*").alias("n"), F.sum("size").alias("shingles"),
                           F.bit_xor(F.xxhash64("content")).alias("a"),
                           F.bit_xor(F.xxhash64(F.lit(1), "content")).alias("b")).where("n > 1")
                      .groupBy("n", "shingles", "a", "b").agg(F.min(F.struct("tree", "node")).alias("first"))
                      .select("first.*", F.ceil(F.greatest(F.col("n") / BLOCK, F.col("shingles") / BLOCK_SHINGLES))
                              .cast("int").alias("blocks")))
    block = F.pmod(F.xxhash64("content"), F.col("blocks")).cast("int")
    # Each member of a large node goes to the tiles that pair its block with every block.
    tiles = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        "tree", "node", "block", F.least("block", other).alias("low"), F.greatest("block", other).alias("high")))
    members = (nodes.join(crowded, ["tree", "node"])
               .withColumn("block", block)
               .groupBy("content").agg(F.flatten(F.collect_list(tiles)).alias("tiles")))
    wanted = (members.join(texts, "content")
              .select("content", "labels", "tiles", F.col("copy_key.id").alias("id"),
                      F.col("copy_key.text_hash").alias("text_hash")))
    rows = docs.select(row_key(id_column, text_column).alias("key"), column(text_column).alias("text"))
    with_text = (rows.join(wanted, rows["key.id"].eqNullSafe(wanted["id"])
                           & (rows["key.text_hash"] == wanted["text_hash"]))
                 .select("content", "labels", "tiles", F.pandas_udf(shingle_sets, "binary")("text").alias("shingles")))
    tile = ["tree", "node", "low", "high"]
    links = settled(with_text.select("content", "labels", "shingles", F.inline("tiles"))
                    .repartition(*tile).sortWithinPartitions(*tile)
                    .mapInPandas(_verifier(threshold), "content binary, n_links long, other binary"))
    roots = components(links.select(F.col("content").alias("a"), F.col("other").alias("b")))
    classes = (texts.select("content", "copy_key", "n_copies")
               .join(links.groupBy("content").agg(F.sum("n_links").alias("n_links")), "content", "left")
               .join(roots.select(F.col("node").alias("content"), "root"), "content", "left")
               .withColumn("root", F.coalesce("root", "content")))
    first = classes.groupBy("root").agg(F.min("copy_key").alias("class_key"))
    classes = settled(classes.join(first, "root").drop("root"))
    return (sketched.select("key", "content").join(classes, "content", "left")
            .select("key", F.coalesce("class_key", "key").alias("class_key"),
                    F.coalesce("copy_key", "key").alias("copy_key"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("n_copies", F.lit(1)).alias("n_copies")))


def one_of_each(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                threshold: float = 0.8) -> DataFrame:
    """The first row of ``docs`` in every class of near duplicates.

    Rows are ordered by id, those without one last; of rows that repeat an id and
    its text one stays.
    """
    kept = (near_duplicates(docs, id_column, text_column, threshold).where("key = class_key")
            .select("key.id", "key.text_hash").distinct())
    rows = docs.select(whole_row(docs).alias("row"), row_key(id_column, text_column).alias("key"))
    same = rows["key.id"].eqNullSafe(kept["id"]) & (rows["key.text_hash"] == kept["text_hash"])
    numbered = rows.join(kept, same, "left_semi").withColumn(
        "copy", F.expr("row_number() over (partition by key.id, key.text_hash order by key.text_hash)"))
    return numbered.where("copy = 1").select("row.*")
