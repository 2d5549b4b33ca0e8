"""A Merkle tree over a data set, and proofs that single rows belong to it.

Rows are leaves in the order of their ids, with one tree per group (say, per
language) and one over the groups. A tree is stored as aligned subtrees of some
thousand leaves; the roots of those are the leaves of the next level. Within a
subtree nodes lie in van Emde Boas order: the tree is cut at half its height, the
upper half is stored first and each lower tree after it, again cut the same way.
A path from a leaf to the root then touches few stretches of memory, whatever
their size, and any node's address follows from its depth and place.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.llm.texts import column, placed
from lotwise.session import fresh_dir

# Levels below the root of a stored subtree.
HEIGHT = 12
DIGEST = 64  # hexadecimal digits


def row_digest(values: list[Column]) -> Column:
    """SHA-256 of a row: each value as its length in bytes, ``:`` and its text; ``-`` for a missing one."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def joined(*digests: str) -> str:
    """The digest of a node from those below it, as hexadecimal text."""
    return sha256("".join(digests).encode()).hexdigest()


class Layout:
    """Addresses of the nodes of a complete binary tree in van Emde Boas order."""

    def __init__(self, height: int):
        # For the roots of the lower trees at each depth: where the tree they were cut
        # from begins, and the sizes of its upper half and of a lower tree.
        self.start, self.upper, self.lower = ([0] * (height + 1) for _ in range(3))

        def cut(depth: int, levels: int) -> None:
            if levels > 1:
                half = levels // 2
                self.start[depth + half] = depth
                self.upper[depth + half], self.lower[depth + half] = (1 << half) - 1, (1 << levels - half) - 1
                cut(depth, half)
                cut(depth + half, levels - half)

        cut(0, height + 1)

    def addresses(self, depth: int, places: np.ndarray) -> np.ndarray:
        """Where the nodes at ``places`` of a depth are stored."""
        number, at = places + (1 << depth), np.zeros(len(places), np.int64)
        while depth:
            at += self.upper[depth] + (number & self.upper[depth]) * self.lower[depth]
            number, depth = number >> depth - self.start[depth], self.start[depth]
        return at


@cache
def _addresses(height: int) -> list[np.ndarray]:
    """Addresses of all nodes by depth."""
    layout = Layout(height)
    return [layout.addresses(d, np.arange(1 << d)) for d in range(height + 1)]


def subtree(leaves: list[str], height: int) -> bytes:
    """The nodes above and with some leaves, in van Emde Boas order; the root comes first.

    A node without a neighbour is digested alone.
    """
    nodes = np.zeros(((2 << height) - 1, 32), np.uint8)
    level = "".join(leaves)
    for depth in range(height, -1, -1):
        nodes[_addresses(height)[depth][:len(level) // DIGEST]] = np.frombuffer(bytes.fromhex(level), np.uint8).reshape(-1, 32)
        if depth:
            level = "".join([joined(level[at:at + 2 * DIGEST]) for at in range(0, len(level), 2 * DIGEST)])
    return nodes.tobytes()


def paths(nodes: bytes, count: int, above: str) -> Iterator[str]:
    """For each of ``count`` leaves the steps up to the root of a subtree, and on with ``above``.

    A step is ``<`` or ``>`` with the digest of the neighbour on that side, or ``=``
    where there is none.
    """
    height = (len(nodes) // 32 + 1).bit_length() - 2
    text, address = nodes.hex(), [a.tolist() for a in _addresses(height)]
    counts = [-(-count // (1 << height - d)) for d in range(height + 1)]
    for leaf in range(count):
        steps, place = [], leaf
        for depth in range(height, 0, -1):
            beside = place ^ 1
            if beside < counts[depth]:
                at = address[depth][beside] * DIGEST
                steps.append(("<" if beside < place else ">") + text[at:at + DIGEST])
            else:
                steps.append("=")
            place >>= 1
        yield " ".join(filter(None, (*steps, above)))


def climb(digest: str, path: str) -> str:
    """The root that follows from a leaf and its path."""
    for step in path.split():
        digest = joined(step[1:], digest) if step[0] == "<" else joined(digest, step[1:])
    return digest


def _subtrees(leaves: pd.Series, heights: pd.Series) -> pd.Series:
    return pd.Series([subtree(list(own), height) for own, height in zip(leaves, heights)], dtype=object)


def _paths(nodes: pd.Series, counts: pd.Series, above: pd.Series) -> pd.Series:
    return pd.Series([list(paths(*row)) for row in zip(nodes, counts, above)], dtype=object)


def _proofs(nodes: pd.Series, above: pd.Series, leaves: pd.Series) -> pd.Series:
    """Each leaf's digest of all neighbours, and the root that follows from the leaf as received."""
    return pd.Series([[{"proof_sha256": joined(*[step[1:] for step in path.split()]), "folded_root": climb(leaf, path)}
                       for leaf, path in zip(own, paths(tree, len(own), up))]
                      for tree, up, own in zip(nodes, above, leaves)], dtype=object)


def _root() -> Column:
    return F.lower(F.hex(F.substring("nodes", 1, 32)))


def _up() -> Column:
    """The path to the root of every leaf of a subtree."""
    return F.pandas_udf(_paths, "array<string>")("nodes", F.size("leaves"), "found.path")


def _levels(leaves: DataFrame, path: str, height: int) -> list[DataFrame]:
    """Store the subtrees over ``leaves`` (member, place, total, leaf and others), level
    by level, in new folders under ``path``."""
    spark, levels = leaves.sparkSession, []
    # A group that one subtree holds needs no more levels than its leaves have.
    levels_up = F.least(F.lit(height), F.ceil(F.log2(F.col("total").cast("double"))).cast("int"))
    while True:
        own = F.array_sort(F.collect_list(F.struct("place", *[c for c in leaves.columns if c not in ("member", "place", "total")])))
        blocks = (leaves.groupBy("member", F.shiftright("place", height).alias("block"), "total").agg(own.alias("leaves"))
                  .withColumn("nodes", F.pandas_udf(_subtrees, "binary")("leaves.leaf", levels_up)))
        blocks.write.parquet(f"{path}/{len(levels)}")
        levels.append(spark.read.parquet(f"{path}/{len(levels)}"))
        if not levels[-1].where(F.col("total") > 1 << height).limit(1).count():
            return levels
        leaves = levels[-1].select("member", F.col("block").alias("place"), F.ceil(F.col("total") / (1 << height)).alias("total"),
                                   _root().alias("leaf"))


def _below(levels: list[DataFrame], top: DataFrame) -> DataFrame:
    """The lowest level with ``found``: the path from each subtree's root up, and what
    else ``top`` (of, found) says about the group."""
    blocks = levels[-1].join(top, levels[-1]["member"].eqNullSafe(top["of"])).select(levels[-1]["*"], "found")
    for level in levels[-2::-1]:
        # Leaves of a level are the subtrees of the one below, by number.
        up = blocks.select(F.col("member").alias("of"), "found", F.inline(F.arrays_zip(F.col("leaves.place").alias("number"), _up().alias("path"))))
        up = up.select("of", "number", F.col("found").withField("path", F.col("path")).alias("found"))
        blocks = level.join(up, level["member"].eqNullSafe(up["of"]) & (level["block"] == up["number"])).select(level["*"], "found")
    return blocks


def audited(rows: DataFrame, group: str, id_column: str, fields: list[str], received: dict[str, Column] | None = None,
            path: str | None = None, height: int = HEIGHT) -> DataFrame:
    """Build the manifest of ``rows`` and check every row as received against it.

    Returns one row per row: ``id``, ``leaf``, the group's ``subroot``, the ``root``,
    ``proof_sha256`` (digest of the neighbours from the leaf up), ``folded_root`` and
    ``verified``. ``received`` gives columns whose values differ from the manifest's,
    for instance after a transfer; the root that follows from such a row and the
    stored neighbours is ``folded_root``, and the row is ``verified`` if it is the root.

    ``fields`` are digested in that order. Groups are ordered by name, a missing one
    first; rows in a group by id, those without one last. Repeated rows are leaves of
    their own. The subtrees are stored under ``path``, a new folder, by default in the
    shared work folder, each with ``height`` levels below its root. An empty table has
    no root and no rows.
    """
    path = path or fresh_dir(rows.sparkSession, "manifest")
    digest, as_received = row_digest([column(f) for f in fields]), row_digest([(received or {}).get(f, column(f)) for f in fields])
    leaves = rows.select(column(group).alias("member"), column(id_column).alias("id"), digest.alias("leaf"), as_received.alias("received"))
    own = _levels(placed(leaves, [F.col("id").asc_nulls_last()], "member"), f"{path}/rows", height)
    subroots = own[-1].select(F.col("member").alias("name"), _root().alias("leaf"))
    upper = _levels(placed(subroots, [F.col("name").asc_nulls_first()]).withColumn("member", F.lit(0)), f"{path}/groups", height)
    root = upper[-1].select(F.col("member").alias("of"), F.struct(F.lit("").alias("path"), _root().alias("root")).alias("found"))
    tops = _below(upper, root).select("found.root", F.inline(F.arrays_zip("leaves", _up().alias("path")))).select(
        F.col("leaves.name").alias("of"), F.struct("path", "root", F.col("leaves.leaf").alias("subroot")).alias("found"))
    proof = F.pandas_udf(_proofs, "array<struct<proof_sha256:string,folded_root:string>>")("nodes", "found.path", "leaves.received")
    checked = _below(own, tops).select("found", F.inline(F.arrays_zip("leaves", proof.alias("proof"))))
    return checked.select("leaves.id", "leaves.leaf", "found.subroot", "found.root", "proof.proof_sha256", "proof.folded_root",
                          (F.col("proof.folded_root") == F.col("found.root")).alias("verified"))
