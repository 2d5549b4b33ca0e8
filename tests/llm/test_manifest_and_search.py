"""The Merkle manifest, importance resampling and the neighbour search against plain versions."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from lotwise.llm import importance, merkle, neighbours

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """Root, and for each leaf the (is left, digest) of its neighbours from below."""
    steps, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, a in enumerate(at):
            steps[i] += [(b < a, nodes[b]) for b in (a ^ 1,) if b < len(nodes)] or [None]
            at[i] = a // 2
        nodes = [digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], steps


def plain_leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


@pytest.mark.parametrize("height", [12, 2])
def test_manifest_equals_plain_tree(spark, height):
    rows = [(i * 7 % 101, random.Random(i).choice(["é", "a", None, "b" if i == 3 else "a"]), None if i % 9 == 0 else f"text {i}")
            for i in range(101)]
    df = spark.createDataFrame(rows, "id long, lang string, text string").repartition(5)
    # Rows that were deliberately changed on their way.
    received = {"text": F.when(F.col("id") % 10 == 3, "changed").otherwise(F.col("text"))}
    found = {r["id"]: r for r in merkle.audited(df, "lang", "id", ["id", "text"], received, height=height).collect()}
    groups = defaultdict(list)
    for i, lang, text in sorted(rows):
        groups[lang].append((i, text))
    trees = {lang: plain_tree([plain_leaf(r) for r in own]) for lang, own in groups.items()}
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    root, tops = plain_tree([trees[lang][0] for lang in order])
    assert len(found) == len(rows)
    for lang, top in zip(order, tops):
        for (i, text), steps in zip(groups[lang], trees[lang][1]):
            folded = plain_leaf((i, "changed" if i % 10 == 3 else text))
            for step in steps + top:
                folded = digest(*([folded] if step is None else [step[1], folded] if step[0] else [folded, step[1]]))
            assert tuple(found[i])[1:] == (plain_leaf((i, text)), trees[lang][0], root,
                                           digest(*[s[1] for s in steps + top if s]), folded, i % 10 != 3)


def test_manifest_of_odd_rows(odd_docs, no_docs):
    rows = merkle.audited(odd_docs, "n", "doc_id", ["doc_id", "text"]).collect()
    assert len(rows) == odd_docs.count() and all(r["verified"] for r in rows) and len({r["root"] for r in rows}) == 1
    assert merkle.audited(no_docs, "n", "doc_id", ["doc_id", "text"]).count() == 0


@pytest.mark.parametrize("height", range(8))
def test_nodes_have_one_address_each_with_the_root_first(height):
    addresses = [a.tolist() for a in merkle._addresses(height)]
    assert addresses[0] == [0] and sorted(sum(addresses, [])) == list(range((2 << height) - 1))


def test_upper_half_is_stored_before_the_lower_trees():
    assert [a.tolist() for a in merkle._addresses(3)] == [[0], [1, 2], [3, 6, 9, 12], [4, 5, 7, 8, 10, 11, 13, 14]]


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("longest", [1, 3])
def test_feature_hashes_equal_plain_crcs(longest):
    texts = ["Hello world  foo,bar", "", "a", "x" * 70_000 + " y z", "é ü 日本", "one two three four"]
    found = importance.feature_hashes([t.encode() for t in texts], longest)
    held = [words(t) for t in texts]
    assert list(zip(found[1].tolist(), found[0].tolist())) == [
        (i, zlib.crc32(" ".join(w[k:k + n]).encode())) for n in range(1, longest + 1)
        for i, w in enumerate(held) for k in range(len(w) - n + 1)]
    assert found[2].tolist() == [len(w) for w in held]


def plain_resampling(texts, target, longest, n_buckets, percent, least_words):
    def features(text):
        w = words(text)
        return [zlib.crc32(" ".join(w[k:k + n]).encode()) % n_buckets for n in range(1, longest + 1) for k in range(len(w) - n + 1)]

    own, wanted = Counter(b for t in texts for b in features(t)), Counter(b for t in target for b in features(t))
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (own.total() + n_buckets) / ((own[b] + 1) * (wanted.total() + n_buckets))))
            for b in range(n_buckets)]
    rows = {}
    for i, text in enumerate(texts):
        held = features(text)
        weight = sum(gain[b] for b in held) // len(held) if held else 0
        noise = (int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        rows[i] = [len(held), weight, weight + math.floor(-1000 * math.log(-math.log(noise))), None]
    order = sorted((i for i, t in enumerate(texts) if len(words(t)) >= least_words), key=lambda i: (-rows[i][2], i))
    for k, i in enumerate(order[:percent * len(order) // 100]):
        rows[i][3] = k + 1
    return rows


@pytest.mark.parametrize("longest", [1, 2])
def test_resampling_equals_plain_version(spark, longest):
    rng = random.Random(longest)
    texts = [" ".join(rng.choices([f"w{k}" for k in range(80)], k=rng.randint(0, 60))) for _ in range(150)] + [None, "", "!!"]
    target = [" ".join(rng.choices([f"w{k}" for k in range(20)], k=30)) for _ in range(9)] + [None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = importance.resampled(docs, spark.createDataFrame([(t,) for t in target], "text string"), longest=longest,
                                 n_buckets=500, percent=30)
    assert {r["id"]: list(r)[1:] for r in found.collect()} == plain_resampling(texts, target, longest, 500, 30, 20)


def test_resampling_prefers_texts_like_the_target(spark):
    docs = spark.range(600).selectExpr("id doc_id", "repeat(if(id % 3 = 0, 'lake shore ', 'stock price '), 20) text")
    found = importance.resampled(docs, spark.createDataFrame([("the lake and the shore " * 20,)], "text string"))
    drawn = [r["id"] for r in found.where("rank is not null").collect()]
    assert len(drawn) == 60 and sum(i % 3 == 0 for i in drawn) > 50


def test_resampling_of_odd_rows(spark, odd_docs, no_docs):
    target = spark.createDataFrame([("tall ships",)], "text string")
    rows = importance.resampled(odd_docs, target, percent=100).collect()
    assert len(rows) == odd_docs.count() and sum(r["rank"] is not None for r in rows) == 5
    assert importance.resampled(no_docs, target).count() == 0
    assert importance.resampled(odd_docs, target.limit(0)).count() == odd_docs.count()


def plain_nearest(rows, k):
    """Exact cosines of each query with all other usable rows, best first."""
    usable = [(i, np.array(v, float)) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    return {i: sorted((-(v @ w) / np.linalg.norm(v) / np.linalg.norm(w), j) for j, w in usable if j != i and len(w) == len(v))[:k]
            for i, v in usable if i % 10 == 0}


@pytest.mark.parametrize("block", [1 << 19, 100])
def test_neighbours_equal_plain_search(spark, monkeypatch, block):
    monkeypatch.setattr(neighbours, "BLOCK_NUMBERS", block)
    rng = np.random.default_rng(3)
    rows = [(i, (v * rng.uniform(0.1, 9)).tolist()) for i, v in enumerate(rng.standard_normal((400, 24)))]
    rows += [(400 + i, rows[7][1]) for i in range(60)]  # one vector many times
    rows += [(460, None), (470, []), (480, [0.0] * 24), (490, [float("nan")] + [1.0] * 23), (500, [None] + [1.0] * 23),
             (510, [1.0, 2.0]), (511, [-1.0, 2.0]), (520, [1e200] * 24), (None, [1.0] * 24)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    found = defaultdict(list)
    for r in neighbours.nearest(df, F.col("id") % 10 == 0).orderBy("rank").collect():
        found[r["query_id"]].append((r["rank"], r["vec_id"], r["score"]))
    rows = [(i, [x / 1e200 for x in v] if i == 520 else v) for i, v in rows]
    wanted = plain_nearest(rows, 5)
    assert set(found) == set(wanted) and [len(found[i]) for i in wanted] == [len(own) for own in wanted.values()]
    hits = 0
    for i, own in wanted.items():
        assert [r for r, _, _ in found[i]] == list(range(1, len(own) + 1))
        hits += len({j for _, j in own} & {j for _, j, _ in found[i]})
        assert all(abs(score + exact) < 1e-12 for (_, j, score), (exact, other) in zip(found[i], own) if j == other)
    assert hits >= 0.99 * sum(map(len, wanted.values()))


def test_neighbours_of_few_rows(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0])], "vec_id long, embedding array<float>")
    rows = neighbours.nearest(df, F.col("id") == 0).collect()
    assert [(r["query_id"], r["rank"], r["vec_id"]) for r in rows] == [(0, 1, 1)] and abs(rows[0]["score"] - 0.5 ** 0.5) < 1e-12
    assert neighbours.nearest(df.limit(0), F.col("id") == 0).count() == 0


def test_estimates_stay_within_their_bounds():
    rng = np.random.default_rng(5)
    vectors, queries = rng.standard_normal((2000, 64)), neighbours.unit(rng.standard_normal((50, 64)))
    near, error = neighbours.estimates(queries, *neighbours.codes(vectors))
    off = near - queries @ neighbours.unit(vectors).T
    assert abs(off.mean()) < 0.001 and (np.abs(off) <= error).mean() > 0.99
