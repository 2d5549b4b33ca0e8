"""Line deduplication, decontamination, quality rules and near duplicates against
plain versions of the same rules."""

from __future__ import annotations

import collections
import itertools
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from lotwise.llm import decontamination, jaccard_join, licenses, line_dedup, quality
from lotwise.llm.components import components

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def sample_texts(seed, n, vocabulary=300, low=1, high=120):
    rng = random.Random(seed)
    names = [f"w{i}" for i in range(vocabulary)]
    return [" ".join(rng.choices(names, k=rng.randint(low, high))) for _ in range(n)]


def frame(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)


def plain_line_dedup(texts):
    seen, out = set(), []
    for text in texts:
        lines = re.split(r"\n(?=[^\n]*\S)", text)
        gone = set()
        for i in range(len(lines) - 2):
            window = tuple(line.strip() for line in lines[i:i + 3])
            if window in seen:
                gone |= {i, i + 1, i + 2}
            seen.add(window)
        out.append("\n".join(line for i, line in enumerate(lines) if i not in gone))
    return out


def test_line_dedup_equals_plain_version(spark):
    rng = random.Random(5)
    texts = ["\n".join(rng.choices(["a", "b", " b", "\tb \t", "c", "", "d e"], k=rng.randint(1, 14))) for _ in range(120)]
    found = line_dedup.without_repeats(frame(spark, texts)).select("row.doc_id", "kept").collect()
    assert {r["doc_id"]: r["kept"] for r in found} == dict(enumerate(plain_line_dedup(texts)))


def test_line_dedup_of_odd_rows(odd_docs, no_docs):
    rows = line_dedup.without_repeats(odd_docs).select("row.*", "kept", "n_removed").collect()
    assert len(rows) == odd_docs.count()
    by = {r["doc_id"]: r for r in rows if r["doc_id"]}
    assert by[10]["kept"] == "z\nend" and by[10]["n_removed"] == 3
    assert by[9]["kept"] == "a\nb\nc\nd" and by[3]["kept"] is None
    assert line_dedup.without_repeats(no_docs).count() == 0


def plain_hits(text, items, size=10):
    held, hit, found = words(text), set(), set()
    for name, item in items:
        item = words(item)
        length = min(size, len(item))
        windows = {tuple(item[i:i + length]) for i in range(len(item) - length + 1)} if length else set()
        for i in range(len(held) - length + 1):
            if tuple(held[i:i + length]) in windows:
                hit |= set(range(i, i + length))
                found.add(str(name))
    return len(held), sorted(hit), sorted(found)


def plain_longest(text, items, size=10):
    """The longest run of words that a text and an item share, of at least a window."""
    held, longest = " ".join(["", *words(text), ""]), 0
    for _, item in items:
        item = words(item)
        for i in range(len(item)):
            for j in range(len(item), i, -1):
                if j - i <= longest or j - i < min(size, len(item)):
                    break
                if " ".join(["", *item[i:j], ""]) in held:
                    longest = j - i
    return longest


def test_repetitive_texts_take_linear_time():
    items = decontamination.ItemSuffixes([("a", "word " * 2_000), ("b", "word other " * 900)], 10)
    began = time.perf_counter()
    found = decontamination.scan_shard([b"word " * 200_000, b"none", b"other word " * 40], items)
    assert time.perf_counter() - began < 20
    assert found["longest_words"].tolist() == [2_000, 0, 80] and found["items"].tolist() == [["a"], [], ["b"]]
    assert [len(h) for h in found["hit"]] == [200_000, 0, 80]


@pytest.mark.parametrize("block_chars", [1 << 20, 300])
def test_decontamination_equals_plain_version(spark, monkeypatch, block_chars):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", block_chars)
    items = [*enumerate(sample_texts(1, 12, low=3, high=40)), (12, "W1, w2!"), (13, ""), (14, None), (None, "w7 w8 w9")]
    texts = sample_texts(2, 60)
    for k in range(0, 60, 3):  # with whole items, parts of items, and items next to each other
        part = items[k % 12][1].split()
        texts[k] = " ".join([texts[k], *part[k % 4:], *items[(k + 1) % 12][1].split(), "tail"])
    texts += [items[0][1], items[0][1] * 2, None]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = frame(spark, texts)
    found = decontamination.benchmark_matches(docs, benchmark).select("row.doc_id", "found.*")
    named = [(n, t) for n, t in items if n is not None]
    for r in found.collect():
        n, hit, names = plain_hits(texts[r["doc_id"]], items)
        assert (r["n_words"], sorted(r["hit"])) == (n, hit)
        assert r["items"] == plain_hits(texts[r["doc_id"]], named)[2]
        assert r["longest_words"] == plain_longest(texts[r["doc_id"]], items)
    assert found.where("doc_id = 60").first()["longest_words"] == len(words(items[0][1]))


def test_decontamination_of_odd_rows(spark, odd_docs, no_docs):
    benchmark = spark.createDataFrame([(1, "tall ships sail tall ships sail tall ships sail tall")], "item_id long, text string")
    kept = decontamination.without_benchmarks(odd_docs, benchmark)
    assert kept.columns == odd_docs.columns and kept.count() == odd_docs.count() - 1
    assert decontamination.without_benchmarks(no_docs, benchmark).count() == 0
    assert decontamination.without_benchmarks(odd_docs, benchmark.limit(0)).count() == odd_docs.count()


def test_traits_equal_plain_version():
    rng = random.Random(3)
    for _ in range(300):
        text = "".join(rng.choices(["a ", "b ", "c\n", "é ", "#", " ", "\n", "dd\t"], k=rng.randint(0, 60)))
        held = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(held[i:i + 5]) for i in range(len(held) - 4)]
        counts = collections.Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert quality.text_traits(text)[:5] == (
            len(held), sum(map(len, held)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_quality_agrees_with_labels(spark, sf001):
    rated = quality.rated_documents(spark.read.parquet(f"{sf001}/documents.parquet"))
    rows = rated.join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").select("kept", "quality").collect()
    good = [r["kept"] for r in rows if r["quality"] == 1]
    bad = [r["kept"] for r in rows if r["quality"] == 0]
    assert sum(good) / len(good) > 0.9 and sum(bad) / len(bad) < 0.2


def test_quality_of_odd_rows(odd_docs, no_docs):
    kept = quality.good_documents(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0]  # the others are short or repeat themselves
    assert quality.good_documents(no_docs).count() == 0


def plain_links(texts, threshold=0.8):
    sets = []
    for text in texts:
        held = words(text)
        sets.append({tuple(held[i:i + 5]) for i in range(max(1, len(held) - 4))} if held else set())
    return {(i, j) for i, j in itertools.combinations(range(len(texts)), 2)
            if sets[i] and sets[j] and len(sets[i] & sets[j]) >= threshold * len(sets[i] | sets[j])}


@pytest.mark.parametrize("block, shingles", [(400, 4_000_000), (5, 4_000_000), (400, 300)])
def test_near_duplicates_equal_plain_version(spark, monkeypatch, block, shingles):
    monkeypatch.setattr(jaccard_join, "BLOCK", block)
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", shingles)
    rng, texts = random.Random(9), sample_texts(8, 40, low=30)
    for base in texts[:12]:  # copies with one word changed each, so that classes are chains or cliques
        held = base.split()
        for _ in range(rng.randint(1, 12)):
            held = [*held]
            held[rng.randrange(len(held))] = "changed"
            texts.append(" ".join(held))
    texts += [texts[0].upper() + "!", "one two", "One, two", "", None]
    links = plain_links(texts)
    root = list(range(len(texts)))
    for _ in texts:
        for i, j in links:
            root[i] = root[j] = min(root[i], root[j])
    rows = jaccard_join.near_duplicates(frame(spark, texts)).collect()
    assert {r["key"]["id"]: r["class_key"]["id"] for r in rows} == dict(enumerate(root))
    copies = {r["key"]["id"]: r["copy_key"]["id"] for r in rows}
    for r in rows:
        i = r["key"]["id"]
        others = {copies[b if a == i else a] for a, b in links if i in (a, b)} - {copies[i]}
        assert r["n_links"] == len(others)


def test_one_document_of_each_class_stays(odd_docs, no_docs):
    kept = jaccard_join.one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns
    ids = sorted((r["doc_id"] is None, r["doc_id"] or 0, r["text"] is None) for r in kept.collect())
    assert [i for none, i, _ in ids if not none] == [1, 3, 4, 5, 6, 7, 8, 9, 10, 11]
    assert [x for x in ids if x[0]] == [(True, 0, True)]  # the other one resembles document 1
    assert jaccard_join.one_of_each(no_docs).count() == 0


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 199), (199, 200)]
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["node"]: r["root"] for r in found} == (
        {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 140)} | {200: 199})


def test_licences(spark, odd_docs, no_docs):
    mit = ("MIT License\n\nPermission is hereby granted, free of charge, to any person obtaining a copy\nof this software "
           "and associated documentation files (the \"Software\"), to deal\nin the Software without restriction, including "
           "without limitation the rights\nto use, copy, modify, merge, publish, distribute, sublicense, and/or sell\n"
           "copies of the Software, and to permit persons to whom the Software is\nfurnished to do so, subject to the "
           "following conditions:\n\nThe above copyright notice and this permission notice shall be included in all\n"
           "copies or substantial portions of the Software.")
    texts = [mit, "Some prose.\nReleased under the MIT License.\nMore.", "licensed under cc by-nc 4.0", "The MIT licence is short.",
             "All rights reserved. Licensed under the Apache License, Version 2.0.",
             "You may not use this file except in compliance with the License."]
    rows = {r["doc_id"]: r for r in licenses.licences(frame(spark, texts)).collect()}
    assert [rows[i]["licences"] for i in range(6)] == [
        ["MIT"], ["MIT"], ["CC-BY-NC-4.0"], [], ["Apache-2.0", "All-rights-reserved"], []]
    assert rows[5]["unmatched"] == ["apache-2-terms"] and rows[0]["unmatched"] == []
    assert all(r["licences"] == [] for r in licenses.licences(odd_docs).collect())
    assert licenses.licences(no_docs).count() == 0


def test_no_licence_is_lost_beside_another(spark):
    gnu = ("This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as published "
           "by the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    grant = next(iter(licenses.SENTENCES["mit-grant"])) + ".\n" + next(iter(licenses.SENTENCES["mit-condition"])) + "."
    tag = "SPDX-License-Identifier: "
    wanted = [("Released under the MIT License. Licensed under the Apache License, Version 2.0.\n" + grant, ["MIT", "Apache-2.0"]),
              (gnu.format("program", "General", 2), ["GPL-2.0-or-later"]), (gnu.format("library", "Lesser General", 2.1), ["LGPL-2.1-or-later"]),
              (f"// {tag}GPL-3.0-or-later\nint a;", ["GPL-3.0-or-later"]), (f"{tag}BSD-3-Clause", ["BSD-3-Clause"]), (f"{tag}LGPL-2.1-only.", ["LGPL-2.1-only"]),
              (f"<!-- {tag}(MIT OR Apache-2.0) -->", ["MIT", "Apache-2.0"]), (f"{tag}GPL-2.0-only WITH Classpath-exception-2.0 AND MIT and prose", ["GPL-2.0-only", "MIT"]),
              (f"{tag}MIT\nReleased under the MIT License.", ["MIT"]), (tag, [])]
    rows = {r["doc_id"]: r["licences"] for r in licenses.licences(frame(spark, [t for t, _ in wanted])).collect()}
    assert [rows[i] for i in range(len(wanted))] == [names for _, names in wanted]


def test_licence_headers_in_their_original_wording(spark):
    gpl = ("This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public "
           "License as published by\nthe Free Software Foundation, either version 3 of the License, or\n(at your option) any "
           "later version.\n\nThis program is distributed in the hope that it will be useful.")
    mpl = ("This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not "
           "distributed with this\nfile, You can obtain one at https://mozilla.org/MPL/2.0/.")
    apache = ("Licensed under the Apache License, Version 2.0 (the \"License\");\nyou may not use this file except in compliance "
              "with the License.\nYou may obtain a copy of the License at")
    bsd = ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the "
           "following conditions are met:\n\n1. Redistributions of source code must retain the above copyright notice, this\n"
           "   list of conditions and the following disclaimer.\n\n2. Redistributions in binary form must reproduce the above "
           "copyright notice,\n   this list of conditions and the following disclaimer in the documentation\n   and/or other "
           "materials provided with the distribution.\n\n")
    endorse = ("3. Neither the name of the copyright holder nor the names of its\n   contributors may be used to endorse or promote "
               "products derived from\n   this software without specific prior written permission.\n")
    wanted = [(gpl, "GPL-3.0-or-later"), (gpl.replace("\n", "\n// "), "GPL-3.0-or-later"), (gpl.replace("General ", "General\n * "), "GPL-3.0-or-later"),
              (mpl, "MPL-2.0"), (mpl.replace("\n", "\n * "), "MPL-2.0"), (mpl.replace("v. 2.0", "v. 3.0"), None),
              (apache, "Apache-2.0"), (bsd, "BSD-2-Clause"), (bsd + endorse, "BSD-3-Clause"),
              ("This work is licensed under a Creative Commons Attribution 4.0\nInternational License.", "CC-BY-4.0")]
    for tag, name in (("MIT", "MIT"), ("Apache-2.0", "Apache-2.0"), ("GPL-2.0-only", "GPL-2.0-only"), ("GPL-3.0-only", "GPL-3.0-only")):
        wanted += [(f"SPDX-License-Identifier: {tag}", name), (f"#!/bin/sh\n# SPDX-License-Identifier: {tag}\nimport os", name),
                   (f"/* SPDX-License-Identifier: {tag} */\n#include <a.h>", name)]
    # Every known sentence as it stands, between others, and wrapped before any of its words.
    known = [(name, text) for name, texts in licenses.SENTENCES.items() for text in texts]
    texts = [text for text, _ in wanted] + [f"One. {t}.\nTwo" for _, t in known] + [
        "One.\n" + t.title().replace(" ", "\n") + ".\nTwo" for _, t in known]
    rows = {r["doc_id"]: r for r in licenses.licences(frame(spark, texts)).collect()}
    assert [rows[i]["licences"] for i in range(len(wanted))] == [[name] if name else [] for _, name in wanted]
    assert [rows[len(wanted) + i]["sentences"] for i in range(2 * len(known))] == [[name] for name, _ in known * 2]
