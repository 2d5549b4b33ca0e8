"""Personal data, tokenizers, archives and packing against the libraries or plain
versions, and exact round trips."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import tempfile
import time

import numpy as np
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from lotwise.llm import packing, personal_data, pieces, queries, token_counts, web_archive
from lotwise.llm.character_map import CharacterMap

TRICKY = ["", " ", "  a", "a  b", "a \nb  c\n\n d ", "it's we'll 'x'", "aaaaaaa aaaa", "<|endoftext|>x<|endoftext|> y",
          "日本語 テスト éé x", "a\x1cb \x1c c", "\x85 x", "1234 56,78!!", "a" * 3000, "ab " * 900, "\t\t a", "a ▁ b▁▁", "▁",
          "​z ﻿", "🙂🙂 🙂", "\r\n x\r\n", "a ", "\x00 a", None]


def plain_base_spans(text):
    """The firm patterns, applied to the text as they stand."""
    out = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
            if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(d) for d in re.sub("[^0-9]", "", m[0])][::-1]
        doubled = [sum(divmod(2 * d, 10)) for d in digits[1::2]]
        if 14 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0:
            out.append(("card", *m.span()))
    out += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
            if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return sorted(out, key=lambda s: (s[1], personal_data.KINDS.index(s[0])))


def test_firm_spans_equal_plain_patterns():
    rng = random.Random(4)  # invented numbers and addresses
    bits = ["a@b.c", "@", ".", "..", "x_y", "@b", "b@c.d@e.f", "+1 (555) 010-9999", "+", "4111 1111 1111 1111", "0", "12", "999",
            "1.2.3.4", "1.2.3.4.5.6.7.8", "-", " ", "é", "300.1.1.1", "45", "(", "7"]
    for _ in range(4000):
        text = "".join(rng.choices(bits, k=rng.randint(1, 14)))
        found = [s[:3] for s in personal_data.candidates(text) if s[3]]
        assert found == plain_base_spans(text), text
    long = "a" * 500_000 + "@" + "1" * 500_000
    assert personal_data.firm_spans(long) == []


def test_personal_data(spark, odd_docs, no_docs):
    # Invented people and numbers.
    texts = ["Call my phone (555) 234-9876 or mail ann@example.org."] * 30 + ["Invoice 155-134-9876 is open."] * 30
    docs = spark.createDataFrame(list(enumerate([*texts, "Dear Mary Miller, hello."])), "doc_id long, text string")
    rows = {r["doc_id"]: [(s["kind"], s["base"]) for s in r["spans"]] for r in personal_data.personal_data(docs).collect()}
    assert rows[0] == [("local_phone", False), ("email", True)]
    assert rows[30] == [] and rows[60] == [("person", False)]
    assert all(r["spans"] == [] for r in personal_data.personal_data(odd_docs).collect())
    assert personal_data.personal_data(no_docs).count() == 0


def test_names_after_cues_titles_and_first_names(spark):
    # Invented people.
    texts = {"My name is Emily Carter.": ["Emily Carter"], "Contact: Daniel Moore": ["Daniel Moore"], "Dear Xiulan, hello": ["Xiulan"],
             "Kind regards,\nOluwaseun Adeyemi": ["Oluwaseun Adeyemi"], "Yesterday Emily Carter came.": ["Emily Carter"],
             "We met Dr. Okonkwo there.": ["Dr. Okonkwo"], "Name: Ludwig van Aalst": ["Ludwig van Aalst"],
             "Signed by Siobhan O'Leary": ["Siobhan O'Leary"], "We flew to New York with Air France.": [],
             "Dear Maria Elena Gonzalez Lopez": ["Maria Elena Gonzalez Lopez"], "Dear Anna Berg Support Team,": ["Anna Berg"],
             "The name of the river is unknown.": [], "Dear Customer, contact Support.": [], "Dear Mr. Page,": ["Mr. Page"]}
    for text, names in texts.items():
        assert [text[a:b] for kind, a, b, *_ in personal_data.candidates(text) if kind == "person"] == names, text
    # Among other kinds and with some cases of each sort, names stay.
    others = ["Call my phone (555) 234-9876."] * 30 + ["Invoice 155-134-9876 is open."] * 30
    rows = {r["doc_id"]: [s["kind"] for s in r["spans"]]
            for r in personal_data.personal_data(frame(spark, [*list(texts) * 5, *others])).collect()}
    assert [rows[i] for i in range(len(texts))] == [["person"] * len(names) for names in texts.values()]
    assert rows[5 * len(texts)] == ["local_phone"] and rows[5 * len(texts) + 30] == []


def test_long_texts_full_of_spans_take_linear_time():
    text = "Write to a.b@example.org or call (555) 234-9876 and +1 555 010 9999, Emily Carter. " * 12_000  # invented
    began = time.perf_counter()
    assert len(personal_data.candidates(text)) == 4 * 12_000
    assert time.perf_counter() - began < 30


def frame(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)


@pytest.mark.parametrize("trim", [True, False])
@pytest.mark.parametrize("rules", ["nmt_nfkc", "nfkc_cf", "identity"])
def test_character_map_equals_library(rules, trim):
    library = sentencepiece.SentencePieceNormalizer(rule_name=rules, add_dummy_prefix=True, escape_whitespaces=True,
                                                    remove_extra_whitespaces=trim)
    own = CharacterMap(library.serialized_model_proto())
    draw = random.Random(5)
    characters = "aab   \t\n\r\x01ﬁ½①éＡカﾞガe\u0301\u0308¨\u3000漢😀​Å…™"
    for text in ["", *("".join(draw.choices(characters, k=draw.randrange(30))) for _ in range(3000))]:
        expected, source = library.normalize(text, with_offsets=True)
        found, starts = own.normalise(text)
        assert found == expected, text
        assert not found or starts.tolist() == list(source), text


def test_piece_query_gives_digests_and_ends(spark, sf0001):
    library = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model("piece_bpe_32k.model"))
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    for r in queries.piece_round_trip(spark, sf0001).collect():
        ids = library.encode(texts[r.doc_id], add_bos=True, add_eos=True)
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()
        ends = np.frombuffer(r.piece_ends, "<u4")
        assert len(ends) == len(ids) and ends[-1] == len(texts[r.doc_id].encode())


def test_pieces_equal_library(spark, odd_docs, no_docs, sf0001):
    library = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model("piece_bpe_32k.model"))
    texts = [*TRICKY, *[r["text"] for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("text").collect()]]
    for r in pieces.encode_pieces(frame(spark, texts)).select("row.*", "encoded.*").collect():
        text = texts[r["doc_id"]] or ""
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert ids == library.encode(text, add_bos=True, add_eos=True)
        assert r["decoded"] == library.decode(ids)
        ends = [p.end for p in library.encode(text, return_type="proto").pieces]
        assert np.frombuffer(r["ends"], "<u4").tolist() == [0, *ends, len(text.encode())]
    assert pieces.encode_pieces(odd_docs).select("row.*").columns == odd_docs.columns
    assert pieces.encode_pieces(no_docs).count() == 0


def test_token_counts_equal_library(spark, no_docs, sf0001):
    library = tokenizers.Tokenizer.from_file(pieces.default_model("byte_bpe_50k.json"))
    texts = [*TRICKY, *[r["text"] for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("text").collect()]]
    docs = frame(spark, texts).withColumn("n", token_counts.token_count(spark, F.col("text")))
    for r in docs.collect():
        assert r["n"] == len(library.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids), r["text"]
    assert no_docs.select(token_counts.token_count(spark, F.col("text"))).count() == 0


def test_packing_is_lossless_and_tight(spark, odd_docs, no_docs, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").union(
        spark.createDataFrame([(-1, None), (-2, "")], "doc_id long, text string"))
    rows = packing.pack_documents(docs, length=512).collect()
    parts = {}
    for r in rows:
        ids = np.frombuffer(r["ids"], "<u2")
        assert len(ids) == 512 and r["position_resets"] == r["cumulative_lengths"][:-1]
        for name, at, a, b in zip(r["doc_ids"], r["doc_offsets"], r["cumulative_lengths"], r["cumulative_lengths"][1:]):
            parts.setdefault(name, {})[at] = ids[a:b]
    library = tokenizers.Tokenizer.from_file(pieces.default_model("byte_bpe_50k.json"))
    library.encode_special_tokens = True
    for r in docs.collect():
        ids = np.concatenate([parts[r["doc_id"]][at] for at in sorted(parts[r["doc_id"]])]).tolist()
        assert ids == [*library.encode(r["text"] or "", add_special_tokens=False).ids, 50256]
    assert sum(r["n_tokens"] for r in rows) > 0.95 * 512 * len(rows)
    assert packing.pack_documents(odd_docs).count() > 0 and packing.pack_documents(no_docs).count() == 0


def test_packed_matrices_are_stored_and_span_batches(spark, tmp_path):
    docs = spark.range(400).selectExpr("if(id = 7, null, id + 9007199254740993) doc_id", "repeat('word ', 20) text").coalesce(1)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 10)
    try:
        packing.write_packed(docs, str(tmp_path / "packed"), length=512)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    (matrix,) = spark.read.parquet(str(tmp_path / "packed")).collect()
    rows = packing.read_packed(spark, str(tmp_path / "packed")).collect()
    assert matrix["ids"] == b"".join(r["ids"] for r in rows) and len(matrix["ids"]) == 2 * 512 * len(rows)
    assert matrix["position_resets"] == [r["position_resets"] for r in rows]
    names = [n for r in rows for n in r["doc_ids"]]
    assert set(names) == {None if i == 7 else i + 9007199254740993 for i in range(400)} and len(names) == 400
    # Only the last row may have room for another document.
    assert sum(512 - r["n_tokens"] >= r["cumulative_lengths"][1] for r in rows) <= 1


def test_best_fit_equals_linear_search():
    rng = np.random.default_rng(2)
    for length in (1, 7, 64, 100):
        sizes = rng.integers(1, length + 1, 300)
        free, rows = [], []
        for piece in np.argsort(-sizes, kind="stable").tolist():
            fits = [f for f in free if f >= sizes[piece]]
            best = free.index(min(fits)) if fits else len(free)
            if not fits:
                free.append(length)
                rows.append([])
            free[best] -= sizes[piece]
            rows[best].append(piece)
        packed = packing.pack(sizes, length)
        assert sorted(sum(packed, [])) == list(range(300)) and all(sizes[r].sum() <= length for r in packed)
        assert sorted(sizes[r].sum() for r in packed) == sorted(length - f for f in free)


def test_archives_round_trip(spark):
    rng, pages = random.Random(6), []  # invented pages
    for i in range(200):
        html = rng.choice(["<p>same</p>", "", None, f"<p>é {i}</p>\r\n\r\nWARC/1.1\r\n\r\n", "x" * rng.randint(1, 9)])
        pages.append((i, rng.choice([None, "http://www.b.org/x y", f"https://a.com:80/{i % 7}?q=1", "http://[bad"]), html, "extra"))
    pages += [pages[5], (None, "http://c.net", "only here", "extra"), (None, None, "<p>same</p>", "extra")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string, digest string").repartition(4)
    rows = web_archive.archived(df).collect()
    assert len(rows) == len(pages)
    first = {}
    for i, _, html, _ in pages:
        if i is not None:
            first[html or ""] = min(i, first.get(html or "", i))
    html_of = {i: html or "" for i, _, html, _ in pages if i is not None}
    for r in rows:
        if r["page_id"] is not None:
            html = html_of[r["page_id"]]
            data, response = html.encode(), first[html] == r["page_id"]
            assert r["payload_bytes"] == len(data)
            assert r["payload_digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode()
            assert (r["record_type"], r["refers_to"]) == (("response", None) if response else ("revisit", first[html]))
    order = [web_archive.sort_key(r.asDict()) for r in rows]
    assert order == sorted(order)
    assert web_archive.archived(df.limit(0)).count() == 0


def test_history_is_ordered_over_ranges(spark, monkeypatch):
    monkeypatch.setattr(web_archive, "CAPTURES_PER_RANGE", 40)
    df = spark.range(500).selectExpr("id page_id", "concat('http://h', id % 3, '.org/') url", "cast(id % 90 as string) html")
    rows = web_archive.archived(df.repartition(5)).collect()
    order = [web_archive.sort_key(r.asDict()) for r in rows]
    assert order == sorted(order) and len(rows) == 500


def test_archives_are_cut_by_bytes(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(web_archive, "ARCHIVE_BYTES", 40_000)
    monkeypatch.setattr(web_archive, "LONG", 1_000)
    pages = spark.range(90).selectExpr("cast(id as string) page_id", "'http://a.org' url", "repeat(char(65 + id % 26), if(id % 9 = 0, 9000, 900) + int(id)) html")
    web_archive.write_archives(pages.coalesce(1), str(tmp_path / "archives"), "2026-01-01T00:00:00Z")
    found = web_archive.read_archives(spark, str(tmp_path / "archives")).groupBy("archive").agg(F.sum("payload_bytes").alias("n")).collect()
    assert sum(r["n"] for r in found) == sum((9000 if i % 9 == 0 else 900) + i for i in range(90)) and max(r["n"] for r in found) <= 40_000


@pytest.mark.parametrize("k", [0, 1, 2, 3, 5, 8])
def test_loser_tree_merges(k):
    rng = random.Random(k)
    runs = [[{"url_key": rng.choice("abc"), "captured": "", "page_id": rng.randint(0, 99)} for _ in range(rng.randint(0, 20))]
            for _ in range(k)]
    runs = [sorted(run, key=web_archive.sort_key) for run in runs]
    assert [web_archive.sort_key(c) for c in web_archive.merged(runs)] == sorted(
        web_archive.sort_key(c) for run in runs for c in run)


def test_damaged_archive_is_refused():
    folder = tempfile.mkdtemp(prefix="archive-")
    with open(os.path.join(folder, "cut"), "wb") as file:  # a record that was deliberately cut short
        file.write(b"WARC/1.1\r\nContent-Length: 50\r\n\r\nshort")
    with open(os.path.join(folder, "cut"), "rb") as file, pytest.raises(ValueError, match="cut short"):
        list(web_archive.read_records(file))
