"""Recognises software and content licences from their sentences.

The ends of a text's sentences are marked, known licence sentences between two
marks are mapped to their identifiers, and the sequence of identifiers is matched
against ordered rules. Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.llm.texts import column

# Known licence sentences by identifier: lower case, every run of other
# characters than letters and digits as one space.
SENTENCES: dict[str, tuple[str, ...]] = {
    "mit-notice": ("released under the mit license", "licensed under the mit license", "mit license", "the mit license",
                   "this project is licensed under the mit license"),
    "mit-grant": ("permission is hereby granted free of charge to any person obtaining a copy of this software and "
                  "associated documentation files the software to deal in the software without restriction including "
                  "without limitation the rights to use copy modify merge publish distribute sublicense and or sell "
                  "copies of the software and to permit persons to whom the software is furnished to do so subject to "
                  "the following conditions",),
    "mit-condition": ("the above copyright notice and this permission notice shall be included in all copies or "
                      "substantial portions of the software",),
    "apache-2-notice": ("licensed under the apache license version 2 0", "released under the apache license version 2 0",
                        "apache license version 2 0",
                        "licensed under the apache license version 2 0 the license"),
    "apache-2-terms": ("you may not use this file except in compliance with the license",),
    "gpl-2-notice": ("this work is licensed under the gnu general public license version 2",
                     "licensed under the gnu general public license version 2"),
    "gpl-3-notice": ("this work is licensed under the gnu general public license version 3",
                     "licensed under the gnu general public license version 3"),
    "cc-by-nc-4-notice": ("licensed under cc by nc 4 0", "this work is licensed under cc by nc 4 0"),
    "cc-by-4-notice": ("licensed under cc by 4 0", "this work is licensed under cc by 4 0",
                       "this work is licensed under a creative commons attribution 4 0 international license"),
    "cc-by-sa-4-notice": ("licensed under cc by sa 4 0", "this work is licensed under cc by sa 4 0"),
    "bsd-grant": ("redistribution and use in source and binary forms with or without modification are permitted "
                  "provided that the following conditions are met",),
    "bsd-source": ("redistributions of source code must retain the above copyright notice this list of conditions and "
                   "the following disclaimer",),
    "bsd-binary": ("redistributions in binary form must reproduce the above copyright notice this list of conditions "
                   "and the following disclaimer in the documentation and or other materials provided with the "
                   "distribution",),
    "bsd-endorse": ("neither the name of the copyright holder nor the names of its contributors may be used to endorse "
                    "or promote products derived from this software without specific prior written permission",),
    "mpl-2-notice": ("this source code form is subject to the terms of the mozilla public license v 2 0",),
    "isc-grant": ("permission to use copy modify and or distribute this software for any purpose with or without fee is "
                  "hereby granted provided that the above copyright notice and this permission notice appear in all copies",),
    "unlicense": ("this is free and unencumbered software released into the public domain",),
    "reserved": ("all rights reserved",),
}
# Headers of the GNU family: identifier, name inside "GNU ... Public License", version.
GNU = (("GPL-2.0-or-later", "general", "2"), ("GPL-3.0-or-later", "general", "3"), ("LGPL-2.1-or-later", "lesser general", "2 1"),
       ("LGPL-3.0-or-later", "lesser general", "3"), ("AGPL-3.0-or-later", "affero general", "3"))
SENTENCES |= {name.lower(): tuple(
    f"this {work} is free software you can redistribute it and or modify it under the terms of the gnu {kind} public license "
    f"as published by the free software foundation either version {version} of the license or at your option any later version"
    for work in ("program", "library", "software")) for name, kind, version in GNU}
# Ordered rules: the first that matches names the licence of its sentences, which
# later rules then no longer see. "..." allows other known sentences in between.
RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("MIT", ("mit-notice", "...", "mit-grant", "mit-condition")),
    ("MIT", ("mit-grant", "mit-condition")),
    ("MIT", ("mit-notice",)),
    ("Apache-2.0", ("apache-2-notice", "apache-2-terms")),
    ("Apache-2.0", ("apache-2-notice",)),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    *[(name, (name.lower(),)) for name, _, _ in GNU],
    ("GPL-3.0-only", ("gpl-3-notice",)),
    ("GPL-2.0-only", ("gpl-2-notice",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-4-notice",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-4-notice",)),
    ("CC-BY-4.0", ("cc-by-4-notice",)),
    ("MPL-2.0", ("mpl-2-notice",)),
    ("ISC", ("isc-grant",)),
    ("Unlicense", ("unlicense",)),
    ("All-rights-reserved", ("reserved",)),
)
# Sentences end at a mark before white space, and at a line break unless the next
# line goes on with a small letter, as wrapped licence texts do.
SENTENCE_END = r"[.!?:;]+(?:\s+|$)|\n(?=[^\p{L}\n]*(?:\p{Lu}|\n))"
END = "\x01"
# An SPDX tag names licences in an expression such as "(MIT OR Apache-2.0)"; what follows
# WITH is an exception to one of them.
_SPDX_ID = r"\(*[A-Za-z0-9](?:[A-Za-z0-9.+-]*[A-Za-z0-9+])?\)*"
SPDX_TAG = rf"(?i:SPDX-License-Identifier:)[ \t]*({_SPDX_ID}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_SPDX_ID})*)"
SPDX_OTHERS = r"WITH[ \t]+\S+|[()]|\b(?:AND|OR)\b"


def _sentence_pattern() -> str:
    """Pattern of a known sentence from one end mark to the next, in lower case.

    Its words may have any signs between them, end marks too: "free software: you
    can", "v. 2.0" and lines wrapped before a capital letter are inside sentences.
    """
    every = sorted((text for texts in SENTENCES.values() for text in texts), key=len, reverse=True)
    known = "|".join(text.replace(" ", "[^a-z0-9]++") for text in every)
    return f"{END}[^a-z0-9]*+({known})(?=[^a-z0-9{END}]*+{END})"


def _known(sentence: Column) -> Column:
    """Identifier of a normalised sentence, or null."""
    return F.coalesce(*[F.when(sentence.isin(*texts), F.lit(name)) for name, texts in SENTENCES.items()])


def licences(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, the ``licences`` found (each once, in
    rule order, then those that only SPDX tags name), ``sentences`` (identifiers in text order) and ``unmatched``, the
    known sentences that no rule used.

    A missing or empty text has none of them. Whole texts are read; a sentence may
    stand on a line of its own or end with a mark, in any case and punctuation.
    """
    text = F.regexp_replace(column(text_column), SENTENCE_END, END + "$0")
    marked = F.lower(F.concat(F.lit(END), text, F.lit(END)))
    found = F.regexp_extract_all(marked, F.lit(_sentence_pattern()), F.lit(1))
    known = F.transform(found, lambda s: _known(F.regexp_replace(s, "[^a-z0-9]+", " ")))
    tags = F.regexp_extract_all(column(text_column), F.lit(SPDX_TAG), F.lit(1))
    tagged = F.flatten(F.transform(tags, lambda t: F.split(F.trim(F.regexp_replace(t, SPDX_OTHERS, " ")), r"\s+")))
    out = docs.select(column(id_column).alias("doc_id"), F.coalesce(tagged, F.array().cast("array<string>")).alias("tagged"),
                      F.coalesce(known, F.array().cast("array<string>")).alias("sentences"))
    # "<a><b>": rules are patterns over the sequence; what a rule uses gives way to "=".
    left, names = F.concat(F.lit("<"), F.array_join("sentences", "><"), F.lit(">")), []
    for name, rule in RULES:
        pattern = "".join("((?:<[^>]*>)*?)" if step == "..." else f"<{step}>" for step in rule)
        out = out.withColumn("left", left)
        names.append(F.when(F.col("left").rlike(pattern), F.lit(name)))
        out = out.withColumn(f"rule_{len(names)}", names[-1])
        # Sentences in between are left to later rules.
        left = F.regexp_replace("left", pattern, "=$1" if "..." in rule else "=")
    found = F.array_distinct(F.concat(F.array_compact(F.array(*[F.col(f"rule_{i + 1}") for i in range(len(RULES))])), "tagged"))
    return out.withColumn("left", left).select(
        "doc_id", found.alias("licences"), "sentences",
        F.filter(F.regexp_extract_all("left", F.lit("<([^>]+)>")), lambda s: s != "").alias("unmatched"))
