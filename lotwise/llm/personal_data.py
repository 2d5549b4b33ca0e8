"""Finds personal data in texts: contact details, numbers that name a person, names.

Spans of firm patterns always count. Weaker candidates are judged by labelers: one
checks the form, one looks up gazetteers, one reads the words around. Expectation
maximisation estimates how reliable they are, its posteriors label the candidates,
and a logistic classifier trained on them decides about each span.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.llm.label_model import fit_labels
from lotwise.llm.texts import column, settled

KINDS = ("email", "ip", "card", "phone", "local_phone", "social_security", "iban", "person")
BASE_KINDS = KINDS[:4]
SPANS = "array<struct<kind:string,start:int,end:int,base:boolean,votes:array<int>,features:array<double>>>"
N_LABELERS = 3
# Labelled spans that the classifier is trained on, at most.
TRAINING_SPANS = 20_000

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Common first names, and capitalised words that greetings and labels address
# instead of a person.
FIRST_NAMES = frozenset("""
Aaron Abdullah Abigail Adam Adrian Agnes Ahmed Aisha Alan Albert Alejandro Alex Alexander Alexandra Alfred Ali Alice Alicia
Alison Amanda Amelia Amina Amir Amy Ana Andrea Andreas Andrew Andrzej Angela Anita Anja Ann Anna Anne Annette Anthony Antoine
Antonio Arjun Arthur Astrid Barbara Beatriz Ben Benjamin Bernd Bernard Betty Birgit Bjorn Brandon Brenda Brian Brigitte Bruno
Camille Carl Carla Carlos Carmen Carol Caroline Catherine Cecilia Charles Chloe Chris Christina Christine Christoph Christopher
Claire Clara Claudia Claus Cynthia Daniel Daniela David Deborah Denis Dennis Diana Diego Dieter Dmitri Donald Donna Dorothy
Douglas Eduardo Edward Elena Elisabeth Elizabeth Ella Emily Emma Eric Erik Ernst Esther Ethan Eva Evelyn Fatima Felix Fernando
Francesca Francisco Franz Frederic Frederick Friedrich Gabriel Gary Georg George Gerald Gerhard Giovanni Giulia Gregory Guillaume
Gustav Hannah Hans Harold Harry Hassan Heather Heidi Heinrich Helen Helena Helga Henri Henry Hiroshi Hugo Ian Ibrahim Ines Ingrid
Irene Isabel Isabella Ivan Jack Jacob Jacqueline Jacques James Jamie Jan Jane Janet Jason Javier Jean Jeffrey Jennifer Jeremy
Jerry Jessica Joan Joanna Johan Johann Johannes John Jonas Jonathan Jorge Jose José Josef Joseph Joshua Joyce Juan Judith Julia
Julian Julie Jun Jürgen Justin Karen Karin Karl Katarzyna Katharina Katherine Kathleen Keith Kelly Kenneth Kevin Kim Klaus Kumar
Kyle Lara Larry Lars Laura Lauren Laurent Lena Leon Leonardo Li Linda Lisa Louis Louise Luca Lucas Lucia Luis Lukas Magdalena
Manfred Manuel Marco Marcus Margaret Maria María Marie Marion Mario Markus Marta Martha Martin Martina Mary Mateo Matthew Matthias
Maurice Max Maximilian Megan Mehmet Melissa Mia Michael Michel Michelle Miguel Mohamed Mohammed Monica Monika Muhammad Nadia Nancy
Natalia Natalie Nathan Nicholas Nicolas Nicole Nina Noah Nora Norbert Oliver Olivia Olga Oscar Otto Pablo Pamela Patricia Patrick
Paul Paula Pauline Pedro Peter Petra Philip Philippe Pierre Piotr Priya Rachel Rafael Rahul Rainer Ralf Raymond Rebecca Renate
Richard Robert Roberto Roger Roland Ronald Rosa Ruth Ryan Sabine Samantha Samuel Sandra Sara Sarah Scott Sean Sebastian Sergei
Sergio Sharon Silvia Simon Sofia Sophia Sophie Stefan Stefanie Stephanie Stephen Steven Susan Susanne Sven Sylvie Tatiana Teresa
Theresa Thomas Tim Timothy Tobias Tom Tomas Tomasz Ulrich Ursula Uwe Valentina Vera Veronica Victor Vincent Vladimir Walter Wei
Werner William Wolfgang Yasmin Yuki Yusuf Yves Zoe""".split())
NO_NAMES = frozenset("""
A Account Address All An And Bank Board Client Colleague Colleagues Committee Company Customer Customers Damen Department
Details Editor Email Everyone Form Friday Friend Friends Guest Herren If In Info Information It Ladies Madam Madame Manager Mail
Member Members Monday Monsieur My Number Office Our Page Parents Phone Reader Readers Sales Santa Saturday School Service Sir Sirs
Store Street Student Students Sunday Support Team Thank Thanks The This Thursday Tuesday University Us User Users We Wednesday World
You Your""".split())
TITLE = r"(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Señor|Señora)\b\.?"
# Words that announce a name right after them; after a closing it may stand on a line below.
NAME_CUE = re.compile(r"(?i:\b(?:(?:name|nombre|nom)(?:[ \t]*:|'s| is)|named|contact(?: person)?|attn|signed(?: by)?|je m'appelle|"
                      r"ich heiße|me llamo)[ \t]*[:,-]?[ \t]*|\b(?:dear|regards|sincerely)\b[ \t]*[:,-]?\s*)$")
CUE_WORDS = frozenset("Attn Contact Dear Named Regards Signed Sincerely".split())
NAME_WORD = (rf"(?!{TITLE})(?:[A-ZÀ-ÖØ-ÞĀ-ž]['’])?[A-ZÀ-ÖØ-ÞĀ-ž][a-zß-öø-ÿĀ-ž]+(?:[A-Z][a-z]+)?"
             r"(?:-[A-ZÀ-ÖØ-ÞĀ-ž][a-zß-öø-ÿĀ-ž]+)?\b")
NAME_LINK = r" (?:[A-Z]\. )?(?:(?:van|von|de|del|della|der|den|la|le|du|da|dos|di|bin|al) ){0,2}"
# A run of capitalised words, with a title before it.
NAME_RUN = re.compile(rf"\b(?P<title>{TITLE} )?(?P<run>{NAME_WORD}(?:{NAME_LINK}{NAME_WORD})*)")
NAME_WORDS = re.compile(NAME_WORD)
WEAK = (
    ("local_phone", re.compile(r"(?<![0-9+.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9-])")),
    ("social_security", re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")),
    ("iban", re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b")),
)
CUES = re.compile(r"phone|tel|call|mobile|fax|contact|ssn|social security|iban|account|bank|name|dear|signed|regards|"
                  r"email|mail|card|address|telefon|konto|nombre|nom", re.I)
COUNTER_CUES = re.compile(r"order|invoice|version|isbn|part|serial|ref|article|ticket|figure|table|street|university", re.I)
COUNTRIES = frozenset("AT BE CH CZ DE DK ES FI FR GB GR HU IE IT LU NL NO PL PT SE".split())


def _luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right; each is found from its ``@``, which keeps long runs linear."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        # A run without an address is not read again from the next sign on.
        done = domain.end() if domain else at + 1
        if domain:
            yield start, done
        at = text.find("@", done)


def firm_spans(text: str) -> list[tuple[str, int, int]]:
    """Emails, IP addresses, card and international phone numbers of a text."""
    out = [("email", a, b) for a, b in _emails(text)]
    out += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for kind, pattern, least, most in (("card", CARD, 14, 19), ("phone", PHONE, 10, 15)):
        for m in pattern.finditer(text):
            digits = "".join(filter(str.isdigit, m[0]))
            if least <= len(digits) <= most and (kind == "phone" or _luhn(digits)):
                out.append((kind, *m.span()))
    return out


def name_spans(text: str) -> Iterator[tuple[int, int]]:
    """Runs of capitalised words that a title, a word before them or a first name
    in them marks as a person's name. A title belongs to its name; words that name no
    person end it."""
    for m in NAME_RUN.finditer(text):
        spans = [w.span() for w in NAME_WORDS.finditer(text, *m.span("run"))]
        words = [text[a:b] for a, b in spans]
        cue, k = bool(NAME_CUE.search(text[max(0, m.start() - 30):m.start()])), 0
        while k < len(words):
            titled = bool(m["title"]) and not k
            last = k + titled
            while last < len(words) and words[last] not in NO_NAMES:
                last += 1
            last -= 1
            if words[k] in CUE_WORDS and not titled:
                cue = True
            elif titled or (last >= k and (cue or (words[k] in FIRST_NAMES and last > k))):
                yield m.start() if titled else spans[k][0], spans[last][1]
                cue, k = False, last
            else:
                cue = False
            k += 1


def _form(kind: str, found: str) -> int:
    """Whether a candidate's own structure is valid."""
    digits = "".join(filter(str.isdigit, found))
    if kind == "local_phone":
        return int(digits[0] not in "01" and digits[3] not in "01")
    if kind == "social_security":
        return int(digits[:3] not in ("000", "666") and digits[0] != "9" and digits[3:5] != "00" and digits[5:] != "0000")
    if kind == "iban":
        plain = found.replace(" ", "")
        return int(int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1)
    if kind == "person":
        return 1 if re.match(TITLE + " ", found) else -1
    return 1


def _gazetteer(kind: str, found: str) -> int:
    """Whether a list knows a part of the candidate."""
    if kind == "person":
        return -1 if FIRST_NAMES.isdisjoint(found.split()) else 1
    if kind == "iban":
        return int(found[:2] in COUNTRIES)
    return -1


def _context(kind: str, text: str, start: int) -> int:
    """What the words just before a candidate say."""
    before = text[max(0, start - 30):start]
    if kind == "person" and NAME_CUE.search(before):
        return 1
    return 1 if CUES.search(before) else 0 if COUNTER_CUES.search(before) else -1


def candidates(text: str | None) -> list[tuple]:
    """All spans of a text in the form of ``SPANS``, in order; a missing text has none."""
    if not text:
        return []
    firm = firm_spans(text)
    starts, ends = [], []  # of the stretches that firm spans cover
    for a, b in sorted((a, b) for _, a, b in firm):
        if ends and a <= ends[-1]:
            ends[-1] = max(ends[-1], b)
        else:
            starts.append(a)
            ends.append(b)
    found = [(kind, a, b, True) for kind, a, b in firm]
    weak = [(kind, *m.span()) for kind, pattern in WEAK for m in pattern.finditer(text)]
    weak += [("person", *span) for span in name_spans(text)]
    found += [(kind, start, end, False) for kind, start, end in weak
              if bisect_right(ends, start) == bisect_left(starts, end)]
    out = []
    for kind, a, b, base in sorted(found, key=lambda s: (s[1], KINDS.index(s[0]))):
        held = text[a:b]
        votes = [_form(kind, held), _gazetteer(kind, held), _context(kind, text, a)]
        features = [float(kind == k) for k in KINDS] + [
            (b - a) / 20, sum(map(str.isdigit, held)) / (b - a), float(a == 0 or text[a - 1].isspace()),
            float(b == len(text) or not text[b].isalnum()), float(votes[0]), float(votes[1]), float(votes[2])]
        out.append((kind, a, b, base, votes, features))
    return out


def find_spans(texts: pd.Series) -> pd.Series:
    """:func:`candidates` of a text column."""
    names = ("kind", "start", "end", "base", "votes", "features")
    return pd.Series([[dict(zip(names, s)) for s in candidates(t)] for t in texts], dtype=object)


def train_classifier(features: np.ndarray, chance: np.ndarray, steps: int = 25) -> np.ndarray:
    """Weights (the constant last) of a logistic regression on probabilities, by Newton steps."""
    x = np.column_stack((features, np.ones(len(features))))
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-x @ w))
        gradient = x.T @ (p - chance) + w
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(len(w)), gradient)
    return w


def personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  threshold: float = 0.5) -> DataFrame:
    """One row per row of ``docs``: ``doc_id`` and ``spans`` (kind, start, end, base),
    by start and then kind in the order of ``KINDS``.

    Positions count code points, the end is exclusive. ``base`` marks firm patterns.
    A weaker candidate stays if the classifier gives it ``threshold`` or more; one that
    overlaps a firm span is left out. Missing and empty texts have no spans.
    """
    found = settled(docs.select(column(id_column).alias("doc_id"), F.pandas_udf(find_spans, SPANS)(column(text_column)).alias("spans")))
    spans = found.select("doc_id", F.inline("spans"))
    model = fit_labels(spans.select("votes"), N_LABELERS)
    labelled = spans.select("doc_id", "start", "features", model.probability([F.get("votes", F.lit(i)) for i in range(N_LABELERS)]).alias("chance"))
    # The spans with the smallest hashes are a repeatable random sample. Only about twice
    # as many as wanted are sorted, so that few of them reach the driver.
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", "start", "features"), 11) / float(1 << 53)
    share = 2 * TRAINING_SPANS / max(spans.count(), 1)
    sample = labelled.where(draw < share).orderBy(draw).limit(TRAINING_SPANS).select("features", "chance").collect()
    width = len(KINDS) + 7
    weights = train_classifier(np.array([r["features"] for r in sample]).reshape(-1, width),
                               np.array([r["chance"] for r in sample], float))

    def sure(span: Column) -> Column:
        score = F.lit(float(weights[-1]))
        for i, w in enumerate(weights[:-1]):
            score = score + F.get(span["features"], F.lit(i)) * float(w)
        return span["base"] | (1 / (1 + F.exp(-score)) >= threshold)

    kept = F.transform(F.filter("spans", sure), lambda s: F.struct(s["kind"], s["start"], s["end"], s["base"]))
    return found.select("doc_id", kept.cast("array<struct<kind:string,start:int,end:int,base:boolean>>").alias("spans"))
