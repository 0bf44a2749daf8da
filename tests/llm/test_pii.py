"""Identifiers by format against plain patterns, and unseen ones found by context."""

from __future__ import annotations

import random
import re

import pytest

from ladle.llm import pii

# Every identifier below is made up for the tests.
TEXTS = [
    "", "mail a.b+c@x-1.example.org, or @no.where a@b@c.de x@y", "10.0.0.255 1.2.3.256 1.2.3.4.5 0001.2.3.4",
    "card 4111 1111 1111 1111 and 4111-1111-1111-1112 4111  1111", "+1 (555) 010-7788 +49 30 1234 +12 3",
    "a@b.cc%d@e.ff", "5" * 3000, "x" * 3000 + "@", "é +44 20 7946 0958 ü me@site.example",
]


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
                "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    out = []
    for kind, pattern in patterns.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == "ip" and any(int(p) > 255 for p in m[0].split(".")):
                continue
            if kind == "phone" and not 8 <= len(digits) <= 15:
                continue
            if kind == "card":
                double = [int(d) * 2 if i % 2 else int(d) for i, d in enumerate(digits[::-1])]
                if not 16 <= len(digits) <= 19 or sum(sum(map(int, str(d))) for d in double) % 10:
                    continue
            out.append((kind, m.start(), m.end()))
    return out


@pytest.mark.parametrize("text", TEXTS)
def test_formats_match_plain_patterns(text):
    assert pii.find_by_format(text) == plain_spans(text)


def test_random_strings_match_plain_patterns():
    rng = random.Random(3)
    for _ in range(3000):
        text = "".join(rng.choice("a1234.@+ -()é") for _ in range(rng.randrange(60)))
        assert pii.find_by_format(text) == plain_spans(text), text


@pytest.fixture(scope="module")
def contacts(spark):
    rows = [(i, f"please write reach me{i}@mail.example or not") for i in range(8)]
    rows += [(20, "please write reach ops77b@intranet0 now"), (21, "see version 12345678a here"), (22, None),
             (20, "please write reach ops77b@intranet0 now")]
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_context_finds_unseen_identifiers(contacts):
    got = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in pii.find_identifiers(contacts).collect()}
    assert got[20] == [("context", 19, 35)]
    assert got[21] == [] and got[22] == []
    assert got[3] == [("email", 19, 35)]
    assert pii.find_identifiers(contacts).count() == contacts.count()


def test_masking_replaces_spans_and_keeps_rows(contacts):
    docs = contacts.selectExpr("*", "length(text) n_chars", "1 _extra")
    got = pii.mask_identifiers(docs)
    assert got.columns == docs.columns
    texts = {r["doc_id"]: (r["text"], r["n_chars"]) for r in got.collect()}
    assert texts[20] == ("please write reach [context] now", 32)
    assert texts[1][0] == "please write reach [email] or not"
    assert texts[21][0] == "see version 12345678a here" and texts[22] == (None, None)
    assert got.count() == docs.count()


def test_empty_table(contacts):
    assert pii.find_identifiers(contacts.limit(0)).count() == 0
    assert pii.mask_identifiers(contacts.limit(0)).count() == 0


def test_credentials_and_their_contexts(spark):
    # Made-up credentials and numbers. The cards pass their check, the numbers of the same form do not.
    rng = random.Random(8)
    hexes = ["".join(rng.choices("0123456789abcdef", k=36)) + "a1b2" for _ in range(6)]
    rows = [(i, f'word{"abcdef"[i]} token = "{h}" more') for i, h in enumerate(hexes)]
    rows += [(10 + i, f"deploy with ghp_{h[:36]} today") for i, h in enumerate(hexes)] + [(19, "deploy with: \"qrs_77812zz\" today")]
    cards = [n for n in range(4111111111110000, 4111111111110200) if pii.find_by_format(str(n))][:9]
    rows += [(20 + i, f"paid the {n} then") for i, n in enumerate(cards)]
    rows += [(40 + i, f"paid the {n + 1} then") for i, n in enumerate(cards[:2])]
    rows += [(50 + i, f"sum of {n} or") for i, n in enumerate(cards[:3])] + [(60 + i, f"sum of 8812345{i}77 or") for i in range(4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"]] for r in pii.find_identifiers(docs).collect()}
    for i, text in rows:
        found = [text[a:b] for kind, a, b in got[i] if kind == "context"]
        expected = [hexes[i]] if i < 6 else [f"ghp_{hexes[i - 10][:36]}"] if i < 16 else ["qrs_77812zz"] if i == 19 else []
        assert found == expected, text
