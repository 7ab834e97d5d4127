"""Phrase mining against plain counts over small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from vulnstate.llm import collocations

SCHEMA = "doc_id long, text string, lang string, n long, phrase string"


def plain_collocations(docs, least=10, share=50, top=2000):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in docs:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for n in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    found = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        rows = []
        for p, a in candidates.items():
            if any(p in (q[:-1], q[1:]) and 100 * b >= share * a for q, b in candidates.items() if len(q) > len(p)):
                continue
            score, _, left, right = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), left, right))
        found += [(lang, rank, p.decode(), -a, left, right, totals[lang], -s) for rank, (s, a, p, left, right) in enumerate(sorted(rows)[:top], 1)]
    return sorted(found)


def made_up_texts(seed, n, words):
    rng = random.Random(seed)
    vocabulary = [f"w{k}" for k in range(words)] + ["É", "New", "new", "York", "\x0b", "a.b", "x y"]
    passage = " ".join(rng.choices(vocabulary, k=60))
    texts = []
    for _ in range(n):
        parts = [rng.choice([" ", "  ", "\t", ", ", ".", "\n", " "]).join(rng.choices(vocabulary, weights=range(len(vocabulary), 0, -1), k=rng.randint(0, 30))) for _ in range(4)]
        texts.append(" ".join([*parts, *([passage] if rng.random() < 0.5 else [])]))
    return [(t, rng.choice(["en", "en", "de", None])) for t in texts]


@pytest.mark.parametrize("seed, words", [(1, 4), (2, 30), (3, 200)])
def test_phrases_equal_plain_counts(spark, monkeypatch, seed, words):
    # So that the counts of one task are handed on in parts, and to several buckets.
    monkeypatch.setattr(collocations, "COUNTED", 500)
    monkeypatch.setattr(collocations, "BUCKET_BYTES", 10_000)
    docs = [*made_up_texts(seed, 150, words), (None, "en"), ("", "en"), (" \t.", "fr"), ("same word " * 3000, "en"), ("a " * 500, "und"), ("lone", "it")]
    df = spark.createDataFrame([(1, t, lang, 5, "x") for t, lang in docs], SCHEMA)
    expected = plain_collocations(docs)
    assert len(expected) > 20
    assert sorted(tuple(r) for r in collocations.collocations(df).collect()) == expected
    few = sorted(tuple(r) for r in collocations.collocations(df, top=3, least=12, share=80).collect())
    assert few == plain_collocations(docs, 12, 80, 3)


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    big = 3_000_000_019
    counts = [("en", b"a b", big), ("en", b"a", big + 1), ("en", b"b", big + 2)]
    monkeypatch.setattr(collocations, "phrase_counts", lambda docs, *_: docs.sparkSession.createDataFrame(counts, "lang string, phrase binary, n long"))
    row = collocations.collocations(spark.createDataFrame([], SCHEMA)).first()
    assert (row.score, row.n) == (1_000_000 * big * big // ((big + 1) * (big + 2)), 2 * big + 3)


def test_every_phrase_has_one_chunk():
    words = random.Random(4).choices("abcdefgh", k=2000)
    text = " ".join(words).encode()
    chunks = list(collocations.chunks_of(text))
    assert len(chunks) > 10
    owned = [chunk.partition(b"\r") for chunk in chunks]
    assert b"".join(own for own, _, _ in owned) == text + b"\n"
    for (_, _, following), (own, _, more) in zip(owned, owned[1:], strict=False):
        assert (own + more).startswith(following) and len(following.split()) == 2
    assert {*chunks[1:-1]} <= {*collocations.chunks_of(b"other start, " + text + b" other end")}


def test_a_table_without_texts_has_no_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).collect() == []
