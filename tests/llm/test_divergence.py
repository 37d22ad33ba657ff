"""Divergence of sources against a plain count."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from armada.llm import divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string, n string, total string, value string, block string"


def expected(docs, least_docs):
    """All rows by brute force over dictionaries."""
    counts, spread, out = defaultdict(Counter), defaultdict(Counter), set()
    for lang, source, text in docs:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", "".join(c.lower() if c < "\x80" else c for c in text))
        counts[lang, source].update(words)
        spread[lang].update(set(words))
    for lang, source in list(counts):
        kept = [t for t, n in spread[lang].items() if n >= least_docs]
        def p(count):
            total = sum(count[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 2) // total for t in kept}
        f = lambda a, b: (a - b) ** 2 // (a + b)
        own = p(counts[lang, source])
        whole = p(sum((c for (l, _), c in counts.items() if l == lang), Counter()))
        pairs = []
        for l, other in counts:
            if l == lang and other != source:
                q = p(counts[lang, other])
                pairs.append((-sum(f(own[t], q[t]) for t in kept), other.encode(), other))
        terms = [(-f(own[t], whole[t]), t.encode(), t) for t in kept if counts[lang, source][t] and own[t] > whole[t]]
        for part, rows in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
            out |= {(lang, source, part, item, -value, i) for i, (value, _, item) in enumerate(rows, 1)}
    return out


def test_divergence_equals_a_plain_count(spark, monkeypatch):
    draw = random.Random(4)
    words = ["".join(draw.choices("abcDEéß中", k=draw.randint(1, 3))) for _ in range(150)]
    docs = [(draw.choice(["en", "", "de"]), draw.choice("abcdefg"), " ".join(draw.choices(words, weights=range(1, 151), k=draw.randint(0, 60))))
            for _ in range(300)]
    docs += [("en", "only digits", "12 3.4 _"), ("xx", "alone", "word"), ("yy", "p", ""), ("yy", "q", "rare"), ("", "", "it's a-b_c 1x2 " * 3)]
    docs += [("en", "a", "long words " * 20_000)] * 2
    rows = [(i, text or None, lang or None, source or None, *["x"] * 5) for i, (lang, source, text) in enumerate(docs)]
    monkeypatch.setattr(divergence, "CELLS", 60)  # several blocks a language
    got = divergence.source_divergence(spark.createDataFrame(rows, SCHEMA), least_docs=5).collect()
    assert {tuple(r) for r in got} == expected(docs, 5) and len(got) == len(expected(docs, 5))
    assert divergence.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0


def test_quadtree_prices_every_pair(monkeypatch):
    draw = np.random.default_rng(0)
    monkeypatch.setattr(divergence, "WALKED", 50)  # the walk goes on in parts
    for rows, columns, share in ((1, 5, 0.5), (2, 1, 1.0), (5, 9, 0.0), (9, 40, 0.1), (17, 6, 0.7)):
        row, column = np.nonzero(draw.random((rows, columns)) < share)
        values, zero = draw.integers(1, 10**9, len(row)), draw.integers(1, 10**6, rows)
        full = np.repeat(zero[:, None], columns, axis=1)
        full[row, column] = values
        expected = np.array([[divergence.price(full[a], full[b]).sum() for b in range(rows)] for a in range(rows)])
        got = divergence.pair_sums(divergence.QuadTree(row, column, (rows, columns)), values, zero)
        assert (got == np.triu(expected, 1)).all()
