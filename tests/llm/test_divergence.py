"""Divergence between sources against exact arithmetic over all terms and pairs."""

import random
import re
from collections import Counter, defaultdict

import pytest

from oncosieve.llm import divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string, total long, n long"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def rows():
    """Made-up texts of words that share prefixes; a rare language, groups without terms, missing values, a long text."""
    rng = random.Random(9)
    words = [stem + end for stem in ("a", "Ab", "abcdef", "abcdeg", "é", "Éa", "日本", "zz") for end in ("", "x", "xyzxyz", "ñ", "o9o")]
    texts = [(" ".join(rng.choices(words, range(1, len(words) + 1), k=rng.randint(0, 12))), lang, source)
             for lang, source in [("en", "s1"), ("en", "s2"), ("en", "é"), ("fr", "s1"), (None, None)] for _ in range(12)]
    texts += [("", "en", "empty"), (None, "en", None), ("123 4_5", "en", "s1"), ("once only", "rare", "s1"), (None, "rare", "s2"),
              ("abcdef" * 30_000 + " a" * 50_000, "en", "s2"), texts[0]]
    return [(i, *t, "clash", None, i) for i, t in enumerate(texts)]


def expected(rows, least, top):
    occurrences, documents, kept = defaultdict(Counter), Counter(), defaultdict(set)
    for _, text, lang, source, *_ in rows:
        found = [w.translate(LOWER) for w in re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        occurrences[lang or "", source or ""].update(found)
        documents.update((lang or "", w) for w in set(found))
    for (lang, word), n in documents.items():
        if n >= least:
            kept[lang].add(word)

    def shares(counts, terms):
        total = sum(counts[t] for t in terms)
        return {t: 1 + 10 ** 9 * (counts[t] + 5) // (total + 5 * len(terms)) for t in terms}

    everywhere = defaultdict(Counter)
    for (lang, _), counts in occurrences.items():
        everywhere[lang].update(counts)
    usual = {lang: shares(counts, kept[lang]) for lang, counts in everywhere.items()}
    own = {group: shares(counts, kept[group[0]]) for group, counts in occurrences.items()}
    out = []
    for (lang, source), share in own.items():
        pairs = [(-sum(abs(p - own[lang, other][t]) for t, p in share.items()), other.encode())
                 for its, other in own if its == lang and other != source]
        more = [(usual[lang][t] - p, t.encode()) for t, p in share.items() if occurrences[lang, source][t] and p > usual[lang][t]]
        for part, items in (("pair", sorted(pairs)), ("term", sorted(more)[:top])):
            out += [(lang, source, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(items)]
    return sorted(out)


@pytest.mark.parametrize("prefixes", [(), (1,), (2, 5), (3, 8)])
def test_divergence_matches_exact_arithmetic(spark, prefixes):
    docs = spark.createDataFrame(rows(), SCHEMA).repartition(3)
    found = divergence.source_divergence(docs, least=5, prefix_bytes=prefixes, top=6)
    assert sorted(tuple(r) for r in found.collect()) == expected(rows(), 5, 6)


def test_many_blocks_of_terms_and_no_documents(spark, monkeypatch):
    monkeypatch.setattr(divergence, "BLOCK_CELLS", 8)
    docs = spark.createDataFrame(rows(), SCHEMA)
    assert sorted(tuple(r) for r in divergence.source_divergence(docs, 5, top=6).collect()) == expected(rows(), 5, 6)
    assert divergence.source_divergence(docs.limit(0)).collect() == []
