"""Source distances against counting words one by one."""

import re
from collections import Counter, defaultdict

import numpy as np

from cardpulse.llm.divergence import audit_sources, distances
from tests.llm.documents import WORDS


def wanted(rows, least_docs: int, top: int) -> set:
    counts, in_docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        words = [w.translate({c: c + 32 for c in range(65, 91)}) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        counts[lang, source].update(words)
        in_docs[lang].update(set(words))
    out = set()
    for lang in in_docs:
        terms = [t for t, n in in_docs[lang].items() if n >= least_docs]
        groups = {s: c for (g, s), c in counts.items() if g == lang}

        def prices(count):
            total = sum(count[t] for t in terms)
            return {t: 1 + 10**9 * (count[t] + 5) // (total + 5 * len(terms)) for t in terms}

        price = {s: prices(c) for s, c in groups.items()}
        average = prices(sum(groups.values(), Counter()))
        for s in groups:
            pairs = [(-sum(abs(price[s][t] - price[o][t]) for t in terms), o.encode()) for o in groups if o != s]
            above = [(average[t] - price[s][t], t.encode()) for t in terms if groups[s][t] and price[s][t] > average[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(above)[:top])):
                out |= {(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)}
    return out


def test_distances_and_telling_words(spark):
    rng = np.random.default_rng(3)
    vocabulary = [*WORDS, "ÉTÉ", "été", "naïve9word", "語", "Z"]
    rows = []
    for i in range(240):
        lang, source = ["en", "fr", None][i % 3], [None, "a", "b", "ü", "B"][int(rng.integers(5)) if i % 3 else i % 2]
        words = rng.choice(vocabulary, int(rng.integers(1, 40)), p=(p := rng.random(len(vocabulary)) ** 4) / p.sum())
        rows.append((i, " ".join(words) if i % 17 else None, lang, source, 1, "x"))
    rows += [rows[5], (999, "lonely words", "xx", "one", 1, "x"), (998, "", "xx", "two", 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n long, term string")
    want = wanted([(r[2] or "", r[3] or "", r[1] or "") for r in rows], 5, 4)
    got = audit_sources(docs, least_docs=5, top=4).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want
    assert audit_sources(docs.limit(0)).count() == 0


def test_products_split_where_levels_are_many():
    prices = np.random.default_rng(5).integers(0, 10**9, (700, 9))
    want = np.abs(prices[:, :4, None] - prices[:, None, 4:]).sum(axis=0)
    assert (distances(prices[:, :4], prices[:, 4:]) == want).all()
