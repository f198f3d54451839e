"""Ranked search against scoring every document for every item."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from cardpulse.llm import search
from tests.llm.documents import WORDS, odd_documents, prose


def terms(text: str | None) -> list[str]:
    return [t.translate({c: c + 32 for c in range(65, 91)}) for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def ranking(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    bags = [(i, Counter(terms(text))) for i, text in docs]
    lengths = [sum(bag.values()) for _, bag in bags]
    n, total = sum(length > 0 for length in lengths), sum(lengths)
    out = []
    for item, text in items:
        scores = Counter()
        for term in terms(text):
            weight = math.floor(1000 * math.log((2 * n + 2) / (2 * sum(term in bag for _, bag in bags) + 1)))
            for row, ((_, bag), length) in enumerate(zip(bags, lengths)):
                if bag[term]:
                    norm = 25 + 75 * length * n // total
                    scores[row] += weight * (10**9 * bag[term] // (1000 * bag[term] + 8 * norm))
        best = sorted((-s, docs[row][0] is None, docs[row][0], row) for row, s in scores.items() if s > 0)[:k]
        out += [(item, rank, doc, -s) for rank, (s, _, doc, _) in enumerate(best, 1)]
    return out


def test_skipping_loses_no_document(monkeypatch):
    monkeypatch.setattr(search, "RANGE", 64)
    rng = np.random.default_rng(2)
    doc, term = np.divmod(np.flatnonzero(rng.random(3000 * 12) < np.tile(1 / np.arange(1, 13) ** 2, 3000)), 12)
    worth = rng.integers(1, 30, len(doc)) * (term + 1) ** 3
    ids = rng.permutation(3000)
    postings = search.Postings(ids, doc, term, worth, 12)
    for size in range(1, 12):
        terms, times = np.sort(rng.choice(12, size, replace=False)), rng.integers(1, 4, size)
        best = search.Best(10)
        postings.search(terms, times, best)
        scores = np.zeros(3000, np.int64)
        for t, n in zip(terms, times):
            np.add.at(scores, doc[term == t], n * worth[term == t])
        order = np.lexsort((ids, -scores))[:10]
        assert best.scores.tolist() == scores[order].tolist() and best.ids.tolist() == ids[order].tolist()


@pytest.mark.parametrize("part_bytes", [16_000_000, 3000])
def test_ranking(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(search, "PART_BYTES", part_bytes)
    rng = np.random.default_rng(8)
    common = np.array(["the", "of", "été", *WORDS])
    share = 1 / np.arange(1, len(common) + 1)
    texts = [None, "", "...", "The", "the the the", prose(1, 20_000)]
    texts += [" ".join(rng.choice(common, int(rng.integers(1, 90)), p=share / share.sum())) for _ in range(150)]
    texts += texts[6:40]
    docs = odd_documents(spark, texts)
    items = [(1, "THE of Garnet, garnet"), (2, "orchid"), (3, "nowhere"), (4, ""), (5, " ".join(common)), (5, "nectar ÉTÉ"), (6, texts[9])]
    table = spark.createDataFrame([*items, items[0], (7, None), (None, "the")], "item_id long, text string")
    found = search.search_documents(docs, table, k=7).collect()
    want = ranking([(r.doc_id, r.text) for r in docs.collect()], items, 7)
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, want))
    assert search.search_documents(docs.limit(0), table).count() == search.search_documents(docs, table.limit(0)).count() == 0
