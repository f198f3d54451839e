"""Mixing sources against a plain version of the shares, and its texts."""

from collections import Counter
from fractions import Fraction

from cardpulse.llm.mixing import mix_sources, mixed_texts
from tests.llm.documents import prose

#: Made up: one large source, small ones that reach their cap, and odd texts.
SIZES = {"alpha": [900, 3000, 40, 0], "beta": [5, 7], "été": [1], "gamma": [400] * 12, None: [60, 30], "": [20]}


def documents(spark):
    rows = [(f"{source}-{i}", prose(i, n) if n else [None, "", " \n\t "][i % 3], source)
            for source, sizes in SIZES.items() for i, n in enumerate(sizes)]
    rows.append(rows[0])
    return spark.createDataFrame([(i, t, s, 1, "x") for i, (_, t, s) in enumerate(rows)], "doc_id long, text string, source string, size long, name string")


def wanted_targets(sizes: dict) -> dict:
    names = sorted([s for s in sizes if s is not None]) + [s for s in sizes if s is None]
    weights = {s: i % 3 + 1 for i, s in enumerate(names)}
    full: set = set()
    while True:
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        share = {s: Fraction(left * weights[s], sum(w for t, w in weights.items() if t not in full)) for s in names if s not in full}
        over = {s for s, v in share.items() if v > 3 * sizes[s]}
        if not over:
            return {s: float(share.get(s, 3 * sizes[s])) for s in names}
        full |= over


def test_sources_reach_their_targets(spark):
    docs = documents(spark)
    sizes: Counter = Counter()
    for r in docs.collect():
        sizes[r.source] += len((r.text or "").split())
    want = wanted_targets(sizes)
    rows = mix_sources(docs).collect()
    assert len(rows) == docs.count()
    taken: Counter = Counter()
    for r in rows:
        assert (r.source_size, round(r.target, 6)) == (sizes[r.source], round(want[r.source], 6))
        assert 0 <= r.taken <= 3 * r.size
        taken[r.source] += r.taken
    assert all(taken[s] == int(want[s] + 1e-9) for s in want)
    again = mix_sources(docs.repartition(7)).collect()
    assert sorted(map(str, again)) == sorted(map(str, rows))


def test_mixed_texts_have_the_taken_words(spark):
    docs = documents(spark).limit(14)
    mix = mix_sources(docs)
    taken = {r.doc_id: r.taken for r in mix.collect() if r.taken}
    words: Counter = Counter()
    texts = {r.doc_id: r.text for r in docs.collect()}
    for r in mixed_texts(docs, mix).collect():
        words[r.doc_id] += len(r.text.split())
        assert texts[r.doc_id].startswith(r.text)
    assert words == taken
    assert mix_sources(docs.limit(0)).count() == 0
