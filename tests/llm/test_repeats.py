"""Similarity join and byte-string removal against brute force."""

import random
from itertools import combinations

import pytest

from cardpulse.llm.ngram_join import NO_ID, NgramJoin, join_similar
from cardpulse.llm.substring_dedup import remove_repeats
from cardpulse.session import run_folder
from tests.llm.documents import WORDS, odd_documents, prose


def varied_texts() -> list[str | None]:
    rng = random.Random(4)
    base = [prose(1, 80), prose(2, 45)]
    texts: list[str | None] = [None, "", "one", "two words", "TWO words"]
    for _ in range(60):
        words = rng.choice(base).split()
        for _ in range(rng.randrange(5)):
            words[rng.randrange(len(words))] = rng.choice(WORDS)
        texts.append(" ".join(words))
    passage = prose(9, 20)
    texts += [f"{prose(100 + i, 30)}\n{passage} été {prose(200 + i, 30)}" for i in range(20)]
    return texts + [prose(5, 8000), texts[7]]


def test_similar_documents(spark):
    texts = varied_texts()
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        grams = {tuple(words[i:i + 3]) for i in range(len(words) - 2)} if len(words) > 2 else {tuple(words)} - {()}
        sets.append(grams)
    least = list(range(len(texts)))
    changed = True
    links = [(a, b) for a, b in combinations(range(len(texts)), 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            if least[a] != least[b]:
                least[a] = least[b] = min(least[a], least[b])
                changed = True
    docs = odd_documents(spark, texts)
    found = join_similar(docs, size=3, percent=90, rare=4).collect()
    assert len(found) == len(texts) + 2
    for row in found:
        if row.doc_id is not None:
            assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), least[row.doc_id])


def test_only_wanted_texts_are_shuffled(spark):
    texts = [None, "", *(prose(i, 30) for i in range(200))]
    join = NgramJoin(odd_documents(spark, texts), run_folder(spark, "texts-test"), 3, 90, 4)
    wanted = join.docs.filter("doc IN (0, 7, 9)").selectExpr("doc + 1 AS node", "doc", "body").distinct()
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = join.texts_of(wanted)
        plan = found._jdf.queryExecution().executedPlan().toString()
        rows = found.collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert sorted(tuple(r) for r in rows) == [(1, ""), (8, texts[7]), (10, texts[9])]
    # The plan lists a shuffle before what feeds it.
    shuffles = [part for part in plan.split("Exchange hashpartitioning(")[1:] if " text#" in part]
    assert len(shuffles) == 1 and "LeftSemi" in shuffles[0]


def test_equal_sets_are_reduced_in_one_shuffle(spark):
    texts = ["a b c d", "A  b c d", "a b c d", "e f g h", "", None]
    join = NgramJoin(odd_documents(spark, texts), run_folder(spark, "sets-test"), 3, 90, 4)
    sets = join.distinct_sets(join.sets())
    assert sets._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert sorted((r.doc, r.n, len(r.prefix)) for r in sets.collect()) == [(NO_ID, 2, 2), (3, 2, 2)]


@pytest.mark.parametrize("length", [50, 400])
def test_repeated_bytes(spark, length):
    texts = varied_texts() + [prose(5, 8000)[100:5000] + "x" + prose(5, 8000)[300:900]] * (length > 50)
    seen: set[bytes] = set()
    want = []
    for text in texts:
        body = (text or "").encode()
        strings = [body[i:i + length] for i in range(len(body) - length + 1)]
        gone = {i + k for i, s in enumerate(strings) if s in seen for k in range(length)}
        seen.update(strings)
        want.append((len(body), len(gone), sum(i - 1 not in gone for i in gone), bytes(c for i, c in enumerate(body) if i not in gone)))
    docs = odd_documents(spark, texts)
    found = remove_repeats(docs.filter("doc_id IS NOT NULL"), length).collect()
    assert len(found) == len(texts) + 1
    for row in found:
        assert (row.n_bytes, row.n_removed, row.n_spans, bytes(row.kept)) == want[row.doc_id]
    assert remove_repeats(docs.limit(0)).count() == 0
