"""Learnt scores, by accuracy on labels held out from learning."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardpulse.llm.labelled import held_out
from cardpulse.llm.quality import document_quality, fit_quality, labelled_features, preference_pairs, score_quality
from cardpulse.llm.toxicity import document_toxicity, fit_toxicity, marginals, messages, score_toxicity, surroundings
from cardpulse.sources.tables import read_table
from tests.llm.documents import odd_documents, prose


@pytest.mark.parametrize("query, label, least", [(document_quality, "quality", 0.95), (document_toxicity, "toxic", 0.85)])
def test_held_out_accuracy(spark, query, label, least):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored = query(spark, folder).join(read_table(spark, folder, "labels"), "doc_id")
    rows = scored.filter("held_out").select("predicted", F.col(label).alias("truth"), "score").toPandas()
    assert rows["score"].between(0, 1).all()
    recall = [(rows["predicted"] == rows["truth"])[rows["truth"] == kind].mean() for kind in (0, 1)]
    assert min(recall) >= least, recall


def test_odd_rows_and_spans(spark):
    # Made up: "vileword" stands for an insult.
    texts = [prose(i, 40) + (" Vileword, vileword!" if i % 2 else "") for i in range(80)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2, i % 2) for i in range(80)], "doc_id long, toxic int, quality int")
    model = fit_toxicity(docs, labels)
    odd = odd_documents(spark, [None, "", " \n", "été vileword vileword ok", prose(3, 30_000)])
    out = {r.doc_id: r for r in score_toxicity(odd, model).collect()}
    assert out[3].toxicity > 0.5 and [tuple(s) for s in out[3].toxic_spans] == [(4, 21)]
    assert all(out[i].toxicity < 0.5 and not out[i].toxic_spans for i in (0, 1, 2, 4, None))
    assert score_toxicity(odd.limit(0), model).count() == 0

    scores = {r.doc_id: r.quality_score for r in score_quality(odd, fit_quality(docs, labels)).collect()}
    assert all(0 <= s <= 1 for s in scores.values())
    nothing = fit_quality(docs, labels.limit(0)), fit_toxicity(docs, labels.limit(0))
    assert score_quality(odd, nothing[0]).filter("quality_score < 0.3").count() == 0
    assert score_toxicity(odd, nothing[1]).filter("toxicity > 0.1").count() == 0


def test_quality_learns_from_every_labelled_document(spark):
    docs = spark.createDataFrame([(i, prose(i, 30)) for i in range(6000)], "doc_id long, text string")
    labels = docs.select("doc_id", F.when(F.col("doc_id") % 100 == 0, 0).otherwise(1).alias("quality"))
    rows = labelled_features(docs.unionByName(docs.withColumn("doc_id", F.col("doc_id") + 6000)), labels)
    learnt = labels.filter(~held_out(F.col("doc_id")))
    assert rows.count() == learnt.count() > 4500
    assert rows.join(learnt, "doc_id").filter("label = quality").count() == learnt.count()

    # Far more good documents than bad ones, in parts that each need some of both.
    good, bad = learnt.filter("quality = 1").count(), learnt.filter("quality = 0").count()
    rows = rows.withColumn("features", F.array(F.col("doc_id").cast("double")))
    pairs = preference_pairs(rows, good, bad, 2, part_rows=500, least=20)
    assert pairs.count() >= 2 * good and pairs.filter("first_better = 1").count() * 2 == pairs.count()


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(0)
    toxic, moves = rng.normal(size=(4, 1)), rng.normal(size=(2, 2))
    weight = {}
    for number in range(16):
        path = [number >> t & 1 for t in range(4)]
        weight[tuple(path)] = np.exp(
            sum(toxic[t, 0] * s for t, s in enumerate(path)) + sum(moves[a, b] for a, b in zip(path, path[1:]))
        )
    total = sum(weight.values())
    want = [sum(w for p, w in weight.items() if p[t]) / total for t in range(4)]
    assert np.allclose(marginals(toxic, np.ones((4, 1), bool), moves)[0][:, 0], want)


def test_blocks_equal_one_long_chain():
    """Texts cut into blocks score as texts in one piece do."""
    rng = np.random.default_rng(1)
    moves = np.array([[1.0, -2.0], [-1.5, 1.0]])
    before, after = surroundings(moves)
    lengths = [4, 1, 31, 8, 12]
    scores = [rng.normal(-1, 3, size=n) for n in lengths]
    want = [
        marginals(s[:, None], np.ones((len(s), 1), bool), moves, (before @ np.exp(moves))[None], after[None])[0][:, 0]
        for s in scores
    ]
    text, toxic, there = [], [], []
    for number, s in enumerate(scores):
        for start in range(0, len(s), 4):
            part = s[start:start + 4]
            text.append(number)
            toxic.append(np.pad(part, (0, 4 - len(part))))
            there.append(np.arange(4) < len(part))
    toxic, there = np.array(toxic).T, np.array(there).T
    found = marginals(toxic, there, moves, *messages(toxic, there, moves, np.array(text)))[0]
    assert np.allclose(found.T[there.T], np.concatenate(want))


def test_neutral_words_in_front_change_nothing():
    moves = np.array([[1.0, -2.0], [-1.5, 1.0]])
    score = np.array([0.4, -1.0, 2.0])
    found = []
    for ahead in (0, 1, 20, 38):
        toxic = np.concatenate([np.full(ahead, -8.0), score])[:, None]
        there = np.ones_like(toxic, bool)
        around = messages(toxic, there, moves, np.zeros(1, int))
        found.append(marginals(toxic, there, moves, *around)[0][ahead:, 0])
    assert np.allclose(found, found[0])
