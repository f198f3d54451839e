import numpy as np
from pyspark.sql import functions as F

from cardpulse.llm.neighbours import nearest_neighbours


def test_recall_against_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(3000, 24))
    vectors[100:160] = vectors[0]  # a group of equal vectors: ties go to smaller ids
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    odd = [(9001, None, 1), (9002, [0.0] * 24, 1), (9003, [float("nan")] * 24, 1), (9004, [None] * 24, 1),
           (9005, [1.0], 1), (None, vectors[1].tolist(), 1), rows[7]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, list int")
    found = nearest_neighbours(table, F.col("vec_id") % 50 == 0, list_rows=150, slice_rows=100).toPandas()
    hits = 0
    for query in range(0, 3000, 50):
        far = np.sqrt(((vectors - vectors[query]) ** 2).sum(1))
        far[query] = np.inf
        want = np.lexsort((np.arange(3000), far))[:10]
        got = found[found.query_id == query].sort_values("rank")
        assert len(got) == 10 and got["rank"].tolist() == list(range(1, 11))
        assert np.allclose(far[got.vec_id], got.score, rtol=1e-14)
        hits += len(set(want) & set(got.vec_id))
        if query in (0, 100, 150):
            assert got.vec_id.tolist() == want.tolist()
    assert hits / 600 >= 0.9


def test_fewer_candidates_than_asked(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0])], "vec_id long, embedding array<double>")
    assert [r.vec_id for r in nearest_neighbours(table, F.col("vec_id") == 0).collect()] == [1]
    assert nearest_neighbours(table.limit(0), F.lit(True)).count() == 0
