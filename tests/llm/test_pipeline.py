import os

import corpus_pipeline
from cardpulse.sources.tables import read_table


def test_stages_keep_the_columns_and_clean_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = read_table(spark, folder, "documents")
    out = corpus_pipeline.run(spark, folder)
    assert out.columns == [*docs.columns, "pieces", "n_pieces"]
    assert 0.7 * docs.count() < out.count() < docs.count()
    assert out.filter("n_pieces < 1 OR n_chars <> char_length(text)").count() == 0


def test_empty_table(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = read_table(spark, folder, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
