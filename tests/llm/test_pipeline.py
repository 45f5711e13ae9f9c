import os

import corpus_pipeline
from tests.conftest import data_root


def test_stages_keep_columns_and_drop_copies(spark):
    folder = os.path.join(data_root(), "sf0.001")
    docs = corpus_pipeline.table(spark, folder, "documents")
    names, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.saved(stage(spark, docs, folder), "test-stage")
        assert docs.columns == names and 0 < docs.count() <= before
        before = docs.count()
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert pieces.select("doc_id").distinct().count() == before
