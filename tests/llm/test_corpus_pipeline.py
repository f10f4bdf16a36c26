"""The pipeline from raw documents to packed sequences, stage by stage."""

import corpus_pipeline
from foldsafe.llm.frames import table, written
from tests.conftest import sf_dir


def test_stages_keep_columns_and_pack_what_is_left(spark):
    root = sf_dir("odd")
    docs = table(spark, root, "documents")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = written(stage(spark, docs, root), "stage")
        assert docs.columns == columns, name
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > counts[0] / 4
    assert docs.filter("text IS NULL OR trim(text) = ''").count() == 0
    left = {row.doc_id for row in docs.select("doc_id").collect()}
    packed = corpus_pipeline.run(spark, root).toPandas()
    assert set(packed.doc_id) == left
    assert packed.groupby("sequence_id").length.sum().max() <= 2048
    assert packed.sequence_id.nunique() <= -(-packed.length.sum() // 2048) + 1  # pieces are not cut to fill gaps
