from __future__ import annotations

import corpus_pipeline
from tests.llm.conftest import prose


def test_stages_keep_clean_documents_and_columns(spark, scratch, odd_documents):
    """Every stage but the last returns documents, whatever it is given."""
    item = prose(77, 60)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        for docs in (odd_documents, odd_documents.limit(0)):
            kept = stage(spark, docs, scratch)
            assert kept.dtypes == docs.dtypes, name
            assert kept.count() <= docs.count()


def test_whole_run(spark, scratch):
    item, shared = prose(77, 60), prose(78, 70)
    texts = {i: prose(i + 500, 200) for i in range(20)}
    texts |= {30: texts[3], 31: f"{prose(900, 150)} {item} {prose(901, 150)}", 32: f"{prose(902, 300)} {shared}", 33: f"{prose(903, 300)} {shared}", 34: "short"}
    rows = [(i, t, "en", "web", len(t)) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert set(found) == {*range(20), 32, 33}
    assert all(r.lossless for r in found.values())
    assert len(found[33].tokens) < 0.95 * len(found[32].tokens)
