from __future__ import annotations

import corpus_pipeline


def test_every_stage_takes_odd_and_empty_tables(spark, odd_docs, no_docs, small_dir):
    last = corpus_pipeline.STAGES[-1][0]
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, odd_docs, small_dir)
        assert name == last or found.columns == odd_docs.columns
        assert found.count() > 0 and stage(spark, no_docs, small_dir).count() == 0


def test_whole_pipeline(spark, small_dir):
    found = corpus_pipeline.run(spark, small_dir).orderBy("start").collect()
    assert [r.doc_id for r in found] == sorted(r.doc_id for r in found)
    assert all(a.start + a.n_tokens == b.start for a, b in zip(found, found[1:]))
