"""The whole pipeline on a small folder: columns kept, what each stage removes, what is packed."""

from __future__ import annotations

import corpus_pipeline
from travelbill.llm import jobs


def test_stages_follow_each_other(spark, small_dir):
    docs = jobs.table(spark, small_dir, "documents")
    columns, ids = docs.columns, [{r.doc_id for r in docs.select("doc_id").collect()}]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir)
        assert docs.columns == columns
        ids.append({r.doc_id for r in docs.select("doc_id").collect()})
        assert ids[-1] <= ids[-2] and len(ids[-1]) > 0.6 * len(ids[-2])
    assert ids[3] == ids[4]
    assert {r.doc_id for r in corpus_pipeline.run(spark, small_dir).select("doc_id").collect()} == ids[-1]


def test_stages_take_empty_and_odd_tables(spark, small_dir, odd_dir):
    for docs in (jobs.table(spark, small_dir, "documents").limit(0), jobs.table(spark, odd_dir, "documents")):
        for _, stage in corpus_pipeline.STAGES:
            docs = stage(spark, docs, small_dir)
            assert docs.count() >= 0
