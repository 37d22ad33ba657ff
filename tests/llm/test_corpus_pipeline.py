"""The whole pipeline on documents made up for the test."""

from __future__ import annotations

import tempfile

import corpus_pipeline
from tests.llm.rows import documents, empty


def test_each_stage_acts_on_what_is_left(spark, sf001):
    docs, counts = documents(spark), []
    for _, stage in corpus_pipeline.STAGES[1:4]:
        docs = stage(spark, docs, sf001).cache()
        assert docs.columns == documents(spark).columns
        counts.append(docs.count())
    ids = [r.doc_id for r in docs.collect()]
    assert len(ids) == len(set(ids)) and counts[0] > counts[1] == counts[2]


def test_missing_and_repeated_ids_lose_no_text(spark, sf001):
    """Texts made up for the test: the longest original has no id, and two different texts share one."""
    prose = [" ".join(f"{w}{i}" for w in "stone river cloud light field house water plant".split()) for i in range(5)]
    near = " ".join(f"word{i}" for i in range(3000))
    rows = [(None, prose[0] + "  "), (1, prose[0]), (None, prose[1]), (None, prose[1]), (2, prose[2]), (2, prose[3]), (None, prose[4]),
            (3, near), (4, near + " end"), (4, "another text under the same number"), (None, near + " fin")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for _, stage in corpus_pipeline.STAGES[1:3]:
        docs = stage(spark, docs, sf001).cache()
    want = [rows[0], rows[2], *rows[4:8], rows[9]]
    assert sorted(map(str, map(tuple, docs.collect()))) == sorted(map(str, want))


def test_pipeline_runs_on_whole_and_empty_tables(spark, sf001):
    assert corpus_pipeline.run(spark, sf001).count() > 0
    folder = tempfile.mkdtemp(prefix="tables-")
    empty(spark).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
