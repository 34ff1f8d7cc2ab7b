"""The corpus pipeline on the smallest tables."""

from __future__ import annotations

import os
import zlib

import corpus_pipeline
from pulseframe.tables import read_table


def test_stages_keep_the_columns_and_pack_every_survivor(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = read_table(spark, folder, "documents")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == columns
        docs = spark.createDataFrame(kept.collect(), kept.schema)
        assert docs.count() > 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert {r.doc_id for r in packed} == {r.doc_id for r in docs.collect()}
    assert all(r.ids and zlib.crc32(r.ids) == r.ids_crc32 for r in packed)


def test_quality_stage_removes_failed_lines(spark, documents):
    prose = "\n".join(" ".join(f"word{i}x{k}" for k in range(12)) + "." for i in range(6))
    table = documents([(1, prose + "\nHome | News | About | Contact", "a"), (2, prose, "b"), (3, None, "b")])
    got = corpus_pipeline.keep_quality(spark, table, "").orderBy("doc_id")
    assert got.schema == table.schema
    assert [tuple(r) for r in got.collect()] == [(i, prose, "en", s, len(prose), 9.0, "large") for i, s in ((1, "a"), (2, "b"))]
