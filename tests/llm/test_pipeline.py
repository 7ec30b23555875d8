"""Stages of the corpus pipeline on small made-up documents."""

import zlib

import numpy as np

import corpus_pipeline


def test_packed_result_holds_the_tokens(spark):
    docs = spark.createDataFrame([(1, "some words to pack"), (2, None), (None, "no id " * 3000)], "doc_id bigint, text string")
    rows = corpus_pipeline.pack(spark, docs, "").collect()
    assert len(rows) > 3
    assert all(len(r.ids) == r.length and zlib.crc32(np.asarray(r.ids, "<u4").tobytes()) == r.ids_crc32 for r in rows)


def test_one_document_of_every_group_stays_whatever_its_id(spark, scratch_dir):
    texts = {name: " ".join(f"{name}{i}" for i in range(80)) for name in ("copied", "shared", "other", "nameless", "unnamed")}
    rows = [(7, "copied"), (3, "copied"), (None, "copied"), (3, "shared"), (3, "other"), (None, "nameless"), (None, "unnamed"), (None, "unnamed")]
    docs = spark.createDataFrame([(i, texts[name]) for i, name in rows], "doc_id bigint, text string")
    corpus_pipeline.quality_rules(spark, docs, "").write.parquet(f"{scratch_dir}/good")
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.read.parquet(f"{scratch_dir}/good"), "")
    assert kept.columns == docs.columns
    assert sorted((r.text.split("0")[0], r.doc_id) for r in kept.collect()) == [
        ("copied", 3), ("nameless", None), ("other", 3), ("shared", 3), ("unnamed", None)]
