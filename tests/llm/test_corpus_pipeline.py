"""The corpus job from end to end on the smallest sample."""

import corpus_pipeline
from samples import data_dir


def test_every_stage_works_on_what_the_one_before_kept(spark):
    folder = data_dir("sf0.001")
    docs = columns = spark.read.parquet(f"{folder}/documents.parquet")
    seen = []
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, folder).checkpoint()
        seen.append(name)
        if name != "packing":
            assert docs.columns == columns.columns
            assert 0 < docs.count() <= before.count()
            assert docs.join(before, "doc_id", "left_anti").isEmpty()
    assert seen[-1] == "packing" and docs.select("doc_id").distinct().count() == before.count()
