"""The corpus pipeline over stored tables with nulls and repeated rows."""

import corpus_pipeline


def test_stages_feed_each_other(spark, odd, tmp_path):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, odd).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        if name != "packing":
            assert docs.columns == columns and before * 0.8 < docs.count() <= before
            assert docs.where("text is null or text = ''").count() == 0 or name == "languages"
    assert docs.groupBy("sequence_id").sum("length").where("`sum(length)` > 1024").count() == 0
