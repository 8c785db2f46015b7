"""The corpus pipeline on the smallest stored tables."""

import corpus_pipeline


def test_stages(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    result = corpus_pipeline.run(spark, small_dir)
    assert result.columns == [*[c for c in docs.columns if c != "text"], "ids", "decoded"]
    rows = result.collect()
    assert rows and {r.decoded for r in rows} <= {r.text for r in docs.collect()}
