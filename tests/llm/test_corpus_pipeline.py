"""The whole pipeline over the smallest given documents and over an empty table."""

import re

import corpus_pipeline


def test_what_is_left_has_no_copies_and_no_benchmark_items(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    left = [r.doc_id for r in corpus_pipeline.run(spark, folder).collect()]
    assert len(left) == len(set(left)) and len(texts) // 2 < len(left) < len(texts)
    plain = [re.sub(r"\s", "", texts[i]) for i in left]
    assert len(plain) == len(set(plain)) and all(plain)
    for item in spark.read.parquet(f"{folder}/benchmark.parquet").collect():
        assert not any(item.text in texts[i] for i in left)


def test_an_empty_table_stays_empty(spark, data_dir, tmp_path):
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
