"""The corpus pipeline over the smallest data folder."""

import os

import corpus_pipeline


def test_pipeline_returns_places_of_kept_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = corpus_pipeline.run(spark, folder).orderBy("start").collect()
    known = {r["doc_id"] for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id").collect()}
    assert rows and {r["doc_id"] for r in rows} < known
    start = 0
    for r in rows:
        assert (r["start"], r["n_tokens"]) == (start, len(r["input_ids"]))
        start += r["n_tokens"]
