"""All stages of the corpus pipeline over a whole small table."""

import corpus_pipeline


def test_stages_keep_columns_and_documents(spark, root):
    data_dir = f"{root}/odd"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    result = corpus_pipeline.run(spark, data_dir)
    assert result.columns == [*docs.columns, "token_ids"]
    rows = result.select("doc_id", "text", "token_ids").collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    times = {}
    for r in rows:
        assert r.text == texts[r.doc_id] and bool(r.token_ids) == bool((r.text or "").split())
        times[r.doc_id] = times.get(r.doc_id, 0) + 1
    assert 0 < len(times) < len(texts) and max(times.values()) <= 3
    kept = [(texts[i] or "").encode().lower() for i in times]
    assert len(set(kept)) == len(kept)
