import os

import corpus_pipeline


def test_stages_keep_clean_documents(spark, documents_of, scratch):
    passage = " ".join(f"item{i}" for i in range(12))
    body = " ".join(f"v{i}" for i in range(60))
    texts = {
        1: body,
        2: body + " more",
        3: f"Before. {passage}! After, mail a.b@example.com now.",
        4: passage,
        5: None,
        6: "",
        7: "clean and short",
    }
    documents = documents_of(texts.items())
    documents.write.parquet(os.path.join(scratch, "documents.parquet"))
    spark.createDataFrame([(1, passage)], "item_id bigint, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))
    spark.createDataFrame([(7, 0, 1)], "doc_id bigint, toxic int, quality int").write.parquet(os.path.join(scratch, "labels.parquet"))
    kept = documents
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, scratch)
        assert kept.schema.names == documents.schema.names, name
    rows = {r.doc_id: (r.text, r.n_chars) for r in kept.collect()}
    masked = "Before.  ! After, mail <email> now."
    assert rows == {1: (body, len(body)), 3: (masked, len(masked)), 5: (None, None), 6: ("", 0), 7: (texts[7], len(texts[7]))}
    assert {r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()} == set(rows)
