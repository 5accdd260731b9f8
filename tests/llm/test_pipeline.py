"""The corpus pipeline: each stage removes what it should and nothing else."""

import corpus_pipeline


def test_stages_on_odd_documents(spark, frame, sf_small):
    own = "the of and that with as on this from which the and to of in is it was for be"
    items = [r.text for r in spark.read.parquet(f"{sf_small}/benchmark.parquet").limit(1).collect()]
    rows = [(0, own, "en"), (1, own + " at", "en"), (2, "12 34", "en"), (3, None), (4, ""), (5, "der die und das von zu mit den im für", "de"),
            (6, "to be of " + items[0] + " the end", "en")]
    docs, left = frame(rows), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, sf_small).checkpoint()
        assert docs.columns == columns
        left.append({r.doc_id for r in docs.collect()})
    assert left == [{0, 1, 5, 6}, {0, 1, 5, 6}, {0, 5, 6}, {0, 5}]
    assert {r.doc_id for r in corpus_pipeline.sequences(spark, docs, sf_small).collect()} == {0, 5}


def test_run_keeps_most_documents(spark, corpus, sf_small):
    kept = corpus_pipeline.run(spark, sf_small).select("doc_id").distinct().count()
    assert 0.7 * corpus.count() < kept < corpus.count()
