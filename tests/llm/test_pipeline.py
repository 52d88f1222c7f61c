"""The corpus pipeline from documents to tokens."""

import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tiny)
        assert kept.columns == docs.columns, name
        docs = spark.createDataFrame(kept.collect(), docs.schema)
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and 0 < counts[-1] < counts[0]
    assert corpus_pipeline.run(spark, tiny).count() == counts[-1]


def test_rows_without_an_id_of_their_own(spark, tiny):
    """The texts are made up for the test, but for the benchmark item."""
    item = spark.read.parquet(f"{tiny}/benchmark.parquet").where("length(text) > 100").first().text
    one, two = (" ".join(f"{name}{k * k % 89}" for k in range(80)) for name in ("a", "b"))
    docs = lambda rows: spark.createDataFrame(rows, "doc_id long, text string")
    kept = lambda stage, rows: sorted((r.doc_id or 0, r.text) for r in stage(spark, docs(rows), tiny).collect())
    assert kept(corpus_pipeline.keep_one_near_duplicate, [(None, one), (9, one), (5, one), (5, one), (5, two), (None, two)]) == [(5, one), (5, two)]
    assert kept(corpus_pipeline.drop_contaminated, [(None, item), (None, one), (3, item), (3, two)]) == [(0, one), (3, two)]
