"""Each stage on documents made up for the test, odd rows among them."""

import corpus_pipeline


def test_stages_keep_clean_documents_and_their_columns(spark, sf_small):
    rows = [(900_001, "a small clean note about rivers and hills", "en", "s", 41), (900_002, None, None, None, None),
            (900_003, "his token: abcdefgh ends here", "en", "s", 29), (900_003, "his token: abcdefgh ends here", "en", "s", 29)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf_small)
        assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {900_001, 900_002, 900_003}, name
        docs = kept
    texts = {r.doc_id: (r.text, r.n_chars) for r in docs.collect()}
    assert docs.count() == 3 and texts[900_003] == ("his [REDACTED] ends here", 24) and texts[900_002] == (None, None)
    assert corpus_pipeline.STAGES[-1][1](spark, docs, sf_small).select("doc_id").distinct().count() == 3
