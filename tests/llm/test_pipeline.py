import corpus_pipeline

from tests.llm.test_toxicity import made_up


def test_stages_drop_what_they_should_and_keep_the_rest(spark, tmp_path):
    rows = made_up(400, 2)
    clean = [i for i, _, k in rows if not k]
    texts = {i: t for i, t, _ in rows}
    more = [(1000, texts[clean[0]] + " "), (1001, texts[clean[0]].replace(" ", "\n"))]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in [*((i, t) for i, t, _ in rows), *more]],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, k) for i, _, k in rows], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept, columns = docs, docs.columns
    ids = lambda d: {r[0] for r in d.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path)).cache()
        assert kept.columns == columns
        if name == "toxicity":
            assert len(ids(kept) & set(clean)) > 0.97 * len(clean) and len(ids(kept) - set(clean)) < 10
    assert not ids(kept) & {1000, 1001}
    assert len(ids(kept)) > 0.95 * len(clean)
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert ids(out) == ids(kept) and "token_ids" in out.columns
