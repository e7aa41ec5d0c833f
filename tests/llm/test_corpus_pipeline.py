import corpus_pipeline


def test_stages_keep_clean_documents(spark, data_root):
    d = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{d}/documents.parquet")
    mixed = corpus_pipeline.run(spark, d)
    assert mixed.columns == [*docs.columns, "shard", "place"] and mixed.count() > 100
    assert mixed.join(docs, "doc_id", "left_anti").isEmpty()


def _run(spark, folder, rows):
    # Made-up documents: odd and broken texts among plain ones.
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, "one short question about whales and their songs"), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return corpus_pipeline.run(spark, str(folder)).collect()


def test_unlabelled_and_odd_documents(spark, tmp_path):
    words = [f"{a}{b}" for a in ("stone", "river", "cloud", "grass", "light") for b in ("bridge", "house", "field", "song", "path", "boat")]
    plain = [(i, " ".join(words[(i * 7 + k * (i + 3)) % 30] for k in range(25)) + ".", None, "ab"[i % 2], None) for i in range(12)]
    odd = [(None, None, None, None, None), (50, "", None, "a", 0), (51, "12 34", None, None, 5), plain[0], (60, plain[1][1], None, "b", 1)]
    odd.append((61, f"{plain[2][1]} One short question about whales and their songs", None, "a", 1))
    kept = _run(spark, tmp_path, plain + odd)
    assert {r["doc_id"] for r in kept} <= set(range(12)) and len({r["doc_id"] for r in kept}) >= 8


def test_no_documents(spark, tmp_path):
    assert _run(spark, tmp_path, []) == []
