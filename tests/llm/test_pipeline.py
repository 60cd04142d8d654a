"""Runs the corpus pipeline over documents made up for the tests."""

import corpus_pipeline


def test_every_stage_takes_effect(spark, scratch_dir):
    text = lambda i: "\n".join(" ".join(f"word{i}x{j}y{k}" for k in range(12)) for j in range(5))
    quoted = " ".join(f"secret{i}" for i in range(15))
    docs = [(i, f"Share this page\n{text(i)}", "en", "a", 1) for i in range(60)]
    docs += [(100, f"share this page\n{text(7)}", "en", "a", 1), (101, text(101) + " " + quoted, "en", "b", 1)]
    docs += [(102, "too short", "en", "b", 1), (103, None, "en", None, None), (None, text(104), None, None, None)]
    schema = "doc_id long, text string, lang string, source string, n_chars int"
    spark.createDataFrame(docs, schema).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, quoted)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    out = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch_dir).collect()}
    assert set(out) == {*range(60), None}
    assert "share</w>" not in out[3].decoded and out[3].n_tokens == len(out[3].ids) // 4 > 100


def test_empty_tables_and_extra_columns(spark, scratch_dir):
    schema = "doc_id long, text string, lang string, source string, n_chars int, quality int, lines_dropped int, keys int"
    docs = spark.createDataFrame([(1, " ".join(f"w{i}" for i in range(40)), "en", "a", 1, 7, 8, 9)], schema)
    for name, rows in (("none", docs.limit(0)), ("one", docs)):
        rows.write.parquet(f"{scratch_dir}/{name}/documents.parquet")
        spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch_dir}/{name}/benchmark.parquet")
        for _, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, rows, f"{scratch_dir}/{name}")
            assert kept.columns == docs.columns and [r[5:] for r in kept.collect()] == [(7, 8, 9)] * (name == "one")
        assert corpus_pipeline.run(spark, f"{scratch_dir}/{name}").count() == (name == "one")
