from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, sf_dir):
    docs = given = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf_dir)
        assert docs.schema.simpleString() == given.schema.simpleString(), name
    assert 0 < docs.count() < given.count()
    assert corpus_pipeline.run(spark, sf_dir).count() == docs.count()


def test_one_row_is_left_of_each_group_of_near_duplicates(spark, sf_dir):
    # Made-up texts.
    one, other, third = (" ".join(f"{letter}{i}" for i in range(60)) for letter in "abc")
    rows = [(5, one, "x"), (5, one, "x"), (5, one, "w"), (7, one, "x"), (None, one, "x"),
            (None, other, "x"), (None, other, "x"), (None, f"{other} end", "x"),
            (5, third, "x"), (5, f"{third} end", "x"), (None, "alone", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)
    got = [tuple(r) for r in corpus_pipeline.keep_one_of_each_group(spark, docs, sf_dir).collect()]
    assert sorted((r[1][0], r[0]) for r in got if r[1] != "alone" and r[0]) == [("a", 5), ("c", 5)]
    assert sorted(r[1][0] for r in got if r[0] is None) == ["a", "b"]
    assert (5, one, "w") in got and (None, "alone", "x") in got and len(got) == 4


def test_verdicts_hold_for_rows_without_ids(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    unnamed = docs.withColumn("doc_id", F.lit(None).cast("long"))
    for stage in (corpus_pipeline.keep_good, corpus_pipeline.drop_contaminated):
        kept = stage(spark, docs, sf_dir).select("text")
        assert 0 < kept.count() < docs.count()
        assert stage(spark, unnamed, sf_dir).select("text").exceptAll(kept).isEmpty()


def test_empty_tables_pass_every_stage(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").filter("false")
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf_dir).isEmpty(), name


def test_null_empty_and_repeated_texts(spark, sf_dir):
    # Made-up texts.
    long = " ".join(f"word{i}" for i in range(60))
    rows = [(1, None), (2, ""), (3, "short"), (3, "short"), (4, long), (4, long)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = lambda stage: sorted(((r.doc_id, r.text) for r in stage(spark, docs, sf_dir).collect()), key=str)
    assert {doc for doc, _ in left(corpus_pipeline.keep_good)} <= {4}
    assert left(corpus_pipeline.cut_repeated_passages) == [(1, ""), (2, ""), (3, "short"), (3, "short"), (4, ""), (4, "")]
    assert left(corpus_pipeline.drop_contaminated) == sorted(rows, key=str)
    tokens = {r.doc_id: len(r.ids) for r in corpus_pipeline.encode(spark, docs, sf_dir).collect()}
    assert tokens[1] == tokens[2] == 0 < tokens[3] < tokens[4]
