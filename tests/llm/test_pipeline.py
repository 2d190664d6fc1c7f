"""The pipeline from documents to training sequences."""

import corpus_pipeline
from tokenfleet.llm import secrets


def test_stages_take_effect_and_keep_the_columns(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    # Made up for this test: a text in a language that no document is labelled with.
    foreign = "Wczoraj rząd ogłosił, że nowe przepisy wejdą w życie po zakończeniu roku, ale wielu obywateli nadal nie jest przekonanych o ich przydatności. " * 3
    docs = docs.unionByName(spark.createDataFrame([(-1, foreign)], "doc_id long, text string"), allowMissingColumns=True)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts[0] >= counts[1] >= 0.99 * counts[0] and counts[1] > counts[2] == counts[3]
    assert docs.where("doc_id = -1").count() == 0
    assert secrets.find_secrets(docs, secrets.train_forest()).count() == 0
    assert corpus_pipeline.run(spark, folder).select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_an_empty_table_passes_through(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
    assert docs.count() == 0
