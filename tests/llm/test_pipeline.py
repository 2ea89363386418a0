"""The corpus pipeline and its stages on small tables made up for the tests."""

from pyspark.sql import functions as F

import corpus_pipeline

GOOD = "The river runs past the old mill and on through {} quiet fields, where people walk in the evening light."
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string"


def documents(spark, texts):
    rows = [(i, t, "en", "web", len(t or ""), "x") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA)


def test_one_row_of_each_group_stays(spark):
    text = GOOD.format("many")
    docs = documents(spark, [(1, text), (2, text), (3, "another text that stands alone here"), (3, "another text that stands alone here"), (None, text), (4, None)])
    kept = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] for r in kept.collect()), key=str) == [1, 3, 4, None]


def test_all_stages(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("score", F.lit("x"))
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
        assert 0 < kept.count() <= docs.count()
    pieces = corpus_pipeline.run(spark, folder)
    assert pieces.where("length > 2048 or length < 1").count() == 0 and pieces.count() > 0
