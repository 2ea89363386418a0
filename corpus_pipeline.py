"""Clean a corpus of documents and pack it for training.

``STAGES`` lists (name, function) in order.  Each function takes a
SparkSession, the documents that the stage before it kept and the folder of the
other tables.  All but the last return documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.llm.decontaminate import leaked_items
from graphloom.llm.encoding import tokenizer_file
from graphloom.llm.packing import packed_pieces
from graphloom.llm.quality import fit_quality, score_quality
from graphloom.llm.sanitise import sanitised
from graphloom.llm.similar_sets import similar_groups
from graphloom.session import Scratch

#: Documents less likely to be good than this are rejected.
LEAST_QUALITY = 0.5


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, fitted on the labelled ones, rejects."""
    model = fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    scored = score_quality(docs, model, keep=tuple(docs.columns), score_col="_quality_score")
    return scored.where(F.col("_quality_score") >= LEAST_QUALITY).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near-copies.

    Of several rows with the same doc_id one stays.  Rows without a doc_id all stay.
    """
    # Written first, so that Spark knows how small the ids are before it moves any text.
    chosen = similar_groups(docs).where("doc_id = component_id").groupBy("doc_id").agg(F.count(F.lit(1)).alias("n_rows"))
    kept, found = Scratch(spark, "kept-ids").write(chosen, "kept", [F.count_if(F.col("n_rows") > 1).alias("repeated")])
    first = docs.join(kept.where("n_rows = 1").select("doc_id"), "doc_id", "left_semi").select(*docs.columns)
    if found["repeated"]:
        again = docs.join(kept.where("n_rows > 1").select("doc_id"), "doc_id", "left_semi").select(*docs.columns)
        first = first.union(again.dropDuplicates(["doc_id"]))
    return first.union(docs.where("doc_id IS NULL"))


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    found = leaked_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select("doc_id").distinct()
    leaked, _ = Scratch(spark, "leaked-ids").write(found, "leaked")
    return docs.join(leaked, "doc_id", "left_anti").select(*docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data and the words that disclose it."""
    clean = sanitised(docs).withColumn("text", F.col("sanitised_text"))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the tokens of all documents in sequences of 2048."""
    return packed_pieces(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality", reject_low_quality),
    ("near-copies", one_of_each_group),
    ("benchmark", without_benchmark),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read again."""
    scratch = Scratch(spark, "pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        before, (docs, _) = docs, scratch.write(stage(spark, docs, sf_dir), name.replace(" ", "-"))
        scratch.release(before)
    return docs
