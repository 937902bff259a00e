"""From raw documents to packed training sequences.

``STAGES`` are applied in order. Each takes ``(spark, docs, data_dir)``, works on all
documents that the stage before it kept, and is written as Parquet before the next one
reads it. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.llm.jaccard_join import jaccard_components
from ridelens.llm.jobs import quality_model, vocabulary
from ridelens.llm.packing import pack_documents
from ridelens.llm.quality_rules import quality_scores
from ridelens.llm.suffix_dedup import remove_repeated_strings
from ridelens.session import output_root


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    scored = quality_scores(docs, quality_model(spark, docs, data_dir))
    return scored.where("score >= 0.5").select("record.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles agree to 80 percent.

    It is the one with the smallest id; a null id comes last. Rows that repeat an id are told apart by their texts;
    of rows equal in both one stays.
    """
    keyed = docs.withColumn("__key", F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", F.xxhash64("text").alias("text")))
    groups = jaccard_components(keyed, words=5, percent=80, id_column="__key")
    kept = groups.where(F.col("__key").eqNullSafe(F.col("component_id"))).select(F.col("__key").alias("__kept")).distinct()
    left = keyed.join(kept, F.col("__key").eqNullSafe(F.col("__kept")), "left_semi")
    return left.dropDuplicates(["__key"]).select(docs.columns)


def remove_repeated_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove strings of 200 bytes and more that occur again anywhere; all documents stay."""
    left = remove_repeated_strings(docs, length=200, whole_characters=True)
    left = left.select("record.*", F.col("kept").cast("string").alias("text"))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences of 2048 ids: a row for each piece of a document."""
    return pack_documents(docs, vocabulary("byte_bpe_50k.json"), end_id=1, capacity=2048)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated strings", remove_repeated_text),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir`` and return the packed pieces."""
    folder = output_root(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
