"""Data-preparation jobs over the tables ``documents``, ``embeddings``, ``pages`` and ``benchmark`` of a folder.

Each takes ``(spark, data_dir)``, works on whole tables and whole texts, and returns the
digest of an operator's results: one row for each document, piece or vector. Vocabulary
files are read from the folder in ``TOKENIZER_DIR``. Jobs that write files put them into
a new folder under the shared one named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.llm.byte_bpe import encode_texts
from ridelens.llm.centroid_clusters import cluster_vectors
from ridelens.llm.jaccard_join import jaccard_components
from ridelens.llm.packing import pack_documents
from ridelens.llm.quality_rules import RuleModel, fit_rules, labelled_examples, quality_scores
from ridelens.llm.sharding import read_shards, shard_records
from ridelens.llm.substring_dedup import remove_earlier_passages
from ridelens.llm.suffix_dedup import remove_repeated_strings
from ridelens.llm.target_sampling import draw_like_target
from ridelens.llm.token_files import read_token_files, write_token_files
from ridelens.llm.vector_dedup import near_duplicate_links
from ridelens.llm.vector_search import nearest_neighbours
from ridelens.llm.web_archives import archive_paths, read_archives, write_archives
from ridelens.session import output_root


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def ngram_jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to 90 percent."""
    return jaccard_components(documents(spark, data_dir), words=3, percent=90)


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are never learned from: a third, by their id's checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def quality_model(spark: SparkSession, texts: DataFrame, data_dir: str) -> RuleModel:
    """The rules of the classifier, from the labels of documents that are not held out."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out(F.col("doc_id")))
    return fit_rules(labelled_examples(texts, labels.select("doc_id", F.col("quality").alias("label"))))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document, 1 being best."""
    texts = documents(spark, data_dir)
    scored = quality_scores(texts, quality_model(spark, texts, data_dir), carry=["doc_id"])
    return scored.select(
        "record.doc_id", held_out(F.col("record.doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's ids lie in training sequences of 2048 ids."""
    pieces = pack_documents(documents(spark, data_dir), vocabulary("byte_bpe_50k.json"), end_id=1, capacity=2048)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's ids and of the text that they decode to."""
    ranks = vocabulary("byte_bpe_multi_50k.tiktoken")
    return encode_texts(documents(spark, data_dir), ranks, decoded=True).select(
        "doc_id",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def earlier_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without 13-word passages of earlier documents."""
    left = remove_earlier_passages(documents(spark, data_dir), window=13)
    return left.select("record.doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def repeated_strings_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without strings of 200 bytes that occur again anywhere."""
    left = remove_repeated_strings(documents(spark, data_dir), length=200)
    return left.select("record.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of each document in 24 shuffled shards, which stay put when one is added."""
    folder = output_root(spark, "shards")
    schema = shard_records(documents(spark, data_dir), folder, shards=24)
    checksum = F.crc32(F.coalesce("record.text", F.lit(""))).alias("text_crc32")
    found = read_shards(spark, folder, schema, F.col("record.doc_id"), F.col("size"), checksum, F.col("grown_shard"))
    return found.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's ids lie in token files, read back from the files."""
    folder = output_root(spark, "token-files")
    write_token_files(documents(spark, data_dir), vocabulary("byte_bpe_50k.json"), folder, end_id=2)
    return read_token_files(spark, folder).select(
        "doc_id", "start", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of vectors linked by a cosine of at least 0.95, whatever their labels."""
    return near_duplicate_links(spark.read.parquet(f"{data_dir}/embeddings.parquet"), cosine=0.95)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"), count=10)


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of each vector among eight, after ten rounds of k-means on whole numbers."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    found = cluster_vectors(vectors, output_root(spark, "clusters"), clusters=8, rounds=10, dimensions=64, scale=1024, seed=3)
    return found.withColumn("centroid_sha256", F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256)).drop("centroid")


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of the quarter of all documents that is drawn for its likeness to the benchmark texts."""
    target = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return draw_like_target(documents(spark, data_dir), target, percent=25, least_words=20, buckets=10_000, seed=7)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What web archives of all pages hold, read back from the archives."""
    folder = output_root(spark, "archives")
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), folder, least_bytes=100)
    found = read_archives(archive_paths(spark, folder)).where("problem is null")
    page = F.when(F.col("id") != "", F.col("id")).cast("long")
    return found.select(page.alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long").alias("refers_to"))
