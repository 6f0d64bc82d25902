"""Turns raw documents into token files for training.

Filter by quality rules, keep one document of each near-duplicate group, remove documents that contain benchmark
items, mix the sources to their target weights and write the token ids. Every stage works on what the one
before it kept, written to the shared folder and read again, so a lost executor costs at most the tasks it ran.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import curriculum, huffman_ids, lsh_forest, rule_ledger, string_tiling
from tessera.llm.queries import tokenizer_file
from tessera.session import fresh_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops the documents that fail a quality rule."""
    ledger = rule_ledger.with_ledger(docs.select(F.struct("*").alias("row"), "text"))
    return ledger.where(~rule_ledger.rejected(rule_ledger.STANDARD)).select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of every near-duplicate group."""
    copies = lsh_forest.near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def keep_unleaked(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops the documents that contain an item of the benchmark."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return string_tiling.without_leaks(docs, benchmark)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Takes every source up to its token target, in training order; a document of two passes comes twice."""
    sized = docs.select(F.struct("*").alias("row"), "doc_id", "source", curriculum.n_words().alias("size"))
    return curriculum.in_training_order(curriculum.mix(sized)).select("row.*")


def file_place(name: str) -> list[Column]:
    """The task number and the part number in the name of a file that Spark wrote; as text, 100000 would come before 99999."""
    number = lambda pattern: F.regexp_extract(name, pattern, 1).try_cast("bigint")
    return [number(r"^part-(\d+)").alias("file_number"), number(r"-c(\d+)\.").alias("file_part")]


def write_token_files(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Writes the token ids and returns the place, number and checksum of each document's ids as read back.

    The documents keep the order in which the files of ``docs`` hold them, which is the training order.
    """
    folder = fresh_folder(spark, "corpus")
    placed = docs.select("doc_id", "text", *file_place("_metadata.file_name"), "_metadata.row_index")
    huffman_ids.write_ids(placed, folder, tokenizer_file(), order=("file_number", "file_part", "row_index"))
    return huffman_ids.digests(huffman_ids.read_ids(spark, folder))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", keep_unleaked),
    ("source mix", mix_sources),
    ("token files", write_token_files),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder."""
    folder = fresh_folder(spark, "corpus-stages")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
