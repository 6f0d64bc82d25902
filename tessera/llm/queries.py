"""Runs each operator over the documents of a folder: functions of (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (conversations, curriculum, fill_middle, huffman_ids, importance, kneser_ney, language_mix, line_runs,
                         lsh_forest, quality_gam, rule_ledger, string_tiling, toxic_segments)
from tessera.session import fresh_folder


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _in_fold(folds: int, fold: int) -> Column:
    """Whether a document belongs to the held-out fold: a checksum of its id, modulo the number of folds."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labels outside the held-out third."""
    docs = _table(spark, data_dir, "documents")
    labels = _table(spark, data_dir, "labels").select("doc_id", "quality").dropna()
    folder = fresh_folder(spark, "quality-features")
    docs.select("doc_id", _in_fold(3, 1).alias("held_out"), quality_gam.features("text").alias("features")) \
        .write.parquet(folder)
    vectors = spark.read.parquet(folder)
    model = quality_gam.fit_from(vectors.where(~F.col("held_out")).join(labels, "doc_id"), "quality")
    return (vectors.select("doc_id", "held_out", quality_gam.score(model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main language of every document, learnt from the texts outside the held-out fifth."""
    docs = _table(spark, data_dir, "documents")
    model = language_mix.train(docs.where(~_in_fold(5, 0)))
    return (docs.select("doc_id", _in_fold(5, 0).alias("held_out"), language_mix.identify(model).alias("found"))
            .select("doc_id", "held_out", "found.*"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labels outside the held-out quarter."""
    docs = _table(spark, data_dir, "documents")
    model = toxic_segments.fit(docs, _table(spark, data_dir, "labels").where(~_in_fold(4, 2)))
    return (docs.select("doc_id", _in_fold(4, 2).alias("held_out"), toxic_segments.score(model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, base verdict and filter verdict of every document."""
    return rule_ledger.judge(_table(spark, data_dir, "documents"))


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that it shares with others, as a digest of the kept text."""
    kept = line_runs.drop_shared_lines(_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the training mix takes, and when."""
    folder = fresh_folder(spark, "document-sizes")
    _table(spark, data_dir, "documents").select("doc_id", "source", curriculum.n_words().alias("size")) \
        .write.parquet(folder)
    mixed = curriculum.mix(spark.read.parquet(folder))
    return (mixed.select("doc_id", "size", "source_size", "target", "taken", "positions")
            .orderBy(F.try_element_at("positions", F.lit(1)).asc_nulls_last(), "doc_id"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that contain a benchmark item, with the share of the item that they cover."""
    return string_tiling.contaminated(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, on shingles of four words."""
    return lsh_forest.near_duplicates(_table(spark, data_dir, "documents"), width=4)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under a word model and under plain word frequencies.

    The models learn from the documents outside the held-out fifth.
    """
    docs = _table(spark, data_dir, "documents")
    model = kneser_ney.train(docs.where(~_in_fold(5, 1)))
    scored = docs.select("doc_id", _in_fold(5, 1).alias("held_out"), kneser_ney.score(model).alias("s"))
    return scored.select("doc_id", "held_out", "s.n_tokens", "s.n_known", F.lit(model.n_tokens).cast("bigint").alias("train_tokens"),
                         "s.base_score", "s.score")


def tokenizer_file() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the token ids of all documents, reads the files back and returns a digest per document."""
    folder = fresh_folder(spark, "token-files")
    huffman_ids.write_ids(_table(spark, data_dir, "documents"), folder, tokenizer_file())
    return huffman_ids.digests(huffman_ids.read_ids(spark, folder))


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def infilling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document rearranged for infilling, as digests of the output and of the text restored from it."""
    made = _table(spark, data_dir, "documents").select("doc_id", fill_middle.transform().alias("made"))
    return made.select("doc_id", "made.n", "made.form", "made.prefix_chars", "made.middle_chars", _sha256(F.col("made.output")).alias("output_sha256"),
                       _sha256(fill_middle.restore("made.output", "made.form")).alias("restored_sha256"))


def importance_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tenth of the documents that resembles the benchmark most, drawn by importance, with the scores of all."""
    return importance.resample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Writes conversations as training text, reads the files back and returns a digest per conversation."""
    spark = turns.sparkSession
    folder = fresh_folder(spark, "conversations")
    conversations.formatted(turns).write.parquet(folder)
    return conversations.digests(spark, folder)
