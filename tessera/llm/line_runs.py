"""Drops lines that many documents share, using levelled sorted runs of line keys.

A line's key is the line without white space at its ends, A-Z lower-cased. Each batch of documents adds a
run: its line keys in sorted order, each with the number of documents that hold it and the largest id among
them. When a level has ``FAN_OUT`` runs they are merged into one run of the next level, so a key is rewritten only a
few times however many batches arrive.

A key of at least ``min_chars`` characters in at least ``min_docs`` documents loses all its lines except those of the
largest document id. NULL and empty texts have one empty line. Rows with equal ids count as separate documents
and keep or lose a line together; a NULL id ranks below all others.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import fresh_folder

FAN_OUT = 3


def _key(line: bytes, min_chars: int) -> bytes | None:
    """The 16-byte digest of the line's key, or None for a short one."""
    key = line.strip().lower()
    if len(key) < min_chars or (not key.isascii() and len(key.decode("utf-8", "replace")) < min_chars):
        return None
    return hashlib.blake2b(key, digest_size=16).digest()


def line_keys(docs: DataFrame, min_chars: int = 20) -> DataFrame:
    """The distinct line keys of each document: rows of (doc_id, key)."""
    def keys(texts: pa.Array) -> pa.Array:
        return pa.array([list(dict.fromkeys(k for k in (_key(line, min_chars) for line in (text or b"").split(b"\n")) if k))
                         for text in texts.to_pylist()], pa.list_(pa.binary()))
    found = F.arrow_udf(keys, "array<binary>")(F.col("text").cast("binary"))
    return docs.select("doc_id", F.explode(found).alias("key"))


class LineRuns:
    """The runs of one line store, level by level, under a folder of its own."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = fresh_folder(spark, "line-runs")
        self.levels: list[list[str]] = []
        self._written = 0

    def _write(self, run: DataFrame, level: int) -> None:
        path = f"{self.folder}/level{level}-{self._written}"
        self._written += 1
        run.repartitionByRange("key").sortWithinPartitions("key").write.parquet(path)
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(path)

    def _merged(self, paths: list[str]) -> DataFrame:
        return self.spark.read.parquet(*paths).groupBy("key").agg(
            F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"))

    def unseen(self, keys: DataFrame) -> DataFrame:
        """The rows whose key no run holds yet."""
        for path in (path for level in self.levels for path in level):
            keys = keys.join(self.spark.read.parquet(path).select("key"), "key", "left_anti")
        return keys

    def add(self, keys: DataFrame) -> None:
        """Adds a batch of (doc_id, key) rows as a run and merges the levels that are full."""
        self._write(keys.groupBy("key").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc")), 0)
        level = 0
        while len(self.levels[level]) >= FAN_OUT:
            full, self.levels[level] = self.levels[level], []
            self._write(self._merged(full), level + 1)
            level += 1

    def shared(self, min_docs: int) -> DataFrame:
        """The keys that at least ``min_docs`` documents hold, with the largest of their ids."""
        paths = [path for level in self.levels for path in level]
        return self._merged(paths).where(F.col("n_docs") >= min_docs).select("key", "last_doc")


def drop_shared_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3, batches: int = 4) -> DataFrame:
    """Returns doc_id, n_lines, n_dropped and the kept text of every document.

    The documents enter the store in ``batches`` parts, chosen by a hash of their id.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    folder = fresh_folder(spark, "line-keys")
    line_keys(docs, min_chars).withColumn("batch", F.pmod(F.xxhash64("doc_id"), F.lit(batches)).cast("int")) \
        .write.partitionBy("batch").parquet(folder)
    keys = spark.read.schema("doc_id bigint, key binary, batch int").parquet(folder)
    runs = LineRuns(spark)
    for batch in range(batches):
        runs.add(keys.where(F.col("batch") == batch))
    lost = (keys.join(runs.shared(min_docs), "key").where(~F.col("doc_id").eqNullSafe(F.col("last_doc")))
            .groupBy(F.col("doc_id").alias("lost_id")).agg(F.collect_set("key").alias("lost")))

    def kept(texts: pa.Array, lost_keys: pa.Array) -> pa.Array:
        rows = []
        for text, drop in zip(texts.to_pylist(), lost_keys.to_pylist()):
            lines, gone = (text or b"").split(b"\n"), set(drop or ())
            left = [line for line in lines if _key(line, min_chars) not in gone] if gone else lines
            rows.append((len(lines), len(lines) - len(left), b"\n".join(left).decode("utf-8", "replace")))
        columns = list(zip(*rows)) or [(), (), ()]
        return pa.StructArray.from_arrays(
            [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.string())],
            names=["n_lines", "n_dropped", "text"])

    rebuilt = F.arrow_udf(kept, "struct<n_lines: bigint, n_dropped: bigint, text: string>")
    return (docs.join(lost, F.col("doc_id").eqNullSafe(F.col("lost_id")), "left")
            .select("doc_id", rebuilt(F.col("text").cast("binary"), "lost").alias("kept")).select("doc_id", "kept.*"))
