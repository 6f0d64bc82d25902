"""Importance resampling: draws the documents that look most like a target text collection.

Features are runs of up to ``most_words`` consecutive words, hashed to ``buckets`` by CRC-32. A bucket's gain tells how much more often it
occurs in the target than in the documents, and a document's weight is the mean gain of its features. Adding
Gumbel noise to the weights and keeping the highest scores draws without replacement in proportion to them.

CRCs are computed for the distinct features of a block of texts: features of equal length form the rows of a byte matrix, and
one table lookup per column updates the CRCs of all rows at once.

Only the counts per bucket leave the executors. Ranks come from the number of documents per score: scores are whole numbers in a narrow
range, so no task sorts all documents. NULL and empty texts have no features and weigh 0; a NULL id counts as an empty one. Rows with equal ids
and scores are ranked in no particular order.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.llm.text_blocks import IN_TERM, TextBlock, text_blocks
from tessera.session import fresh_folder

BUCKETS = 10_000
SPACE = 0x20
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _crc_table() -> np.ndarray:
    """The CRC-32 of IEEE 802.3 for each byte value: reflected division by the polynomial 0xEDB88320."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> 1) ^ np.where(table & 1, np.uint32(0xEDB88320), np.uint32(0))
    return table


_CRC = _crc_table()


def crc32(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of byte spans."""
    out = np.zeros(len(starts), np.uint32)
    lengths = ends - starts
    order = np.argsort(lengths, kind="stable")
    cuts = np.flatnonzero(np.diff(lengths[order])) + 1
    for rows in np.split(order, cuts) if len(order) else []:
        length = int(lengths[rows[0]])
        if length > 16 * len(rows):  # a long length that few spans share
            out[rows] = [zlib.crc32(data[start : start + length]) for start in starts[rows].tolist()]
            continue
        matrix = data[np.arange(length)[:, None] + starts[rows]]  # a row per byte position
        state = np.full(len(rows), 0xFFFFFFFF, np.uint32)
        for column in matrix:
            state = _CRC[(state ^ column) & 0xFF] ^ (state >> 8)
        out[rows] = ~state
    return out


def features(block: TextBlock, most_words: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket and text index of every feature of a block, and the number of words of each text."""
    starts, ends, owner = block.words(IN_TERM)
    lengths = ends - starts
    after = np.cumsum(lengths + 1)  # the words in lower case, each followed by a space
    begin = after - lengths - 1
    source = np.repeat(starts - begin, lengths + 1) + np.arange(after[-1] if len(after) else 0)
    line = _LOWER[block.data[np.minimum(source, max(len(block.data) - 1, 0))]]
    line[after - 1] = SPACE
    joined = TextBlock(line, np.array([0, len(line)]))
    found, owners = [], []
    for width in range(1, most_words + 1):
        first = np.flatnonzero(owner[: max(len(owner) - width + 1, 0)] == owner[width - 1 :])
        a, b = begin[first], after[first + width - 1] - 1
        _, example, which = np.unique(joined.hashes(a, b, fold_case=False), return_index=True, return_inverse=True)
        found.append((crc32(line, a[example], b[example]) % buckets)[which].astype(np.int64))
        owners.append(owner[first])
    return np.concatenate(found), np.concatenate(owners), np.bincount(owner, minlength=block.size)


def bucket_counts(docs: DataFrame, text: str, most_words: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def counted(batches) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                total += np.bincount(features(block, most_words, buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], names=["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for row in docs.select(text).mapInArrow(counted, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row.bucket] = row.n
    return out


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's share in the target and in the source, one added to each count."""
    all_source, all_target = int(source.sum()) + len(source), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * all_source / ((s + 1) * all_target)))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def weigh(gain: np.ndarray, text: str = "text", most_words: int = 1) -> Column:
    """A struct of n_words, n_features and weight: the mean gain of the text's features, rounded down."""
    def weighed(texts: pa.Array) -> pa.Array:
        rows = [[np.zeros(0, np.int64)] * 3]
        for block in text_blocks(texts):
            found, owner, n_words = features(block, most_words, len(gain))
            n = np.bincount(owner, minlength=block.size)
            total = np.bincount(owner, gain[found], block.size).astype(np.int64)  # whole numbers, exact as doubles
            rows.append([n_words, n, total // np.maximum(n, 1)])
        return pa.StructArray.from_arrays([pa.array(np.concatenate(c)) for c in zip(*rows)], names=["n_words", "n_features", "weight"])

    return F.arrow_udf(weighed, "struct<n_words: bigint, n_features: bigint, weight: bigint>")(F.col(text))


def noise(doc_id: str, seed: int) -> Column:
    """A thousand times a Gumbel draw that depends on the seed and the id, rounded down."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    even = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(even)))


def ranked(scored: DataFrame, percent: int, doc_id: str = "doc_id") -> DataFrame:
    """Adds ``rank`` to the highest scores among the ``eligible`` rows, ties to the smaller id; NULL for the others."""
    levels = scored.where("eligible").groupBy("score").agg(F.count("*").alias("n"))
    above = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    levels = levels.select(F.col("score").alias("level"), F.coalesce(F.sum("n").over(above), F.lit(0)).alias("higher"),
                           F.floor(F.sum("n").over(Window.partitionBy()) * percent / 100).alias("wanted")).where("higher < wanted")
    placed = scored.join(levels, F.col("eligible") & (F.col("score") == F.col("level")), "left")
    place = F.col("higher") + F.row_number().over(Window.partitionBy("score").orderBy(F.col(doc_id).asc_nulls_first()))
    drawn = placed.where("level IS NOT NULL").withColumn("place", place)
    rank = F.when(F.col("place") <= F.col("wanted"), F.col("place")).cast("bigint").alias("rank")
    return (drawn.select(*scored.columns, rank)
            .unionByName(placed.where("level IS NULL").select(*scored.columns, F.lit(None).cast("bigint").alias("rank"))))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, seed: int = 2024, most_words: int = 1, buckets: int = BUCKETS,
             fewest_words: int = 20, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Every document's id, n_features, weight and score, with its rank if it is among the ``percent`` drawn.

    Only documents of at least ``fewest_words`` words are drawn. ``target`` needs just the text column.
    """
    gain = gains(bucket_counts(docs, text, most_words, buckets), bucket_counts(target, text, most_words, buckets))
    folder = fresh_folder(docs.sparkSession, "importance-scores")
    (docs.select(F.col(doc_id).alias("doc_id"), weigh(gain, text, most_words).alias("w"), noise(doc_id, seed).alias("noise"))
     .select("doc_id", "w.n_features", "w.weight", (F.col("w.weight") + F.col("noise")).alias("score"),
             (F.col("w.n_words") >= fewest_words).alias("eligible")).write.parquet(folder))
    return ranked(docs.sparkSession.read.parquet(folder), percent).drop("eligible")
