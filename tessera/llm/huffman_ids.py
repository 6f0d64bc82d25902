"""Token ids in a compact binary file: canonical Huffman codes in independent blocks.

File format (a Parquet folder):

* ``codes``: one row per used id with the length of its code, at most ``MAX_BITS`` bits. Codes are canonical:
  ascending by length, then id, so the lengths are all a reader needs.
* ``blocks``: one row per block; ``place`` ascends in the order of the documents. ``doc_ids`` and ``doc_sizes`` list the
  block's documents and their numbers of ids, ``bits`` is the bit string of all its ids, and ``checkpoints`` holds the bit
  offset of every ``STRIDE``-th id. A reader decodes any block alone, and can start at any checkpoint.

Documents stand in ascending order of their id or of other columns, such as their turn in training. Every document ends
with an end id; NULL and empty texts consist of it alone. Documents that are equal in the order keep their rows, in no
particular order among them; NULLs come first.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.llm.tokenizer import piece_encoder
from tessera.session import fresh_folder

MAX_BITS = 16
STRIDE = 256
#: Ids after which a block is closed; a longer document makes a block of its own.
BLOCK_IDS = 1 << 19
BLOCKS = "place bigint, doc_ids array<bigint>, doc_sizes array<bigint>, bits binary, checkpoints binary"


def code_lengths(counts: np.ndarray, most: int = MAX_BITS) -> np.ndarray:
    """Optimal prefix-code lengths of at most ``most`` bits (package-merge); 0 for ids that do not occur."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.int64)
    if len(used) <= 1:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << most:
        raise ValueError(f"{len(used)} ids need codes of more than {most} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order].astype(np.float64)
    level, is_leaf = weights, [np.ones(len(weights), bool)]
    for _ in range(most - 1):
        packages = level[: len(level) // 2 * 2].reshape(-1, 2).sum(1)
        merged = np.concatenate([weights, packages])
        rank = np.argsort(merged, kind="stable")
        level = merged[rank]
        is_leaf.append(rank < len(weights))
    take = 2 * len(weights) - 2
    for leaves in reversed(is_leaf):
        chosen = int(leaves[:take].sum())
        lengths[order[:chosen]] += 1
        take = 2 * (take - chosen)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """The code of each id, left-aligned in ``MAX_BITS`` bits."""
    codes = np.zeros(len(lengths), np.uint32)
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    steps = np.left_shift(1, MAX_BITS - lengths[order])
    codes[order] = np.cumsum(steps) - steps
    return codes


def pack(ids: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[bytes, bytes]:
    """The bit string of the ids and the bit offset of every ``STRIDE``-th one."""
    size = lengths[ids]
    ends = np.cumsum(size)
    starts = ends - size
    total = int(ends[-1]) if len(ids) else 0
    # Codes never share a bit, so those that touch a 32-bit word can simply be added up.
    shifted = codes[ids].astype(np.uint64) << (np.uint64(48) - (starts & 31).astype(np.uint64))
    word, room = starts >> 5, total // 32 + 2
    words = np.bincount(word, (shifted >> np.uint64(32)).astype(np.float64), room)
    words += np.bincount(word + 1, (shifted & np.uint64(0xFFFFFFFF)).astype(np.float64), room)
    return words.astype(np.uint32).astype(">u4").tobytes(), starts[::STRIDE].astype("<u8").tobytes()


class Decoder:
    """Decodes blocks with one table over all ``MAX_BITS``-bit strings, from all checkpoints at once."""

    def __init__(self, lengths: np.ndarray):
        order = np.lexsort((np.arange(len(lengths)), lengths))
        order = order[lengths[order] > 0]
        spans = np.left_shift(1, MAX_BITS - lengths[order])
        self.ids = np.zeros(1 << MAX_BITS, np.uint32)
        self.lengths = np.ones(1 << MAX_BITS, np.int64)
        self.ids[: spans.sum()] = np.repeat(order, spans)
        self.lengths[: spans.sum()] = np.repeat(lengths[order], spans)

    def unpack(self, bits: bytes, checkpoints: bytes, count: int) -> np.ndarray:
        at = np.frombuffer(checkpoints, "<u8").astype(np.int64)
        data = np.frombuffer(bits + b"\0" * 8, np.uint8).astype(np.uint32)
        window = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]
        out = np.zeros((STRIDE, len(at)), np.uint32)
        for step in range(STRIDE):
            inside = np.minimum(at >> 3, len(window) - 1)  # the last run may end before its stride does
            code = (window[inside] >> (8 - (at & 7)).astype(np.uint32)) & 0xFFFF
            out[step] = self.ids[code]
            at = at + self.lengths[code]
        return out.T.ravel()[:count]


def id_type(tokenizer_path: str) -> str:
    """The smallest little-endian integer type that holds every id of the tokenizer."""
    return "<u2" if len(piece_encoder(tokenizer_path).n_bytes) <= 1 << 16 else "<u4"


def encode_texts(docs: DataFrame, tokenizer_path: str, end_id: int, keep: tuple[str, ...] = ()) -> DataFrame:
    """The ids of every document with the end id, packed as ``id_type`` integers: rows of (doc_id, ids, *keep)."""
    docs = docs.select("doc_id", "text", *keep)
    kept = "".join(f", `{field.name}` {field.dataType.simpleString()}" for field in docs.schema.fields[2:])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = piece_encoder(tokenizer_path), np.array([end_id], np.uint32)
        packed = id_type(tokenizer_path)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                ids = encoder.encode([text or "" for text in part.column(1).to_pylist()])
                rows = [np.concatenate([own, end]).astype(packed).tobytes() for own in ids]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(rows, pa.binary()), *part.columns[2:]],
                                                 names=["doc_id", "ids", *keep])
    return docs.mapInArrow(encoded, f"doc_id bigint, ids binary{kept}")


def count_ids(encoded: DataFrame, packed: str) -> np.ndarray:
    """How often each id occurs over all documents; the result is as long as the vocabulary."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            own = np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), packed), minlength=len(total))
            own[: len(total)] += total
            total = own
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())], names=["id", "n"])
    rows = encoded.select("ids").mapInArrow(partial, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(rows["id"].max()) + 1 if len(rows) else 0, np.int64)
    counts[rows["id"]] = rows["n"]
    return counts


def write_ids(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 2, order: tuple[str, ...] = ("doc_id",)) -> None:
    """Encodes all documents and writes the files described above, in ascending order of the columns ``order``."""
    spark, packed = docs.sparkSession, id_type(tokenizer_path)
    scratch = fresh_folder(spark, "token-ids")
    encode_texts(docs, tokenizer_path, end_id, tuple(c for c in order if c != "doc_id")).write.option("compression", "zstd").parquet(scratch)
    encoded = spark.read.parquet(scratch)
    lengths = code_lengths(count_ids(encoded, packed))
    codes = canonical_codes(lengths)
    used = np.flatnonzero(lengths)
    spark.createDataFrame([(int(i), int(lengths[i])) for i in used], "id int, length int").coalesce(1) \
        .write.parquet(f"{folder}/codes")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_ids, parts, size = [], [], 0
        places = itertools.count(TaskContext.get().partitionId() << 32)  # partitions are ranges in ascending order

        def finish() -> pa.RecordBatch:
            bits, checkpoints = pack(np.concatenate(parts), lengths, codes)
            columns = [pa.array([next(places)], pa.int64()), pa.array([doc_ids], pa.list_(pa.int64())),
                       pa.array([[len(p) for p in parts]], pa.list_(pa.int64())),
                       pa.array([bits], pa.binary()), pa.array([checkpoints], pa.binary())]
            return pa.RecordBatch.from_arrays(columns, names=["place", "doc_ids", "doc_sizes", "bits", "checkpoints"])

        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                doc_ids.append(doc_id)
                parts.append(np.frombuffer(ids, packed))
                size += len(parts[-1])
                if size >= BLOCK_IDS:
                    yield finish()
                    doc_ids, parts, size = [], [], 0
        if parts:
            yield finish()

    (encoded.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "ids").mapInArrow(blocks, BLOCKS)
     .write.option("compression", "none").parquet(f"{folder}/blocks"))


def read_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Decodes the files: one row per document with doc_id, start (ids before it) and its packed ids."""
    rows = spark.read.parquet(f"{folder}/codes").toPandas()
    lengths = np.zeros(int(rows["id"].max()) + 1 if len(rows) else 1, np.int64)
    lengths[rows["id"]] = rows["length"]
    stored = spark.read.parquet(f"{folder}/blocks")
    total = F.aggregate("doc_sizes", F.lit(0).cast("bigint"), lambda a, b: a + b)
    before = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored.select("place", total.alias("n")).select(
        "place", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(lengths)
        for batch in batches:
            for start, doc_ids, sizes, bits, checkpoints in zip(*(column.to_pylist() for column in batch.columns)):
                ends = np.cumsum(sizes)
                ids = decoder.unpack(bits, checkpoints, int(ends[-1])).astype("<u4")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), pa.array(start + ends - sizes, pa.int64()),
                     pa.array([ids[end - size : end].tobytes() for end, size in zip(ends, sizes)], pa.binary())],
                    names=["doc_id", "start", "ids"])

    return (stored.join(starts, "place").select("start", "doc_ids", "doc_sizes", "bits", "checkpoints")
            .mapInArrow(decoded, "doc_id bigint, start bigint, ids binary"))


def digests(decoded: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and the CRC-32 of each document's packed ids."""
    return decoded.select("doc_id", "start", F.floor(F.octet_length("ids") / 4).alias("n_tokens"),
                          F.crc32("ids").alias("ids_crc32"))
