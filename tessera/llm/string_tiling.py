"""Benchmark decontamination by greedy string tiling.

Documents and benchmark items are compared as sequences of terms (runs of letters and digits, A-Z
lower-cased). An item is a candidate for a document if they share seeds of ``SEED`` consecutive terms. The
longest run of terms that both hold and no earlier tile covers is marked in both, again and again, until
none of seed length is left; Karp-Rabin hashes find the runs of a given length. The tiles together must cover a
given share of the item, so a passage is caught even if its sentences were reordered.

Candidates come from a join on seeds. So that few seeds of the documents take part, workers first drop those that a bit map of all the
benchmark's seeds rules out. The map has ``MAP_BITS`` bits whatever the size of the benchmark; a larger benchmark only lets
more seeds through. Documents and items travel once per distinct text.

Items shorter than a seed match as a whole. NULL and empty texts and items match nothing. Repeated documents and items all appear in the
result, and rows without an id too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.text_blocks import IN_TERM, TextBlock, prefix_sums, span_hashes, text_blocks, windows
from tessera.session import fresh_folder

SEED = 5
MIN_COVERAGE = 0.5
MAP_BITS = 1 << 26
#: The bit map is put together in pieces of this many bits.
PIECE_BITS = 1 << 20


def _runs(sums: np.ndarray, free: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and Karp-Rabin hashes of the runs of ``width`` terms that no tile covers."""
    if len(free) < width:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    covered = np.concatenate([[0], np.cumsum(~free)])
    starts = np.flatnonzero(covered[width:] == covered[:-width])
    return starts, span_hashes(sums, starts, starts + width)


def tiles(item: np.ndarray, doc: np.ndarray, shortest: int) -> list[tuple[int, int, int]]:
    """Greedy tiling of two term sequences: (start in item, start in document, length), longest first."""
    free_item, free_doc, found = np.ones(len(item), bool), np.ones(len(doc), bool), []
    limit = min(len(item), len(doc))
    item_sums, doc_sums = prefix_sums(item), prefix_sums(doc)
    while limit >= shortest:
        low, high, best = shortest, limit, None
        while low <= high:  # a common run of some length contains common runs of every smaller length
            width = (low + high) // 2
            item_starts, item_codes = _runs(item_sums, free_item, width)
            doc_starts, doc_codes = _runs(doc_sums, free_doc, width)
            shared = np.isin(item_codes, doc_codes)
            if shared.any():
                best, low = (width, item_starts[shared], item_codes[shared], doc_starts, doc_codes), width + 1
            else:
                high = width - 1
        if best is None:
            break
        limit, item_starts, item_codes, doc_starts, doc_codes = best
        order = np.argsort(doc_codes, kind="stable")
        for start, code in zip(item_starts, item_codes):
            if not free_item[start : start + limit].all():
                continue
            left, right = np.searchsorted(doc_codes[order], [code, code + np.uint64(1)])
            for at in doc_starts[order[left : max(right, left + 1)]]:
                if free_doc[at : at + limit].all() and (doc[at : at + limit] == item[start : start + limit]).all():
                    free_item[start : start + limit] = free_doc[at : at + limit] = False
                    found.append((int(start), int(at), int(limit)))
                    break
        limit = min(limit, int(free_item.sum())) if found and found[-1][2] == limit else limit - 1
    return found


def _terms(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, owner = block.words(IN_TERM)
    return block.hashes(starts, ends, fold_case=True), owner


def _once(function, schema: str):
    """An Arrow function that Spark does not evaluate again for a filter on its result."""
    return F.arrow_udf(function, schema).asNondeterministic()


def _seeds(texts: pa.Array) -> pa.Array:
    """Per text the hashes of all its seeds, or of the whole text if it is shorter, and their width."""
    rows = []
    for block in text_blocks(texts):
        terms, owner = _terms(block)
        for own in np.split(terms, np.searchsorted(owner, np.arange(1, block.size))):
            width = min(SEED, len(own))
            codes = windows(own, np.zeros(len(own), np.int64), width)[0] if width else own
            rows.append({"width": width, "seeds": codes.view(np.int64)})
    return pa.array(rows, pa.struct([("width", pa.int32()), ("seeds", pa.list_(pa.int64()))]))


def _bit_map(seeds: DataFrame) -> np.ndarray:
    """One byte for every eight possible remainders of a seed; a bit is set if some seed has that remainder."""
    def pieces(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = np.unique(batch.column(0).to_numpy().view(np.uint64) % np.uint64(MAP_BITS)).astype(np.int64)
            for piece in np.unique(places // PIECE_BITS):
                bits = np.zeros(PIECE_BITS, bool)
                bits[places[places // PIECE_BITS == piece] % PIECE_BITS] = True
                yield pa.RecordBatch.from_pydict({"piece": pa.array([piece], pa.int32()), "bits": pa.array([np.packbits(bits).tobytes()])})

    def united(batches) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        for batch in batches:
            for piece, bits in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                held[piece] = held.get(piece, 0) | np.frombuffer(bits, np.uint8)
        for piece, bits in held.items():
            yield pa.RecordBatch.from_pydict({"piece": pa.array([piece], pa.int32()), "bits": pa.array([bits.tobytes()])})

    schema = "piece int, bits binary"
    out = np.zeros(MAP_BITS // 8, np.uint8)
    for row in seeds.mapInArrow(pieces, schema).repartition("piece").mapInArrow(united, schema).toLocalIterator():
        out[row.piece * PIECE_BITS // 8 : (row.piece + 1) * PIECE_BITS // 8] = np.frombuffer(row.bits, np.uint8)
    return out


def _possible(bits: np.ndarray, codes: np.ndarray) -> np.ndarray:
    places = (codes % np.uint64(MAP_BITS)).astype(np.int64)
    return (bits[places >> 3] >> (7 - (places & 7)).astype(np.uint8)) & 1 == 1


def _shared_seeds(held, widths: list[int]) -> Column:
    """The distinct seeds of a text that the benchmark may hold too."""
    def found(texts: pa.Array) -> pa.Array:
        rows = []
        for block in text_blocks(texts):
            terms, owner = _terms(block)
            codes, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for width in widths:
                seeds, first = windows(terms, owner, width)
                kept = np.flatnonzero(_possible(held.value, seeds))
                codes.append(seeds[kept])
                owners.append(owner[first[kept]])
            codes, owners = np.concatenate(codes), np.concatenate(owners)
            order = np.argsort(owners, kind="stable")
            ends = np.searchsorted(owners[order], np.arange(1, block.size))
            rows += [np.unique(own).view(np.int64) for own in np.split(codes[order], ends)]
        return pa.array(rows, pa.list_(pa.int64()))

    return _once(found, "array<bigint>")(F.col("text"))


def _covered(texts: pa.Array, items: pa.Array) -> pa.Array:
    """Which share of an item a text covers, and with how many tiles."""
    rows = []
    for at in range(len(texts)):
        doc, item = (_terms(next(text_blocks(side.slice(at, 1))))[0] for side in (texts, items))
        found = tiles(item, doc, min(SEED, len(item)))
        rows.append({"coverage": sum(tile[2] for tile in found) / len(item), "n_tiles": len(found)})
    return pa.array(rows, pa.struct([("coverage", pa.float64()), ("n_tiles", pa.int32())]))


def text_key(text: str = "text") -> Column:
    """What documents and items are matched by: a digest of the text, NULL for NULL."""
    return F.sha2(F.col(text).cast("binary"), 256)


def leaked_texts(docs: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """The distinct texts that contain a benchmark item: ``text_key``, ``item_key``, ``coverage`` and ``n_tiles``.

    The result is stored, so that Spark knows its size when it plans a join of the documents with it.
    Tiles of at least ``SEED`` terms that cover a share of an item hold at least a fifth of that share in seeds; pairs
    with fewer common seeds are not tiled."""
    distinct = lambda df, key: df.where("text IS NOT NULL").select(text_key().alias(key), "text").dropDuplicates([key])
    spark, folder = docs.sparkSession, fresh_folder(docs.sparkSession, "benchmark-seeds")
    items = distinct(benchmark, "item_key").select("*", _once(_seeds, "struct<width: int, seeds: array<bigint>>")("text").alias("s"))
    items.where("s.width > 0").select("item_key", F.col("text").alias("item"), "s.*").write.parquet(f"{folder}/items")
    items = spark.read.parquet(f"{folder}/items")
    seeds = items.select("item_key", F.size("seeds").alias("n_seeds"), F.explode("seeds").alias("seed"))
    widths = [row.width for row in items.select("width").distinct().collect()]
    held = spark.sparkContext.broadcast(_bit_map(seeds.select("seed")))
    (docs.select("text", _shared_seeds(held, widths).alias("seeds")).where(F.size("seeds") > 0)
     .select(text_key().alias("text_key"), "text", "seeds").dropDuplicates(["text_key"]).write.parquet(f"{folder}/texts"))
    texts = spark.read.parquet(f"{folder}/texts")
    needed = F.ceil((F.col("n_seeds") + SEED - 1) * min_coverage / SEED - 1e-9)
    seeds = seeds.groupBy("item_key", "seed", "n_seeds").agg(F.count("*").alias("times"))
    pairs = (texts.select("text_key", F.explode("seeds").alias("seed")).join(seeds, "seed").groupBy("text_key", "item_key", "n_seeds")
             .agg(F.sum("times").alias("common")).where(F.col("common") >= needed))
    tiled = (pairs.select("text_key", "item_key").join(texts.select("text_key", "text"), "text_key").join(items.select("item_key", "item"), "item_key")
             .select("text_key", "item_key", _once(_covered, "struct<coverage: double, n_tiles: int>")("text", "item").alias("t")))
    tiled.select("text_key", "item_key", "t.*").where(F.col("coverage") >= min_coverage).write.parquet(f"{folder}/leaked")
    return spark.read.parquet(f"{folder}/leaked")


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item that it contains."""
    leaked = leaked_texts(docs.select("text"), benchmark.select("text"))
    return (docs.select("doc_id", text_key().alias("text_key")).join(leaked, "text_key")
            .join(benchmark.select("item_id", text_key().alias("item_key")), "item_key")
            .select("doc_id", "item_id", "coverage", "n_tiles"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item."""
    leaked = leaked_texts(docs.select("text"), benchmark.select("text")).select("text_key")
    kept = docs.select(F.struct("*").alias("row"), text_key().alias("text_key")).join(leaked, "text_key", "left_anti")
    return kept.select("row.*")
