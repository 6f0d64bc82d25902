"""Near-duplicate documents by an LSH forest over MinHash signatures.

A document is the set of its word shingles. Every tree of the forest sorts the documents by its own
sequence of MinHash values, so documents with a long common prefix stand together. A region is the set of
documents that share a prefix. Prefixes start at ``MIN_DEPTH`` values; a region with more than ``REGION``
documents is split by longer prefixes, as deep as needed, so dense parts of the corpus get deeper trees.
The documents of a small region are each other's candidates. A document in a large region is also a
candidate of the region's hub, the document that shares the most prefixes over the whole forest: copies
that changed in different places resemble their common origin more than one another.

Large regions may still hide links, as between two of many documents that share a template. Their documents
are therefore joined once more, on their rarest shingles: two sets that are similar enough share one of these, so
no link is missed however crowded the region is. Only pairs of different groups are still of interest there.

Candidates are confirmed on the full shingle sets, and links join into groups. Documents with equal sets
are grouped beforehand and take part once, so copies are never paired with each other.

With 24 trees and prefixes of three values a pair of similarity 0.8 is missed with probability below 1e-7.
Texts without a word have no shingles and are linked with nothing; so are rows with a NULL id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.text_blocks import TextBlock, chain, mix, text_blocks, windows
from tessera.session import fresh_folder

TREES = 24
MIN_DEPTH = 3
#: Prefix lengths at which a region may be split.
DEPTHS = (3, 4, 6, 8, 12)
REGION = 16
#: Shingles are ranked by how often their bucket, the top bits of their hash, occurs.
BUCKET_BITS = 20
HASHES = TREES * MIN_DEPTH
_FACTORS = np.random.RandomState(11).randint(1, 2**62, HASHES).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def _shingles(block: TextBlock, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes sorted by text and hash, and the text of each."""
    starts, ends, owner = block.words()
    words = block.hashes(starts, ends, fold_case=True)
    codes, first = windows(words, owner, width)
    owners = owner[first]
    counts = np.bincount(owner, minlength=block.size)
    for length in range(1, width):  # texts with fewer words are one shingle
        texts = np.flatnonzero(counts == length)
        at = np.searchsorted(owner, texts)
        whole = words[at]
        for step in range(1, length):
            whole = chain(whole, words[at + step])
        codes, owners = np.concatenate([codes, whole]), np.concatenate([owners, texts])
    order = np.lexsort((codes, owners))
    codes, owners = codes[order], owners[order]
    new = np.ones(len(codes), bool)
    new[1:] = (codes[1:] != codes[:-1]) | (owners[1:] != owners[:-1])
    return codes[new], owners[new]


def signature(text: str, width: int) -> Column:
    """A struct of the set's size, a 128-bit digest of the set and its MinHash values."""
    def signed(texts: pa.Array) -> pa.Array:
        sizes, digests, rows = [np.zeros(0, np.int64)], [np.zeros((0, 2), np.uint64)], [np.zeros((0, HASHES), np.uint32)]
        for block in text_blocks(texts):
            codes, owner = _shingles(block, width)
            size = np.bincount(owner, minlength=block.size)
            filled = np.flatnonzero(size)
            digest, values = np.zeros((block.size, 2), np.uint64), np.zeros((block.size, HASHES), np.uint32)
            if len(filled):
                firsts = np.concatenate([[0], np.cumsum(size[filled])[:-1]])
                digest[filled, 0] = np.add.reduceat(mix(codes), firsts)
                digest[filled, 1] = np.add.reduceat(mix(codes ^ np.uint64(0x5555555555555555)), firsts)
                for i, factor in enumerate(_FACTORS):
                    values[filled, i] = np.minimum.reduceat(((codes * factor) >> np.uint64(32)).astype(np.uint32), firsts)
            sizes.append(size)
            digests.append(digest)
            rows.append(values)
        digest, values = np.concatenate(digests).view(np.int64), np.concatenate(rows).view(np.int32)
        offsets = pa.array(np.arange(len(values) + 1) * HASHES, pa.int32())
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(sizes)), pa.array(digest[:, 0].copy()), pa.array(digest[:, 1].copy()),
             pa.ListArray.from_arrays(offsets, pa.array(values.ravel()))], names=["n", "d1", "d2", "values"])
    return F.arrow_udf(signed, "struct<n: bigint, d1: bigint, d2: bigint, values: array<int>>")(F.col(text))


def shingle_set(text: str, width: int) -> Column:
    """The sorted shingle hashes of a text, as packed 64-bit integers."""
    def packed(texts: pa.Array) -> pa.Array:
        out = []
        for block in text_blocks(texts):
            codes, owner = _shingles(block, width)
            cuts = np.searchsorted(owner, np.arange(block.size + 1))
            out.extend(codes[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:]))
        return pa.array(out, pa.binary())
    return F.arrow_udf(packed, "binary")(F.col(text))


def _common(left: pa.Array, right: pa.Array) -> pa.Array:
    """Size of the intersection of packed sets."""
    sizes = [len(np.intersect1d(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), assume_unique=True))
             for a, b in zip(left.to_pylist(), right.to_pylist())]
    return pa.array(sizes, pa.int64())


def _prefix(depth: int) -> Column:
    """Key of the prefix of this length in the order of the tree in column ``tree``."""
    values = [F.get("values", (F.col("tree") * MIN_DEPTH + step) % HASHES) for step in range(depth)]
    return F.xxhash64("tree", F.lit(depth), *values)


def _written(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def plant(sets: DataFrame, folder: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """The regions of all trees over sets with the columns id and values.

    Returns the hub pairs (a, b) of the large regions, the members (id, region, part) of the small ones,
    the ids of all sets that share a region and those of the sets in large ones.
    """
    trees = sets.select("id", "values", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"))
    leaves = trees.select("id", "tree", _prefix(MIN_DEPTH).alias("region"))
    crowds = leaves.groupBy("region").agg(F.count("*").alias("n")).where("n > 1")
    shared = _written(leaves.join(crowds, "region"), f"{folder}/shared")

    large = shared.where(F.col("n") > REGION).select("id", "tree")
    reach = shared.groupBy("id").agg(F.sum("n").alias("reach"))
    levels = F.array(*[F.struct(F.lit(i).alias("level"), _prefix(depth).alias("region")) for i, depth in enumerate(DEPTHS)])
    deep = _written(large.join(sets.select("id", "values"), "id").join(reach, "id")
                    .select("id", "reach", "tree", F.explode(levels).alias("at"))
                    .select("id", "reach", "tree", "at.*"), f"{folder}/deep")
    regions = deep.groupBy("region", "level").agg(
        F.count("*").alias("n"), F.max(F.struct("reach", "id")).getField("id").alias("hub")).where("n > 1")
    placed = deep.select("id", "tree", "region").join(regions, "region")
    to_hub = placed.where((F.col("n") > REGION) & (F.col("id") != F.col("hub"))).select(
        F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct()
    # The first prefix that is shared by few enough; what is still crowded at the last one is dealt into parts.
    first = placed.where((F.col("n") <= REGION) | (F.col("level") == len(DEPTHS) - 1)).groupBy("id", "tree").agg(
        F.min(F.struct("level", "region", "n")).alias("at")).select("id", "at.region", "at.n")
    part = F.pmod(F.xxhash64("id", "region"), F.ceil(F.col("n") / REGION))
    small = shared.where(F.col("n") <= REGION).select("id", "region", F.lit(0).cast("bigint").alias("part"))
    members = small.union(first.select("id", "region", part.alias("part")))
    return to_hub, members, shared.select("id").distinct(), large.select("id").distinct()


def neighbours(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Distinct pairs (a, b) that share a small region and are not in one group (id, component) already."""
    known = members.join(groups, "id", "left").select(
        "region", "part", F.struct("id", F.coalesce("component", "id").alias("own")).alias("member"))
    lists = known.groupBy("region", "part").agg(F.sort_array(F.collect_set("member")).alias("m"))
    pairs = F.flatten(F.transform("m", lambda a, i: F.transform(
        F.filter(F.slice("m", i + 2, F.size("m")), lambda b: b.own != a.own),
        lambda b: F.struct(a.id.alias("a"), b.id.alias("b")))))
    return lists.select(F.explode(pairs).alias("pair")).select("pair.*").distinct()


def _bucket(codes: np.ndarray) -> np.ndarray:
    return (codes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def bucket_counts(sets: DataFrame) -> np.ndarray:
    """How many shingles of all sets fall into each bucket."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in batches:
            codes = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint64)
            total += np.bincount(_bucket(codes), minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])
    rows = (sets.select("codes").mapInArrow(partial, "bucket bigint, n bigint")
            .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(1 << BUCKET_BITS, np.int64)
    counts[rows["bucket"].to_numpy(np.int64)] = rows["n"]
    return counts


def rarest_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """The shingles of each set (id, own, codes) of which similar sets share at least one.

    With its shingles in one order for all sets, rarest first, a set of n shingles can only resemble another if the first
    common one leaves enough behind it. ``behind`` counts the shingles from this one on; ``leads`` marks those that
    can be the first in common with a set of at least the same size. Shingles that occur once are left out.
    """
    counts = bucket_counts(sets)

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[np.zeros(0, np.int64)] for _ in range(6)]
            for doc, own, packed in zip(*(column.to_pylist() for column in batch.columns)):
                codes = np.frombuffer(packed, np.uint64)
                n, held = len(codes), counts[_bucket(codes)]
                first = np.lexsort((codes, held))[: n - -(-percent * n // 100) + 1]
                at = np.flatnonzero(held[first] > 1)
                leads = at <= n + (-2 * percent * n // (100 + percent))
                for column, values in zip(found, (codes[first[at]].view(np.int64), np.full(len(at), doc), np.full(len(at), own),
                                                  np.full(len(at), n), n - at, leads)):
                    column.append(values)
            columns = [pa.array(np.concatenate(column).astype(np.int64)) for column in found]
            yield pa.RecordBatch.from_arrays([*columns[:5], columns[5].cast(pa.bool_())],
                                             names=["code", "id", "own", "n", "behind", "leads"])
    return sets.select("id", "own", "codes").mapInArrow(
        chosen, "code bigint, id bigint, own bigint, n bigint, behind bigint, leads boolean")


def crossing(sets: DataFrame, percent: int, folder: str) -> DataFrame:
    """All pairs (a, b) of sets (id, own, codes) that may be similar enough and belong to different groups ``own``."""
    rare = _written(rarest_shingles(sets, percent), f"{folder}/rare")
    # Most holders of a common shingle are in one group by now; they are compared with the others only.
    groups = rare.groupBy("code", "own").agg(F.count("*").alias("n"), F.max("leads").alias("leads")).groupBy("code").agg(
        F.max_by("own", F.struct("n", "own")).alias("main"), F.count("*").alias("groups"), F.max("leads").alias("any"))
    held = _written(rare.join(groups.where("groups > 1 and any").select("code", "main"), "code")
                    .withColumn("apart", F.col("own") != F.col("main")).drop("main"), f"{folder}/held")

    def pairs(smaller: DataFrame, larger: DataFrame) -> DataFrame:
        s, g = smaller.where("leads").alias("s"), larger.alias("g")
        enough = percent * (F.col("s.n") + F.col("g.n")) <= (100 + percent) * F.least("s.behind", "g.behind")
        return s.join(g, (F.col("s.code") == F.col("g.code")) & (F.col("s.own") != F.col("g.own"))
                      & (F.col("s.n") <= F.col("g.n")) & enough).select(
            F.least("s.id", "g.id").alias("a"), F.greatest("s.id", "g.id").alias("b"))
    return pairs(held.where("apart"), held).union(pairs(held.where("not apart"), held.where("apart"))).distinct()


def confirm(pairs: DataFrame, classes: DataFrame, codes: DataFrame, percent: int, folder: str) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    # Similar sets have similar sizes and signatures; six standard deviations below the threshold is unlikely enough.
    agreeing = F.aggregate(F.zip_with("values", "other", lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x)
    least = percent / 100 - 6 * (percent / 100 * (1 - percent / 100) / HASHES) ** 0.5
    likely = _written(
        pairs.join(classes.select(F.col("id").alias("a"), F.col("n").alias("n_a"), "values"), "a")
        .join(classes.select(F.col("id").alias("b"), F.col("n").alias("n_b"), F.col("values").alias("other")), "b")
        .where((100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")) & (agreeing >= HASHES * least))
        .select("a", "b", "n_a", "n_b"), f"{folder}/pairs")
    common = F.arrow_udf(_common, "bigint")("codes_a", "codes_b")
    links = (likely.join(codes.select(F.col("doc_id").alias("a"), F.col("codes").alias("codes_a")), "a")
             .join(codes.select(F.col("doc_id").alias("b"), F.col("codes").alias("codes_b")), "b")
             .select("a", "b", "n_a", "n_b", common.alias("common"))
             .where(100 * F.col("common") >= percent * (F.col("n_a") + F.col("n_b") - F.col("common"))))
    return _written(links.select("a", "b"), f"{folder}/links")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Returns doc_id, n_shingles, component_id and kept of every document.

    Documents are linked if their common shingles are at least ``percent`` % of all their shingles;
    component_id is the smallest id that links lead to, and the document with that id is kept.
    """
    docs = docs.select("doc_id", "text")
    folder = fresh_folder(docs.sparkSession, "near-duplicates")
    sets = _written(docs.select("doc_id", signature("text", width).alias("s")).select("doc_id", "s.*"), f"{folder}/sets")
    classes = _written(sets.where("n > 0 and doc_id is not null").groupBy("n", "d1", "d2").agg(
        F.min("doc_id").alias("id"), F.first("values").alias("values")), f"{folder}/classes")

    # Links to the hubs come first: in crowded regions they settle most groups, which need no further pairs.
    to_hub, members, sharing, crowded = plant(classes.select("id", "values"), folder)
    codes = _written(docs.join(sharing.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
                     .select("doc_id", shingle_set("text", width).alias("codes")), f"{folder}/codes")
    links = confirm(to_hub, classes, codes, percent, f"{folder}/hubs")
    near = neighbours(members, connected_components(links))
    links = links.union(confirm(near, classes, codes, percent, f"{folder}/neighbours"))
    rest = (codes.withColumnRenamed("doc_id", "id").join(crowded, "id", "left_semi").join(connected_components(links), "id", "left")
            .select("id", F.coalesce("component", "id").alias("own"), "codes"))
    links = links.union(confirm(crossing(rest, percent, folder), classes, codes, percent, f"{folder}/crossing"))
    named = classes.select("n", "d1", "d2", "id").join(connected_components(links), "id", "left").select(
        "n", "d1", "d2", F.coalesce("component", "id").alias("component"))
    return (sets.select("doc_id", "n", "d1", "d2").join(named, ["n", "d1", "d2"], "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
